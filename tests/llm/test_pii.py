"""Personal data against Python's regular expressions. All names and numbers are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from casaflow.llm.pii import KINDS, find_personal_data, personal_data_spans, sanitise
from tests.llm.helpers import documents, folder, sha256, texts


def luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def brute(text):
    return {
        kind: [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])]
        for kind, (pattern, valid) in RULES.items()
    }


def listed(spans):
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_matches_the_patterns(spark, name):
    got = personal_data_spans(spark, folder(name)).collect()
    want = [(i, *(len(brute(t)[k]) for k in KINDS), sha256(listed(brute(t)))) for i, t in texts(spark, name)]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert all(r.spans.split(",term:")[0].startswith("term:") or sha256(r.spans.split(",term:")[0]) == r.base_sha256 for r in got)


def test_random_strings_match_the_patterns(spark):
    rng = random.Random(5)
    pieces = ["a", "b.", "@", ".", "-", " ", "1", "12", "255.", "300", "+", "4111 1111 1111 1111", "(", ")", "%", "é", "\x01", "🙂", "x@y.z", "_", "0" * 9]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(1, 40)))) for i in range(3000)]
    rows += [(-1, None), (-2, ""), (-3, "1 " * 20_000), (-4, "a." * 20_000 + "@b" + ".c" * 20_000), (-5, "7" * 50_000)]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, rows, extra=True)).collect()}
    for i, text in rows:
        assert {k: [(s.start, s.end) for s in got[i][k]] for k in KINDS} == brute(text), text


def test_words_that_give_an_entity_away_are_protected(spark):
    rows = [(i, f"filler number {'abcdefgh'[i % 8]} is the talk of the town today") for i in range(200)]
    rows += [(200 + i, f"{place} with Quillon reach ann@home.example or write the office") for i, place in enumerate(["lunch", "dinner", "the meeting"])]
    rows += [(300, "the office of the town and dinner")]
    docs = documents(spark, rows)
    found = find_personal_data(docs).join(docs, "doc_id").where("size(term) > 0")
    clean = found.select("doc_id", sanitise(F.col("text"), {k: F.col(k) for k in (*KINDS, "term")}).alias("clean")).collect()
    assert {r.doc_id for r in clean} == {200, 201, 202}
    assert all("Quillon" not in r.clean and "[EMAIL]" in r.clean and "ann@" not in r.clean and " the " in r.clean for r in clean)


FILLER = [(i, f"filler number {'abcdefgh'[i % 8]} is the talk of the town today") for i in range(200)]


def cleaned(spark, rows):
    docs = documents(spark, FILLER + rows)
    found = find_personal_data(docs).join(docs.distinct(), "doc_id").where("doc_id >= 200")
    return [r[0] for r in found.select(sanitise(F.col("text"), {k: F.col(k) for k in (*KINDS, "term")})).collect()]


def test_copied_documents_do_not_hide_a_name(spark):
    rows = [(200, "the talk with Quillon at ann@home.example today")]
    rows += [(201 + i, "the town is for Quillon or ann@home.example") for i in range(100)]
    clean = cleaned(spark, rows)
    assert len(clean) == 101 and all("[TERM]" in text and "Quillon" not in text for text in clean)


def test_a_name_far_from_the_address_is_protected(spark):
    rows = [(200 + i, f"Quillon {'is the talk of the town today ' * (5 + i)} ann@home.example") for i in range(3)]
    clean = cleaned(spark, rows)
    assert len(clean) == 3 and all(text.startswith("[TERM] is the talk") for text in clean)


def test_capitalised_names_beyond_ascii_are_protected(spark):
    rows = [(200 + i, f"the {word} of {name} at ann@home.example") for i, (word, name) in enumerate([("talk", "Élodie Жанна"), ("town", "Élodie Жанна")])]
    assert sorted(cleaned(spark, rows)) == [f"the {word} of [TERM] [TERM] at [EMAIL]" for word in ("talk", "town")]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_long_texts_that_share_an_address(spark):
    """Made-up words; nearly all of them give the address away, because no other text has them."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(letters[i // 26**k % 26] for k in range(4)) for i in range(50_000)]
    text = " ".join(words) + " mail a.b@example.org"
    rows = [(1, text), (2, text + " again")] + [(i, f"other text {i}") for i in range(3, 40)]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert len(found[1].term) == 50_001 and found[1].term[49_999][:2] == (249_995, 249_999)
