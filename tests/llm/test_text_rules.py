import math
import re
from collections import Counter

import pytest

from casaflow.llm import text_rules
from casaflow.llm.text import cut_lineage
from casaflow.llm.text_rules import judge_texts, quality_rules
from tests.llm.helpers import documents, folder, texts

SPACES = " \t\n\x0b\x0c\r"


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute(text):
    words, lines = words_of(text), (text or "").split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    uses, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if uses[window] > 1:
            repeated.update(range(i, i + 8))
    dup = sum(line in lines[:i] for i, line in enumerate(lines) if line.strip(SPACES))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, dup, len(repeated), failed


def distance(a, b):
    total = 0
    for x in set(a) | set(b):
        p, q = a[x] / sum(a.values()), b[x] / sum(b.values())
        total += sum(u * math.log2(2 * u / (p + q)) for u in (p, q) if u)
    return math.sqrt(max(total, 0) / 2)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_of_whole_table_match_brute_force(spark, name):
    rows = quality_rules(spark, folder(name)).collect()
    got = sorted(((r.doc_id, *r[1:7]) for r in rows), key=str)
    assert got == sorted(((i, *brute(t)) for i, t in texts(spark, name)), key=str)
    assert all(not (r.base_failed and r.kept) for r in rows)


def test_distances_from_the_language(spark):
    """The texts are made up: plain sentences with rare words, and one that shouts."""
    plain = "the house of the sun and the moon Stands on 12 hills, near the sea. "
    shouted = "BUY THIS NOW $$$ BEST *** PRICE ### EVER &&& "
    rows = [(i, plain + " ".join(f"word{'abcdefghij'[j % 10] * (i + j % 7 + 1)}" for j in range(60)), "en") for i in range(40)]
    rows += [(100, " ".join(f"{w}{'QRSTUVWXYZ'[i % 10] * (i % 9 + 1)}" for i, w in enumerate(shouted.split() * 9)), "en"), (101, "ein kurzer Text", None)]
    got = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[0].kept and not got[100].kept and not got[100].base_failed
    assert got[101].character_distance is None and got[101].word_distance is None

    english = [t for _, t, lang in rows if lang]
    count = lambda t: Counter("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "." if c in ".,;:!?'\"()-" else "*" for w in words_of(t) for c in w)
    everything = sum(map(count, english), Counter())
    for i in (0, 7, 100):
        assert got[i].character_distance == pytest.approx(distance(count(rows[min(i, 40)][1]), everything))

    plain_words = lambda t: [w.lower() for w in words_of(t)]
    uses = Counter(w for t in english for w in plain_words(t))
    common = sorted(uses, key=lambda w: (-uses[w], w))[:30]
    fold = lambda words: Counter(w if w in common else "" for w in words)
    for i in (0, 7, 100):
        want = distance(fold(plain_words(rows[min(i, 40)][1])), fold(uses.elements()))
        assert got[i].word_distance == pytest.approx(want)


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "a b"), (5, "x " * 100_000), (5, "x " * 100_000), (6, "ab " * 8 + "cd"), (7, "É é ß x")]
    docs = documents(spark, rows, extra=True).selectExpr("*", "'' as lang", "1 as words", "2 as characters", "3 as counts", "4 as common")
    got = judge_texts(docs).collect()
    assert sorted(((r.doc_id, *r[1:7]) for r in got), key=str) == sorted(((i, *brute(t)) for i, t in rows), key=str)


def test_empty_table(spark):
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_references_count_words_of_any_case_and_shuffle_them_once(spark, monkeypatch):
    # Made-up texts: capitals, a final sigma, a backslash, white space of all kinds, repeated, blank and missing values.
    docs = spark.createDataFrame([
        (1, "The cat, the\tCAT ΟΔΟΣ οδος", "en"), (1, "The cat, the\tCAT ΟΔΟΣ οδος", "en"),
        (2, "a\\b A\\B 12\n\n7", "de"), (3, " \n ", "fr"), (4, None, "it"), (5, "x", None), (None, "X y", ""),
    ], "doc_id long, text string, lang string")
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(text_rules, "cut_lineage", stored)
    found = {r.lang: (r.characters, r.common, r.words) for r in text_rules.language_references(docs).collect()}
    assert found == {
        "en": ([24, 16, 0, 2, 0], ["the", "οδος", "cat", "cat,"], [4, 4, 2, 2, 0]),
        "de": ([2, 2, 3, 0, 2], ["12", "7"], [1, 1, 2]),
        "fr": ([0, 0, 0, 0, 0], None, None),
        "": ([2, 1, 0, 0, 0], ["x", "y"], [2, 1, 0]),
    }
    by_word = re.findall(r"hashpartitioning\(lang#\d+, (?!class)\w+#", "".join(plans))
    assert len(by_word) == 1
