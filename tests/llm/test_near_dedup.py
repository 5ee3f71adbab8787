import random

import pytest

from casaflow.llm import near_dedup
from casaflow.llm.near_dedup import Shingler, connected_components, drop_near_copies, near_duplicates, near_groups
from tests.llm.helpers import documents, folder, texts


def brute(rows, width, percent):
    """Set sizes and components by comparing all pairs."""
    def shingles(text):
        words = [w.decode() for w in (text or "").encode().lower().split()]
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))
    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if root[a] != root[b] and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y), 1):
                if 100 * len(x & y) >= percent * len(x | y):
                    old, new = root[a], root[b]
                    root = [new if r == old else r for r in root]
    smallest = {}
    for (i, _), r in zip(sets, root, strict=True):
        smallest[r] = min(smallest.get(r, i), i)
    return {(i, len(s), smallest[r]) for (i, s), r in zip(sets, root, strict=True)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table_matches_all_pairs(spark, name):
    rows = texts(spark, name)
    got = {tuple(r)[:3] for r in near_duplicates(spark, folder(name)).collect()}
    if all(i is not None for i, _ in rows) and len({i for i, _ in rows}) == len(rows):
        assert got == brute(rows, 3, 85)
    assert {(i, n) for i, n, _ in got} == {(i, len(Shingler(3)(t))) for i, t in rows}


def test_large_group_of_changed_copies_and_odd_texts(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(1500):  # more than one node holds; pairs lie on both sides of the threshold
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one two"), (5004, "ONE  two"), (5005, "y " * 30_000)]
    docs = documents(spark, rows, extra=True)
    assert {tuple(r)[:3] for r in near_groups(docs, width=5, percent=80).collect()} == brute(rows, 5, 80)


def test_pairs_at_the_threshold_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCS", 20)  # far fewer than share the template
    template, rows = [f"t{i}" for i in range(160)], []
    for i in range(600):  # 165 of 205 words in common within a pair, 160 of 210 otherwise
        for j in (0, 1):
            own = [f"p{i}x{k}" for k in range(5)] + [f"d{i}x{j}x{k}" for k in range(20)]
            rows.append((2 * i + j, " ".join(template + own)))
    groups = near_groups(documents(spark, rows), width=1, percent=80).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(i, i - i % 2) for i in range(1200)}


def test_edited_copies_that_are_similar_only_to_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCS", 20)
    rng = random.Random(4)
    original = [f"w{i}" for i in range(185)]
    rows = [(300, " ".join(original))]
    for i in range(500):  # 167 of 203 words in common with the original, about 151 of 219 with each other
        if i != 300:
            rows.append((i, " ".join(rng.sample(original, 167) + [f"d{i}x{k}" for k in range(18)])))
    groups = near_groups(documents(spark, rows), width=1, percent=80).collect()
    assert {r.component_id for r in groups} == {0}


def test_documents_that_share_half_their_words_branch_until_nodes_are_small(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCS", 100)
    rows = []
    for i in range(1000):  # half of the words are common to all
        own = [f"c{k}" for k in range(100)] + [f"p{i}x{k}" for k in range(100)]
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(own[:-20] + [f"q{i}"]))]
    found, leaves = [], near_dedup._leaves
    monkeypatch.setattr(near_dedup, "_leaves", lambda heads: found.append((heads, leaves(heads))) or found[0][1])
    groups = near_groups(documents(spark, rows), width=1, percent=80).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(i, i - i % 2) for i in range(2000)}
    heads, (small, _) = found[0]
    deeper = small.join(heads.selectExpr("explode(nodes) AS node"), "node", "left_anti").groupBy("node").count()
    assert 2 <= deeper.agg({"count": "max"}).first()[0] <= 100 and deeper.count() > 100


def test_short_texts_are_linked_as_reliably_as_long_ones(spark):
    rows = []
    for i in range(3000):  # 7 and 6 shingles
        words = [f"w{i}x{k}" for k in range(9)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-1]))]
    groups = near_groups(documents(spark, rows), width=3, percent=85).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(i, i - i % 2) for i in range(6000)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (1, text + " end"), (1, "another text under the same id"), (None, text), (7, None), (8, ""), (3, text)]
    kept = drop_near_copies(documents(spark, rows, extra=True)).collect()
    assert sorted((r.doc_id, len(r.text or "")) for r in kept) == [(1, 30), (1, len(text) + 4), (7, 0), (8, 0)]
    assert all(tuple(r)[2:] == tuple(range(12)) for r in kept)
    assert drop_near_copies(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    roots = {r.id: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}
