import random
import re

import pytest
from pyspark.sql import functions as F

from casaflow.llm.decontaminate import benchmark_hits, decontaminate, find_items
from tests.llm.helpers import LOWER, documents, folder, sha256, texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def brute(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


def hits(row):
    return row.hits.n_words, sum(row.hits.ends) - sum(row.hits.starts), row.hits["items"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table_matches_brute_force(spark, name):
    bench = spark.read.parquet(f"{folder(name)}/benchmark.parquet").collect()
    items = [(r.item_id, words(r.text)) for r in bench if r.item_id is not None]
    nameless = [words(r.text) for r in bench if r.item_id is None]
    rows = texts(spark, name)[:300]
    got = {tuple(r) for r in benchmark_hits(spark, folder(name)).collect()}
    assert nameless == [] or name == "odd"
    for i, text in rows:
        n, hit, found = brute(text, items + [("", x) for x in nameless])
        found = [x for x in found if x]
        assert (i, n, hit, len(found), sha256(",".join(found)), hit > 0) in got


@pytest.mark.parametrize("block_words", [10**6, 12])
def test_random_words_match_brute_force(spark, block_words):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, say(rng.randint(0, 9))) for i in range(12)] + [(12, None), (12, say(6)), (13, "É-a b")]
    rows = [(i, say(rng.randint(0, 30))) for i in range(200)] + [(500, None), (501, ""), (502, "x é A, B"), (503, "c " * 50_000)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(documents(spark, rows, extra=True), bench, window=5, block_words=block_words)
    wanted = dict(rows)
    for row in found.collect():
        assert hits(row) == brute(wanted[row.doc_id], [(i, words(t)) for i, t in items], window=5)


def test_hit_passages_are_cut_and_covered_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, {item.upper()}! " + "after " * 20), (2, item), (3, "clean"), (4, None), (5, "")]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontaminate(documents(spark, rows, extra=True), bench).collect()}
    assert got == {1: "Before, ! " + "after " * 20, 3: "clean", 4: None, 5: ""}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(documents(spark, []), none).count() == 0
    row = find_items(documents(spark, [(1, "a b")]), none).select(F.col("hits.n_words"), F.size("hits.starts")).first()
    assert tuple(row) == (2, 0)
