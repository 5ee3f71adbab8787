import math
import re
from collections import Counter

import pytest

from casaflow.llm.ranked_search import ranked_documents, search_documents
from tests.llm.helpers import LOWER, documents, folder, texts


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    total, size = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        found = []
        for (doc, count), n in zip(counts, lengths, strict=True):
            score = 0
            for t in words & count.keys():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                score += weight * (10**9 * count[t] // (1000 * count[t] + 8 * (10 + 90 * n * total // size)))
            if score:
                found.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if no_id else doc, -score) for rank, (score, no_id, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_matches_brute_force(spark, name):
    items = spark.read.parquet(f"{folder(name)}/benchmark.parquet").select("item_id", "text").collect()
    got = ranked_documents(spark, folder(name)).collect()
    assert sorted(map(tuple, got), key=str) == brute(texts(spark, name), items)


def test_ties_batches_and_blocks(spark):
    """Many equal scores, over batches of a few rows and several blocks of items."""
    rows = [(i, f"red{i % 7} green{i % 5} blue {'grey ' * (i % 3)}") for i in range(500)]
    rows += [(None, "red1 green1 blue"), (501, None), (502, " ,. "), (3, "red3 green3 blue"), (503, "blue " * 50_000)]
    items = [(1, "RED1 green1"), (2, "blue"), (3, "grey, blue; red2"), (3, "green4"), (None, "green2"), (5, None), (6, "unknown")]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "16")
    try:
        queries = spark.createDataFrame(items, "item_id int, text string")
        got = search_documents(documents(spark, rows, extra=True), queries, block_chars=10).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got), key=str) == brute(rows, items)


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
