"""Length reports, packing and the pipeline that ends in it."""

import itertools
import random

import corpus_pipeline
from casaflow.llm.packing import best_boundaries, pack
from casaflow.llm.token_counts import length_report, load_encoding, default_vocabulary, token_length
from tests.llm.helpers import documents, folder


def test_report_answers_every_limit(spark):
    rng = random.Random(4)
    lengths = [0, 0, 1023, 1024, 1025, 70_000] + [rng.randint(1, 5000) for _ in range(300)]
    rows = length_report(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        longer = [n for n in lengths if n > r.length]
        assert r.documents == lengths.count(r.length) and r.documents_longer == len(longer)
        assert r.tokens_within == sum(lengths) - sum(longer)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
        assert abs(r.share_within - (1 - len(longer) / len(lengths))) < 1e-9
    assert length_report(spark.createDataFrame([], "length long")).count() == 0


def test_token_length_counts_tokens(spark):
    rows = [(1, None), (2, ""), (3, "Hello, wörld 🙂"), (4, "a" * 20_000), (5, "<|endoftext|>")]
    encode = load_encoding(default_vocabulary()).encode_ordinary
    docs = documents(spark, rows, extra=True)
    got = {r.doc_id: r.n_tokens for r in docs.select("doc_id", token_length(docs.text).alias("n_tokens")).collect()}
    assert got == {i: len(encode(t or "")) for i, t in rows}


def test_boundaries_are_optimal():
    rng = random.Random(6)
    for _ in range(30):
        histogram = {n: rng.randint(1, 9) for n in rng.sample(range(50), rng.randint(1, 8))}
        padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in histogram.items())
        top = max(histogram)
        best = min(padding({*cut, top}) for k in range(3) for cut in itertools.combinations(histogram, k))
        got = best_boundaries(histogram, 3)
        assert got == sorted(got) and got[-1] == top and len(got) <= 3 and padding(got) == best


def test_every_token_has_one_place(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 5, 99, 100, 101, 350, rng.randint(1, 400)])) for i in range(2000)] + [(None, 7), (3, 7), (3, 7)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, length long"), context=100, buckets=4, batch_tokens=1000).toPandas()
    assert placed["length"].sum() == sum(n for _, n in rows) and placed["length"].max() == 100
    assert len(placed) == sum(max(1, -(-n // 100)) for _, n in rows)
    assert (placed["length"] <= placed["padded_length"]).all()
    batches = placed.groupby("batch_id")["padded_length"].agg(["sum", "nunique"])
    assert batches["sum"].max() <= 1000 and batches["nunique"].max() == 1
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_pipeline_keeps_documents_columns_until_it_packs(spark):
    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder("odd"))
        docs = docs.persist()
        assert 0 < docs.count() <= before or name == "packing"
        before = docs.count()
        assert name == "packing" or docs.columns == columns
