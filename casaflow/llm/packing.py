"""Packing by optimal length buckets.

Documents are cut into sequences of at most one context. Dynamic programming over the
histogram of sequence lengths (one row per length, so never more than the context) finds
the bucket boundaries with the least padding. Inside a bucket every sequence is padded to
the boundary, and batches hold as many as the token budget allows.

A bucket is dealt into shards by a hash, each worth ``SHARD_BATCHES`` full batches, so
batches of one bucket form in many tasks; only the last batch of a shard can be short.

Defined results for odd input: a document without tokens is one sequence of length 0;
repeated rows get a place each; an empty table has no batches. Only the id and text
columns are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, read_table
from casaflow.llm.token_counts import token_length

CONTEXT = 4_096
BUCKETS = 12
BATCH_TOKENS = 131_072
SHARD_BATCHES = 64


def best_boundaries(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` boundaries, the last at the longest length, that minimise total padding."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    rows = np.concatenate([[0], counts.cumsum()])
    tokens = np.concatenate([[0], (counts * lengths).cumsum()])
    size = len(lengths)
    cost = np.full(size + 1, np.inf)  # least padding of the first i lengths
    cost[0], cuts = 0, []
    for _ in range(min(buckets, size)):
        new, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
        new[0] = 0
        for end in range(1, size + 1):
            padding = cost[:end] + (rows[end] - rows[:end]) * lengths[end - 1] - (tokens[end] - tokens[:end])
            cut[end] = padding.argmin()
            new[end] = padding[cut[end]]
        cost = new
        cuts.append(cut)
    bounds, end = [], size
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def pack(
    lengths: DataFrame, id_col: str = "doc_id", context: int = CONTEXT, buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """From rows of an id and ``length``: every sequence with its place.

    ``start`` and ``length`` say which tokens of the document it holds; ``padded_length`` is its bucket's
    boundary; sequences with the same ``batch_id`` form a batch."""
    parts = F.greatest(F.ceil(F.col("length") / context), F.lit(1)).cast("int")
    sequences = cut_lineage(
        lengths.select(id_col, "length", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).select(
            id_col, (F.col("part") * context).cast("long").alias("start"),
            F.least(F.col("length") - F.col("part") * context, F.lit(context)).cast("int").alias("length"),
        )
    )
    histogram = {r["length"]: r["count"] for r in sequences.groupBy("length").count().collect()}
    bounds = best_boundaries(histogram, buckets) or [context]
    per_batch = [max(1, batch_tokens // max(1, bound)) for bound in bounds]
    in_bucket = [sum(n for size, n in histogram.items() if low < size <= high) for low, high in zip([-1, *bounds], bounds)]
    shards = [max(1, round(n / (rows * SHARD_BATCHES))) for n, rows in zip(in_bucket, per_batch, strict=True)]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.lit(values), F.col("bucket") + 1)

    bucket = sum(((F.col("length") > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
    place = F.xxhash64(id_col, "start", "length")
    order = Window.partitionBy("bucket", "shard").orderBy("place", id_col)
    return (
        sequences.withColumn("bucket", bucket).withColumn("place", place)
        .withColumn("shard", F.pmod("place", of_bucket(shards)).cast("int"))
        .withColumn("batch", ((F.row_number().over(order) - 1) / of_bucket(per_batch)).cast("int"))
        .select(
            id_col, "start", "length", of_bucket(bounds).alias("padded_length"),
            F.concat_ws("-", "bucket", "shard", "batch").alias("batch_id"),
        )
    )


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``pack`` for texts, measured in tokens."""
    return pack(docs.select(id_col, token_length(F.col(text_col)).alias("length")), id_col, **limits)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every sequence of every document in token-budget batches."""
    return pack_documents(read_table(spark, folder, "documents"))
