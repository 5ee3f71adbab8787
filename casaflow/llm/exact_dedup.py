"""Exact de-duplication over an extendible-hash index.

Texts are equal when they are identical after A-Z is lower-cased. Each text has
a 64-bit key; the index keeps one entry for every different text, in Parquet
files of the shared folder. A directory maps the leading bits of a key to a
bucket. It starts with one bucket and doubles while a bucket holds more keys
than its capacity, so every bucket is one contiguous range of keys.

The directory sends every key to the task that owns its bucket. There the texts of a key
form a chain, and comparing their bytes decides which are equal. A key that occurs once has
nothing to be compared with and travels without its text. Copies of a text collapse into at
most ``PARTS`` rows before they are sent, so a text with very many copies costs little.

Defined results for odd input: a null text counts as empty; a null id ranks
below every other id; rows that repeat both id and text are the same document
and get the same answer; an empty table gives an empty result. Only the id and
text columns are read, so other columns can have any name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.text import ascii_lower, cut_lineage, drop_rows, key_bitmaps, read_table, where_in_bitmaps
from casaflow.session import checkpoint_dir

#: The directory has at most 2**12 slots; fuller buckets then simply hold longer files.
MAX_DEPTH = 12
BUCKET_KEYS = 20_000
#: Copies of one text are summed in this many parts before the owner of its key sums them up.
PARTS = 64


def _entries(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("key", F.xxhash64("body"))


def _slot(key: Column, depth: int = MAX_DEPTH) -> Column:
    """The leading bits of a key, as a number from 0."""
    return F.shiftright(key, 64 - depth) + F.lit(1 << (depth - 1))


def grow_directory(keys_per_slot: dict[int, int], capacity: int = BUCKET_KEYS) -> list[int]:
    """The bucket of each slot of the finest directory, numbered in key order.

    Doubling the directory adds one leading bit; only buckets over capacity use it.
    """
    slots = 1 << MAX_DEPTH
    bounds, pending = [], [(0, slots)]
    while pending:
        start, width = pending.pop()
        keys = sum(n for slot, n in keys_per_slot.items() if start <= slot < start + width)
        if keys > capacity and width > 1:
            pending += [(start, width // 2), (start + width // 2, width // 2)]
        else:
            bounds.append((start, width))
    return [bucket for bucket, (_, width) in enumerate(sorted(bounds)) for _ in range(width)]


def build_index(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = BUCKET_KEYS,
) -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return each row's entry: id, key, digest.

    The index has one row for each different text: ``bucket, key, digest, keep_id, copies``.
    """
    texts = _entries(docs, id_col, text_col)
    entries = cut_lineage(texts.select("id", "key", F.unhex(F.sha2("body", 256)).alias("digest")))

    slots = entries.groupBy(_slot(F.col("key")).alias("slot")).agg(F.approx_count_distinct("key").alias("keys"))
    directory = grow_directory({r["slot"]: r["keys"] for r in slots.collect()}, capacity)
    bucket = F.element_at(F.lit(directory), (_slot(F.col("key")) + 1).cast("int")).alias("bucket")

    keys = entries.groupBy("key").agg(F.count("*").alias("copies"), F.max("id").alias("keep_id"), F.first("digest").alias("digest"))
    keys = cut_lineage(keys)
    candidates = where_in_bitmaps(texts, "key", key_bitmaps(keys.where("copies > 1"), "key"))
    fewer = candidates.groupBy("key", "body", F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")).agg(
        F.max("id").alias("keep_id"), F.count("*").alias("copies")
    )
    owned = fewer.select(bucket, "key", "body", "keep_id", "copies").repartition("bucket")
    chain = Window.partitionBy("bucket", "key")
    compared = (
        owned.groupBy("bucket", "key", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
        .withColumn("chained", F.sum("copies").over(chain)).where("chained > 1")
        .select("bucket", "key", F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "copies")
    )
    alone = keys.where("copies = 1").select(bucket, "key", "digest", "keep_id", "copies").repartition("bucket")
    alone.unionByName(compared).sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    return entries


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id, keep_id (the largest id with an equal text), copies, digest."""
    spark = docs.sparkSession
    path = path or f"{checkpoint_dir(spark)}/exact-index-{uuid.uuid4().hex}"
    entries = build_index(docs, path, id_col, text_col)
    index = spark.read.schema("key long, digest binary, keep_id long, copies long, bucket int").parquet(path)
    found = index.select("key", "digest", F.col("keep_id").cast(docs.schema[id_col].dataType), "copies")
    return entries.join(found, ["key", "digest"]).select(F.col("id").alias(id_col), "keep_id", "copies", "digest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text: the one with the largest id."""
    groups = cut_lineage(exact_groups(docs, id_col, text_col).select(
        F.col(id_col).alias("id"), F.xxhash64("digest").alias("key"), F.col("keep_id").eqNullSafe(F.col(id_col)).alias("stays")
    ))
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256))
    repeated = groups.groupBy("id", "key").count().where("count > 1")
    return drop_rows(docs, [F.col(id_col), F.xxhash64(digest)], groups.where("NOT stays"), repeated)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays for its text, the size of its group and the text's digest."""
    groups = exact_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
