"""Line de-duplication across documents, answered with keep bitmaps instead of texts.

A line's key is the line without surrounding ASCII white space, A-Z lower-cased.
Keys of some length that occur in several documents lose all their lines except
in the document with the largest id. The key hashes are range-partitioned and
sorted by document and position, so equal lines lie together and even a line that
fills a third of the table spreads over several tasks; each task reduces a key to
one row before keys are counted.

The bitmap of a document is run-length compressed: ``runs`` holds the lengths of
alternating runs of lines, kept lines first. A document without an entry keeps
every line.

Defined results for odd input: a null or empty text is one empty line, which is
never dropped; a null id ranks below every other id; rows that repeat both id and
text are one document. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.text import ASCII_SPACE, ascii_lower, cut_lineage, read_table

#: Stands for a null id.
NO_ID = -(1 << 63)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document(id_col: str, text_col: str) -> list[Column]:
    """What tells documents apart: the id, and a hash of the text for ids that repeat."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text_col).alias("version")]


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``doc, version, runs`` for each document that loses lines."""
    lines = docs.select(*_document(id_col, text_col), F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
    keys = lines.withColumn("line", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))).where(
        F.length("line") >= min_chars
    )
    # Stored first, because dealing rows into ranges reads them twice.
    hashed = cut_lineage(keys.select(
        F.xxhash64("line").alias("key"), F.xxhash64(F.lit("second"), "line").alias("key2"), "doc", "version", "pos"
    ))
    sorted_keys = hashed.repartitionByRange("key", "key2", "doc", "version").sortWithinPartitions(
        "key", "key2", "doc", "version", "pos"
    )
    found = cut_lineage(
        sorted_keys.groupBy("key", "key2", "doc", "version").agg(F.collect_list("pos").alias("positions"))
    )
    shared = (
        found.groupBy("key", "key2").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs).drop("docs")
    )
    dropped = found.join(shared, ["key", "key2"]).where("doc != keeper")
    return (
        dropped.groupBy("doc", "version")
        .agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("dropped"))
        .select("doc", "version", _runs(F.col("dropped")).alias("runs"))
    )


def _runs(dropped: Column) -> Column:
    """Alternating run lengths, kept lines first, from the sorted positions of dropped lines."""
    gaps = F.transform(
        dropped,
        lambda pos, i: pos - F.when(i == 0, F.lit(-1)).otherwise(F.get(dropped, i - 1)) - 1,
    )
    # Every dropped line is a run of its own after the lines kept before it; runs of 0 kept lines join them.
    return F.flatten(F.transform(gaps, lambda gap: F.array(gap, F.lit(1))))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the dropped lines gone from the text, plus ``n_lines`` and ``n_dropped``, which take the place
    of columns of that name."""
    rows = docs.select(F.struct("*").alias("row"), *_document(id_col, text_col), _lines(F.col(text_col)).alias("lines"))
    dropped = F.flatten(
        F.transform(
            F.coalesce("runs", F.array().cast("array<int>")),
            lambda length, i: F.array_repeat(i % 2 == 1, length.cast("int")),
        )
    )
    kept = F.filter("lines", lambda _, i: ~F.coalesce(F.get(F.col("dropped"), i), F.lit(False)))
    text = F.when(F.col("runs").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    return (
        rows.join(bitmaps, ["doc", "version"], "left").withColumn("dropped", dropped)
        .select(
            *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns
              if c not in ("n_lines", "n_dropped")),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("dropped", lambda x: x)).cast("long").alias("n_dropped"),
        )
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them repeat elsewhere and go, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
