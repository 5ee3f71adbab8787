"""Deliveries of comma-separated text files: good records become a typed table, bad ones are kept with a reason.

A record is parsed as text first and its values are then converted, which tells a record with
too few or too many fields from one with a value that doesn't fit its column. Text keeps commas,
quotes, line breaks and outer spaces; empty text is NULL. Since quoted text can hold line breaks,
one task reads a file from start to end; a large delivery should come in many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow.sources.tables import save_table

RECORD = "_record"


def read_records(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """The records under a header, with the columns of ``schema``, ``_record`` (the record as text, for bad ones)
    and ``_reason``: ``fields``, ``type`` or NULL. Values that don't fit are NULL."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in [*schema, T.StructField(RECORD, T.StringType())]])
    text = (
        spark.read.schema(as_text).option("header", True).option("multiLine", True).option("escape", '"')
        .option("columnNameOfCorruptRecord", RECORD).option("columnPruning", False).csv(paths)
    )
    text = text.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema), RECORD)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    unfit = reduce(lambda a, b: a | b, (F.col(name).isNotNull() & value.isNull() for name, value in typed.items()))
    reason = F.when(F.col(RECORD).isNotNull(), "fields").when(unfit, "type")
    whole = F.coalesce(RECORD, F.to_csv(F.struct(*schema.names), {"escape": '"'}))
    return text.select(
        *(value.alias(name) for name, value in typed.items()), F.when(reason.isNotNull(), whole).alias(RECORD), reason.alias("_reason")
    )


def load_records(spark: SparkSession, paths: str | list[str], schema: T.StructType, out: str) -> tuple[str, str]:
    """Writes the good records to a typed table and the bad ones, whole, to a quarantine table, both new versions
    under ``out``. Returns their folders. The quarantine has ``record``, ``reason`` and the first column, as far as known.

    The files are parsed once: until both tables are written, the records stay on the executors' disks."""
    records = read_records(spark, paths, schema).persist(StorageLevel.DISK_ONLY)
    try:
        good = save_table(records.where("_reason IS NULL").select(*schema.names), f"{out}/records")
        bad = records.where("_reason IS NOT NULL").select(
            schema.names[0], F.col("_reason").alias("reason"), F.col(RECORD).alias("record")
        )
        return good, save_table(bad, f"{out}/quarantine")
    finally:
        records.unpersist()
