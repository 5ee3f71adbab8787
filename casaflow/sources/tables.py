"""Scans of the input tables, one Parquet file or folder per table."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow import DEFAULT_AS_OF
from casaflow.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def window_start(as_of: date, months: int = 96) -> date:
    """First day of the month ``months`` before the month of ``as_of``."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    return date(index // 12, index % 12 + 1, 1)


def scan_feed(df: DataFrame, ts_col: str, as_of: date = DEFAULT_AS_OF, months: int = 96) -> DataFrame:
    """Rows whose ``date(ts_col)`` lies in ``window_start(as_of, months)..as_of``.

    The bounds are timestamp literals on the raw column, so Parquet receives
    them as pushed filters and skips row groups outside the window.
    """
    lo = datetime.combine(window_start(as_of, months), datetime.min.time())
    hi = datetime.combine(as_of + timedelta(days=1), datetime.min.time())
    ts = F.col(ts_col)
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast(T.TimestampNTZType())
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast(T.TimestampNTZType())
    return df.where((ts >= lo_lit) & (ts < hi_lit))


def scan_feed_window(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, months: int = 96) -> DataFrame:
    """Feed A rows dated within the look-back window, unchanged and with every column."""
    return scan_feed(read_table(spark, root, "status_events"), "event_ts", as_of, months)


SCAN_FEED_WINDOW_SQL = """
SELECT * FROM status_events
WHERE CAST(event_ts AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2025-08-20'
"""


def read_stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Reads back a table just written from ``df``, with ``df``'s schema.

    A partitioned write of an empty result leaves no data files to infer a
    schema from; the written schema keeps such a table readable (and empty).
    """
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Delimited text with a header, typed by ``schema``; empty fields are NULL and malformed values too."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("emptyValue", None)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def save_table(df: DataFrame, path: str, mode: str = "replace", partition_by: list[str] | None = None) -> str:
    """Stores a query result under ``path`` and returns the folder written.

    ``replace`` writes a new version folder (``path/run_id=...``); readers take
    the newest version, and nothing already stored is deleted. ``append``
    adds the rows to ``path`` itself.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    if mode == "append":
        writer.mode("append").parquet(path)
        return path
    if mode != "replace":
        raise ValueError(f"unknown mode {mode!r}")
    target = f"{path}/run_id={datetime.now().strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    writer.mode("errorifexists").parquet(target)
    return target


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version that ``save_table`` finished under ``path``; one whose write was cut off doesn't count."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/run_id=*/_SUCCESS")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((file.getPath().getParent().toString() for file in files), default=None)


def source_version(spark: SparkSession, root: str, *names: str) -> str:
    """A name for the present content of some input tables: it changes with their sizes and times of writing."""
    seen = [root]
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        seen += [name, files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()]
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]
