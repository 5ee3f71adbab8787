"""Text rules and small helpers that the training-data operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.session import checkpoint_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z and every other character as it is. Pure ASCII texts take the faster built-in."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, stored in the session's shared checkpoint folder, so that a lost executor
    never makes later steps repeat earlier ones. Spark removes the files once nothing refers to them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def key_bitmaps(keys: DataFrame, key: str, bits: int = 1 << 23) -> DataFrame:
    """A set of 64-bit keys as bitmaps, at most ``bits / 8`` bytes together (1 MB) however many keys there are."""
    slot = F.pmod(F.col(key), F.lit(bits)) + 1
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")
    )


def in_bitmaps(rows: DataFrame, key: str, bitmaps: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """``rows`` plus ``listed``: true where the key is in the set, and for few others while the set is below
    ``bits / 10`` keys. ``rows`` can't have columns ``part`` or ``bitmap``."""
    slot = F.pmod(F.col(key), F.lit(bits)) + 1
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (position % 8).cast("int")) == 1
    return (
        rows.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "part", "left")
        .withColumn("listed", F.coalesce(found, F.lit(False))).drop("part", "bitmap")
    )


def where_in_bitmaps(rows: DataFrame, key: str, bitmaps: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """Rows whose key may be in the set. It spares other rows the shuffle of an exact join that follows."""
    return in_bitmaps(rows, key, bitmaps, bits).where("listed").drop("listed")


def drop_rows(docs: DataFrame, identity: list[Column], gone: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``gone``, and the rows in ``repeated`` once. Both have ``id`` and ``key``, as
    ``identity`` gives them for a row of ``docs``. Only rows with such a key are moved."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), identity[0].alias("id"), identity[1].alias("key"))
    marked = in_bitmaps(rows, "key", key_bitmaps(gone.select("key").union(repeated.select("key")), "key"))
    left = gone.select(F.col("id").alias("gone_id"), F.col("key").alias("gone_key")).distinct()
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key"))
    checked = marked.where("listed").join(left, same, "left_anti").dropDuplicates(["id", "key"])
    return marked.where("NOT listed").select("row.*").unionByName(checked.select("row.*"))
