"""Window transforms over keyed panels of monthly series.

Every transform takes long rows ``(keys..., order, value)`` and partitions
its windows by the series keys, so a panel of many series spreads over the
cluster, one series per window partition. Positions come from the order
column, never from the physical row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def _safe_log(c: Column) -> Column:
    return F.when(c > 0, F.log(c))


def log_diff(series: DataFrame, keys: list[str], order: str, value: str = "value") -> DataFrame:
    """Adds ``log_diff`` = ln(value) - ln(previous value) and ``rebuilt``, its inverse.

    ``log_diff`` is NULL on a series' first row and wherever either value is
    NULL or not positive. ``rebuilt`` starts from the first value and applies
    the running sum of log differences, so it equals ``value`` until the first
    NULL difference after the first row, and is NULL from there on.
    """
    w = _w(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    prev = F.lag(v).over(w)
    diff = _safe_log(v) - _safe_log(prev)
    pos = F.row_number().over(w)
    out = series.withColumn("log_diff", diff).withColumn("_pos", pos)
    broken = F.sum(F.when((F.col("_pos") > 1) & F.col("log_diff").isNull(), 1).otherwise(0)).over(running)
    first = F.first(v).over(running)
    total = F.sum(F.coalesce(F.col("log_diff"), F.lit(0.0))).over(running)
    return out.withColumn("rebuilt", F.when(broken == 0, first * F.exp(total))).drop("_pos")


def lag_features(series: DataFrame, keys: list[str], order: str, value: str = "value", lags: int = 3) -> DataFrame:
    """Adds ``lag_1`` .. ``lag_n``: the value 1..n rows earlier in the series, NULL where absent."""
    w = _w(keys, order)
    out = series
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag_{k}", F.lag(value, k).over(w))
    return out


def interpolate_linear(series: DataFrame, keys: list[str], order: str, value: str = "value",
                       missing: Column | None = None, out: str = "filled") -> DataFrame:
    """Fills missing values linearly by position between the nearest known neighbours.

    A value is missing when it is NULL or when ``missing`` is true. Gaps at the
    start or end of a series have a known neighbour on one side only and stay NULL.
    """
    w = _w(keys, order)
    known = F.when(~missing, F.col(value)) if missing is not None else F.col(value)
    pos = F.row_number().over(w)
    df = series.withColumn("_pos", pos).withColumn("_known", known)
    point = F.when(F.col("_known").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("_known").alias("v")))
    before = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(point, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    df = df.withColumn("_b", before).withColumn("_a", after)
    b, a = F.col("_b"), F.col("_a")
    span = a["p"] - b["p"]
    line = b["v"] + (a["v"] - b["v"]) * F.try_divide(F.col("_pos") - b["p"], span)
    filled = F.when(F.col("_known").isNotNull(), F.col("_known")).when(b.isNotNull() & a.isNotNull(), line)
    return df.withColumn(out, filled).drop("_pos", "_known", "_b", "_a")


def split_train_test(series: DataFrame, keys: list[str], order: str, train: int = 48, test: int = 12) -> DataFrame:
    """Tags each series' first ``train`` rows 'train' and the next ``test`` rows 'test'; later rows drop."""
    n = F.row_number().over(_w(keys, order))
    return (
        series.withColumn("_n", n)
        .where(F.col("_n") <= train + test)
        .withColumn("split", F.when(F.col("_n") <= train, "train").otherwise("test"))
        .drop("_n")
    )


def rank_within(df: DataFrame, keys: list[str], order: list[Column], ties: str = "min", name: str = "rank"
                ) -> DataFrame:
    """Adds a rank within each key group: ``min`` (SQL rank), ``row`` (row number) or ``average`` of ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    if ties == "row":
        return df.withColumn(name, F.row_number().over(w))
    r = F.rank().over(w)
    if ties == "min":
        return df.withColumn(name, r)
    if ties != "average":
        raise ValueError(f"unknown ties rule {ties!r}")
    same = Window.partitionBy(*keys, *order)
    return df.withColumn(name, r + (F.count(F.lit(1)).over(same) - 1) / 2.0)


def restrict_to(df: DataFrame, keys: DataFrame, on: list[str], small: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys`` (a semi-join).

    ``small`` broadcasts the distinct keys; pass it only for key sets with a
    known bound (selected markets or series), else the join shuffles.
    """
    k = keys.select(*on).distinct()
    return df.join(F.broadcast(k) if small else k, on, "left_semi")
