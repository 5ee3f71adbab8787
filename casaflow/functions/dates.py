"""Calendar rules: month ends, month indexes and the reporting calendar."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = date(2099, 12, 31)
"""End date of an interval that is still open."""


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by one, so range frames work on it."""
    return F.year(d) * 12 + F.month(d) - 1


def month_index_of(d: date) -> int:
    return d.year * 12 + d.month - 1


def month_end_of_index(i: Column) -> Column:
    """Last day of the month with index ``i``."""
    return F.last_day(F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def last_day_of(d: date) -> date:
    nxt = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - timedelta(days=1)


def add_months_py(d: date, n: int) -> date:
    i = month_index_of(d) + n
    return date(i // 12, i % 12 + 1, 1)


def last_settled_month_end(as_of: date, delay_days: int = 16) -> date:
    """The snapshot month: the latest month whose end is before ``as_of - delay_days``."""
    cutoff = as_of - timedelta(days=delay_days)
    first = date(cutoff.year, cutoff.month, 1)
    return first - timedelta(days=1)


def panel_months(as_of: date, months: int = 96) -> tuple[date, date]:
    """First month start and last month end of the monthly panel.

    The panel starts ``months`` months before the month of ``as_of`` and ends
    with the last month that has ended before ``as_of``.
    """
    start = add_months_py(date(as_of.year, as_of.month, 1), -months)
    end = date(as_of.year, as_of.month, 1) - timedelta(days=1)
    if last_day_of(as_of) < as_of:
        end = last_day_of(as_of)
    return start, end


def month_spine(spark, as_of: date, years: int = 8):
    """Month ends from January of ``year(as_of) - years`` up to the last month end before ``as_of``."""
    from pyspark.sql import functions as G

    first = date(as_of.year - years, 1, 1)
    last = date(as_of.year, as_of.month, 1) - timedelta(days=1)
    n = month_index_of(last) - month_index_of(first)
    return spark.range(1).select(
        G.explode(G.sequence(G.lit(0), G.lit(n))).alias("k")
    ).select(G.last_day(G.add_months(G.lit(first), G.col("k"))).alias("report_date"))


def reporting_calendar(as_of: date, delay_days: int = 16) -> dict[str, date]:
    """The snapshot month (last settled month end), its mid-month label and the panel bounds."""
    snap = last_settled_month_end(as_of, delay_days)
    start, end = panel_months(as_of)
    return {"snapshot_month_end": snap, "snapshot_mid_month": snap.replace(day=15), "panel_start": start,
            "panel_end": end}
