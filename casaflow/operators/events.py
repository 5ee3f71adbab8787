"""The shared event table of feed A.

Every feed A analysis starts from the same events: live rows (not
deleted) dated in the look-back window, exact repeats counted once, with
board labels mapped to four statuses. A listing is ``(property_id, list_id)``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.status import FEED_A_DELISTED, map_status_a
from casaflow.sources.tables import scan_feed

LISTING = ["property_id", "list_id"]
EVENT_KEY = ["property_id", "list_id", "event_date", "status"]


def listing_window() -> Window:
    return Window.partitionBy(*LISTING)


def feed_a_events(raw: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 96,
                  columns: list[str] | None = None) -> DataFrame:
    """Live feed A events with ``event_date`` and the mapped ``status``.

    With ``columns`` unset, exact repeats are removed over every raw column,
    so value multiplicities (for price medians) follow distinct rows. Callers
    that only need distinct keys, dates or extremes pass ``columns``: the
    projection then runs before de-duplication and the scan reads only those
    columns, which gives the same answer for such consumers.
    """
    df = scan_feed(raw, "event_ts", as_of, months).where(~F.col("deleted"))
    if columns is not None:
        keep = list(dict.fromkeys([*LISTING, "event_ts", "status", *columns]))
        df = df.select(*keep).distinct()
    else:
        df = distinct_rows(df)
    return (
        df
        .withColumn("event_date", F.to_date("event_ts"))
        .withColumn("raw_status", F.col("status"))
        .withColumn("status", map_status_a(F.col("status")))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once, de-duplicated on a 96-bit fingerprint of the whole row.

    The fingerprint (xxhash64 and murmur3 over every column, and over which
    columns are NULL, because hashes skip NULLs) is computed at the scan; only it and the columns a query goes on to use cross the
    shuffle, instead of every raw column as with ``distinct()``.
    """
    cols = [F.col(c) for c in df.columns]
    cols += [c.isNull() for c in cols]
    return (
        df.withColumn("_fp64", F.xxhash64(*cols)).withColumn("_fp32", F.hash(*cols))
        .dropDuplicates(["_fp64", "_fp32"])
        .drop("_fp64", "_fp32")
    )


def event_keys(events: DataFrame) -> DataFrame:
    """Distinct ``(property_id, list_id, event_date, status)`` events."""
    return events.select(*EVENT_KEY).distinct()


def cbsa_as_int(col: str = "cbsa_id") -> Column:
    return F.expr(f"try_cast({col} AS INT)")


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# DuckDB text of the shared event table at the default as-of date, used by the SQL
# statements that state what each query returns.
EVENTS_CTE = f"""
ev_rows AS (
  SELECT DISTINCT * FROM status_events
  WHERE NOT deleted AND CAST(event_ts AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2025-08-20'
),
ev AS (
  SELECT * REPLACE (
      CASE WHEN status IN ({_sql_list(FEED_A_DELISTED)}) THEN 'delisted'
           WHEN status = 'Contingent' THEN 'active'
           WHEN status IN ('Active', 'Pending', 'Sale') THEN lower(status) END AS status),
    CAST(event_ts AS DATE) AS event_date
  FROM ev_rows
),
ek AS (SELECT DISTINCT property_id, list_id, event_date, status FROM ev),
mkt AS (
  SELECT property_id, list_id, max(TRY_CAST(cbsa_id AS INTEGER)) AS cbsa_code
  FROM ev GROUP BY ALL HAVING max(TRY_CAST(cbsa_id AS INTEGER)) IS NOT NULL
),
months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2017-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) t(m)
)"""
