"""Monthly series per market: forecast preparation, horizons and coverage checks.

Series are long rows ``(cbsa_code, report_date, value)`` aligned by date.
Gap-sensitive rules use range frames on the month index, so a missing month
is a missing row, never a silently shifted lag.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.dates import add_months_py, month_index, month_index_of, panel_months
from casaflow.operators.events import EVENTS_CTE, feed_a_events, listing_window
from casaflow.operators.panel import market_of_listing, market_sales_counts
from casaflow.sources.tables import read_table


def _sales(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    events = feed_a_events(read_table(spark, root, "status_events"), as_of, columns=["cbsa_id"])
    return market_sales_counts(events, as_of)


def forecast_inputs(sales: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 48, min_sales: int = 5) -> DataFrame:
    """The last ``months`` months of log sales per market, kept when every month has ``min_sales``.

    Months without sales count as 0, so a qualifying market has a row with
    enough sales in every month of the window.
    """
    _, end = panel_months(as_of)
    first = month_index_of(end) - months + 1
    last = sales.where(month_index(F.col("report_date")) >= first)
    ok = F.count(F.when(F.col("sales") >= min_sales, 1)).over(Window.partitionBy("cbsa_code"))
    return (
        last.withColumn("_ok", ok).where(F.col("_ok") == months)
        .select("cbsa_code", "report_date", "sales", F.log(F.col("sales").cast("double")).alias("log_sales"))
    )


def prepare_forecast_series(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, min_sales: int = 5) -> DataFrame:
    """Per market, the last 48 months of log sales counts, kept when every month has enough sales."""
    return forecast_inputs(_sales(spark, root, as_of), as_of, 48, min_sales)


PREPARE_FORECAST_SERIES_SQL = f"""
WITH {EVENTS_CTE},
fs AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'sale' GROUP BY ALL),
s AS (
  SELECT m.cbsa_code, last_day(fs.d) AS report_date, count(*) AS sales FROM fs JOIN mkt m USING (property_id, list_id)
  WHERE fs.d BETWEEN DATE '2021-08-01' AND DATE '2025-07-31' GROUP BY ALL
),
q AS (SELECT cbsa_code FROM s WHERE sales >= 5 GROUP BY ALL HAVING count(*) = 48)
SELECT s.cbsa_code, s.report_date, s.sales, ln(s.sales) AS log_sales FROM s JOIN q USING (cbsa_code)
"""


def extend_horizon(events: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 72, h: int = 12) -> DataFrame:
    """Per market: those of the last ``months`` month ends that have events ('actual'), then ``h`` future ones
    ('forecast'). A market whose events are all older has only future months."""
    _, end = panel_months(as_of)
    first = add_months_py(end.replace(day=1), -(months - 1))
    future = F.array(*[F.last_day(F.lit(add_months_py(end.replace(day=1), k))) for k in range(1, h + 1)])
    recent = F.when(F.col("event_date").between(F.lit(first), F.lit(end)), F.last_day("event_date"))

    def tagged(days: Column, kind: str) -> Column:
        return F.transform(days, lambda d: F.struct(d.alias("report_date"), F.lit(kind).alias("kind")))

    return (
        events.withColumn("cbsa_code", market_of_listing().over(listing_window()))
        .where(F.col("cbsa_code").isNotNull())
        .groupBy("cbsa_code").agg(F.collect_set(recent).alias("days"))  # at most ``months`` days
        .select("cbsa_code", F.inline(F.concat(tagged(F.col("days"), "actual"), tagged(future, "forecast"))))
    )


def extend_forecast_horizon(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each market's actual months followed by 12 future month ends, tagged actual or forecast."""
    events = feed_a_events(read_table(spark, root, "status_events"), as_of, columns=["cbsa_id"])
    return extend_horizon(events, as_of)


EXTEND_FORECAST_HORIZON_SQL = f"""
WITH {EVENTS_CTE},
a AS (
  SELECT DISTINCT m.cbsa_code, last_day(k.event_date) AS report_date
  FROM ek k JOIN mkt m USING (property_id, list_id)
  WHERE k.event_date BETWEEN DATE '2019-08-01' AND DATE '2025-07-31'
),
f AS (
  SELECT CAST(last_day(CAST(t AS DATE)) AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-08-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) g(t)
)
SELECT cbsa_code, report_date, 'actual' AS kind FROM a
UNION ALL
SELECT k.cbsa_code, f.report_date, 'forecast' FROM (SELECT DISTINCT cbsa_code FROM mkt) k CROSS JOIN f
"""


def contiguous_tail(sales: DataFrame, min_months: int = 60, max_gap_days: int = 31) -> DataFrame:
    """Per market: months after the last gap of over ``max_gap_days`` days, and whether enough remain."""
    w = Window.partitionBy("cbsa_code").orderBy("report_date")
    prev = F.lag("report_date").over(w)
    gap_start = F.when(F.datediff("report_date", prev) > max_gap_days, F.col("report_date"))
    marked = sales.withColumn("_g", gap_start)
    wall = Window.partitionBy("cbsa_code")
    tail = (
        marked.withColumn("_tail", F.coalesce(F.max("_g").over(wall), F.min("report_date").over(wall)))
        .where(F.col("report_date") >= F.col("_tail"))
        .groupBy("cbsa_code")
        .agg(F.min("report_date").alias("tail_start"), F.count(F.lit(1)).alias("tail_months"))
    )
    return tail.withColumn("acceptable", F.col("tail_months") >= min_months)


def coverage_tail(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, min_months: int = 60) -> DataFrame:
    """Per market, the unbroken tail of its monthly sales series and whether it is long enough."""
    return contiguous_tail(_sales(spark, root, as_of), min_months)


MARKET_SALES_COUNTS_CTE = """
fs AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'sale' GROUP BY ALL),
s AS (
  SELECT m.cbsa_code, last_day(fs.d) AS report_date, count(*) AS sales FROM fs JOIN mkt m USING (property_id, list_id)
  WHERE fs.d BETWEEN DATE '2017-08-01' AND DATE '2025-07-31' GROUP BY ALL
)"""

COVERAGE_TAIL_SQL = f"""
WITH {EVENTS_CTE}, {MARKET_SALES_COUNTS_CTE},
g AS (
  SELECT s.cbsa_code, max(s.report_date) AS gap_end FROM s
  WHERE s.report_date - (SELECT max(x.report_date) FROM s x WHERE x.cbsa_code = s.cbsa_code AND x.report_date < s.report_date) > 31
  GROUP BY ALL
),
t AS (
  SELECT s.cbsa_code, min(s.report_date) AS tail_start, count(*) AS tail_months
  FROM s LEFT JOIN g USING (cbsa_code) WHERE g.gap_end IS NULL OR s.report_date >= g.gap_end GROUP BY ALL
)
SELECT cbsa_code, tail_start, tail_months, tail_months >= 60 AS acceptable FROM t
"""


def jump_ratios(sales: DataFrame) -> DataFrame:
    """Per market month: larger over smaller of sales and each of its three previous present months."""
    w = Window.partitionBy("cbsa_code").orderBy("report_date")
    out = sales
    for k in (1, 2, 3):
        lag = F.lag("sales", k).over(w)
        lo = F.least(F.col("sales"), lag)
        hi = F.greatest(F.col("sales"), lag)
        out = out.withColumn(f"ratio_{k}", F.when(lag.isNotNull() & (lo != 0), hi / lo).cast("double"))
    lag1 = F.lag("sales", 1).over(w)
    return out.withColumn("direction", F.signum(F.col("sales") - lag1).cast("int")).withColumn(
        "max_ratio", F.greatest("ratio_1", "ratio_2", "ratio_3")
    ).select("cbsa_code", "report_date", "sales", "ratio_1", "ratio_2", "ratio_3", "direction", "max_ratio")


def sales_jump_ratios(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market month, how far the sales count jumped against each of the three previous months."""
    return jump_ratios(_sales(spark, root, as_of))


SALES_JUMP_RATIOS_SQL = f"""
WITH {EVENTS_CTE}, {MARKET_SALES_COUNTS_CTE},
l AS (
  SELECT *, lag(sales, 1) OVER w AS l1, lag(sales, 2) OVER w AS l2, lag(sales, 3) OVER w AS l3
  FROM s WINDOW w AS (PARTITION BY cbsa_code ORDER BY report_date)
),
r AS (
  SELECT cbsa_code, report_date, sales,
    CASE WHEN l1 IS NOT NULL AND least(sales, l1) <> 0 THEN greatest(sales, l1) / least(sales, l1) END AS ratio_1,
    CASE WHEN l2 IS NOT NULL AND least(sales, l2) <> 0 THEN greatest(sales, l2) / least(sales, l2) END AS ratio_2,
    CASE WHEN l3 IS NOT NULL AND least(sales, l3) <> 0 THEN greatest(sales, l3) / least(sales, l3) END AS ratio_3,
    CAST(sign(sales - l1) AS INTEGER) AS direction
  FROM l
)
SELECT *, greatest(ratio_1, ratio_2, ratio_3) AS max_ratio FROM r
"""
