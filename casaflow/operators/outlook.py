"""Segment price outlook: smoothed prices of each market segment, with a year ahead.

Prices are forecast by least squares on a trend and one level per calendar month. Spark sums what that needs for each
series and calendar month, so all series are fitted in one aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.dates import month_end_of_index, month_index, month_index_of, panel_months
from casaflow.operators import panel as pn
from casaflow.operators.events import EVENTS_CTE, LISTING, feed_a_events
from casaflow.sources.tables import read_table

SEGMENTS = ["sfr_2_br", "sfr_3_br", "sfr_4_br", "sfr_5_br", "mfb_2_br", "mfb_3_br"]


def year_ahead(series: DataFrame, keys: list[str], last: int) -> DataFrame:
    """The 12 months after month ``last`` of each series of positive values: ``(*keys, i, value)``.

    ``series`` has a row for each month ``i``, over whole years. Logs are fitted, so growth and seasons are in percent."""
    ahead = (F.col("i") - last - 1) % 12
    by_month = series.withColumn("y", F.log("value")).groupBy(*keys, F.pmod(ahead, F.lit(12)).alias("k")).agg(
        F.avg("y").alias("level"), F.avg("i").alias("middle"),
        (F.covar_pop("y", F.col("i").cast("double")) * F.count("y")).alias("both"), (F.var_pop("i") * F.count("y")).alias("spread"),
    )
    every = Window.partitionBy(*keys)
    growth = F.sum("both").over(every) / F.sum("spread").over(every)
    month = F.col("k") + last + 1
    return by_month.withColumn("growth", growth).select(
        *keys, month.cast("int").alias("i"), F.exp(F.col("level") + F.col("growth") * (month - F.col("middle"))).alias("value")
    )


def price_outlook(monthly: DataFrame, markets: DataFrame, as_of: date = DEFAULT_AS_OF, history: int = 72, fitted: int = 48,
                  min_sales: int = 5) -> DataFrame:
    """Each market's ``history`` actual months and a year ahead, with the 3-month mean price of every segment.

    ``monthly`` has the sales and median price of segments by month. A segment is forecast if each of its last ``fitted``
    months had ``min_sales``; a mean is NULL unless all of its three months have a price."""
    _, end = panel_months(as_of)
    last = month_index_of(end)
    keys = ["cbsa_code", "segment"]
    prices = monthly.where("median_price IS NOT NULL").select(
        *keys, month_index(F.col("report_date")).alias("i"), F.col("median_price").cast("double").alias("value"), "sales"
    )
    recent = prices.where((F.col("i") > last - fitted) & (F.col("sales") >= min_sales))
    whole = recent.withColumn("_n", F.count("*").over(Window.partitionBy(*keys))).where(F.col("_n") == fitted)
    both = prices.drop("sales").unionByName(year_ahead(whole, keys, last))
    three = Window.partitionBy(*keys).orderBy("i").rangeBetween(-2, 0)
    smooth = both.withColumn("value", F.when(F.count("*").over(three) == 3, F.avg("value").over(three)))
    wide = smooth.groupBy("cbsa_code", "i").agg(*(F.max(F.when(F.col("segment") == s, F.col("value"))).alias(s) for s in SEGMENTS))
    months = F.explode(F.sequence(F.lit(last - history + 1), F.lit(last + 12))).alias("i")
    return markets.select("cbsa_code", months).join(wide, ["cbsa_code", "i"], "left").select(
        "cbsa_code", month_end_of_index(F.col("i")).alias("report_date"),
        F.when(F.col("i") <= last, "actual").otherwise("forecast").alias("kind"), *SEGMENTS,
    )


def segment_price_outlook(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month, actual then forecast: the smoothed median sale price with one column per segment."""
    events = feed_a_events(read_table(spark, root, "status_events"), as_of)
    markets = events.groupBy(*LISTING).agg(pn.market_of_listing().alias("cbsa_code")).where("cbsa_code IS NOT NULL")
    return price_outlook(pn.segment_sales(events, as_of), markets.select("cbsa_code").distinct(), as_of)


SEGMENT_PRICE_ACTUALS_SQL = f"""
WITH {EVENTS_CTE}, {pn.SALES_CTE}, {pn.SEGMENTS_CTE},
p AS (SELECT cbsa_code, segment, last_day(sale_date) AS m, CAST(quantile_disc(sale_price, 0.5) AS DOUBLE) AS price
  FROM sp JOIN mkt USING (property_id, list_id) JOIN segs USING (property_id, list_id) GROUP BY ALL),
g AS (SELECT cbsa_code, report_date FROM (SELECT DISTINCT cbsa_code FROM mkt) CROSS JOIN months WHERE report_date >= DATE '2019-08-31'),
s AS (SELECT g.cbsa_code, report_date, segment, CASE WHEN count(price) = 3 THEN avg(price) END AS price
  FROM g JOIN p ON p.cbsa_code = g.cbsa_code AND m BETWEEN last_day(report_date - INTERVAL 2 MONTH) AND report_date GROUP BY ALL)
SELECT g.cbsa_code, g.report_date, 'actual' AS kind, {', '.join(f"max(price) FILTER (segment = '{s}') AS {s}" for s in SEGMENTS)}
FROM g LEFT JOIN s USING (cbsa_code, report_date) GROUP BY ALL
"""
