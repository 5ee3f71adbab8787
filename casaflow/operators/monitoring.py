"""Checks of the feeds themselves: what arrives when, what each feed misses, and which published figures change later."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import add_months_py, month_end_of_index, month_index, month_index_of, panel_months
from casaflow.operators import panel as pn
from casaflow.operators.areas import median_of_counts
from casaflow.operators.events import LISTING, cbsa_as_int, distinct_rows
from casaflow.session import checkpoint_dir
from casaflow.sources.tables import newest_version, read_table, save_table, scan_feed, window_start

SETTLE_DAYS = 16
COUNTS = ["row_count", "repeats", "retracted", "late", "bad_address", "bad_price"]


def arrivals(raw: DataFrame) -> DataFrame:
    """Per board and arrival month: all rows, and those that are repeated, retracted, late or unusable.

    Months without arrivals count as 0, from a board's first month through the latest of the whole feed."""
    columns = [F.col(c) for c in raw.columns]
    columns += [c.isNull() for c in columns]
    faults = {
        "retracted": F.col("deleted"),
        "late": F.to_date("received_ts") > F.date_add(F.last_day(F.to_date("event_ts")), SETTLE_DAYS),
        "bad_address": F.col("street_number").isNull() | F.col("street_name").isNull() | F.col("zip").isNull()
        | ~F.col("street_number").rlike("[1-9]"),
        "bad_price": F.col("price").isNull() | ~F.col("price").between(50_000, 99_999_999),
    }
    month = month_index(F.col("received_ts")).alias("i")
    # Equal rows share a board, a month and every fault, so one row with their number stands for them.
    rows = raw.select("source_name", month, F.xxhash64(*columns).alias("h1"), F.hash(*columns).alias("h2"),
                      *(F.coalesce(c, F.lit(False)).alias(k) for k, c in faults.items()))
    unlike = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    counted = unlike.groupBy("source_name", "i").agg(
        F.sum("n").alias("row_count"), F.sum(F.col("n") - 1).alias("repeats"),
        *(F.sum(F.when(F.col(k), F.col("n")).otherwise(0)).alias(k) for k in faults),
    )
    latest = raw.agg(month_index(F.max("received_ts")).alias("latest"))
    by_month = Window.partitionBy("source_name").orderBy("i")
    # Each month with arrivals is followed by the empty ones up to the next.
    until = F.coalesce(F.lead("i").over(by_month) - 1, F.col("latest"))
    filled = counted.crossJoin(F.broadcast(latest)).withColumn("until", until).withColumn("month", F.explode(F.sequence("i", "until")))
    return filled.select(
        "source_name", F.col("month").alias("i"), *(F.when(F.col("month") == F.col("i"), F.col(c)).otherwise(0).alias(c) for c in COUNTS)
    )


def feed_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per board and arrival month: volume, repeats, retractions, late and unusable rows, and volume against the last 3 months."""
    before = Window.partitionBy("source_name").orderBy("i").rowsBetween(-3, -1)
    mean = F.when(F.count("*").over(before) == 3, F.avg("row_count").over(before))
    return arrivals(read_table(spark, root, "status_events")).select(
        "source_name", month_end_of_index(F.col("i")).alias("report_date"), *COUNTS,
        F.when(mean > 0, F.col("row_count") / mean).alias("volume_ratio"),
    )


FEED_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT *, last_day(received_ts) AS m FROM status_events),
u AS (SELECT source_name, m, count(*) AS kinds FROM (SELECT DISTINCT * FROM r) GROUP BY ALL),
c AS (
  SELECT source_name, m, count(*) AS row_count, count(*) FILTER (deleted) AS retracted,
    count(*) FILTER (CAST(received_ts AS DATE) > last_day(event_ts) + 16) AS late,
    count(*) FILTER (street_number IS NULL OR street_name IS NULL OR zip IS NULL
      OR NOT regexp_matches(street_number, '[1-9]')) AS bad_address,
    count(*) FILTER (price IS NULL OR price NOT BETWEEN 50000 AND 99999999) AS bad_price
  FROM r GROUP BY ALL
),
g AS (
  SELECT source_name, last_day(CAST(t AS DATE)) AS m
  FROM (SELECT source_name, date_trunc('month', min(received_ts)) AS lo FROM r GROUP BY ALL),
    (SELECT max(received_ts) AS hi FROM r), generate_series(lo, hi, INTERVAL 1 MONTH) s(t)
),
f AS (SELECT source_name, m, coalesce(row_count, 0) AS row_count, coalesce(row_count - kinds, 0) AS repeats,
    coalesce(retracted, 0) AS retracted, coalesce(late, 0) AS late, coalesce(bad_address, 0) AS bad_address,
    coalesce(bad_price, 0) AS bad_price
  FROM g LEFT JOIN c USING (source_name, m) LEFT JOIN u USING (source_name, m))
SELECT source_name, m AS report_date, row_count, repeats, retracted, late, bad_address, bad_price,
  (SELECT CASE WHEN count(*) = 3 AND sum(p.row_count) > 0 THEN f.row_count / avg(p.row_count) END FROM f p
   WHERE p.source_name = f.source_name AND p.m < f.m AND p.m >= last_day(f.m - INTERVAL 3 MONTH)) AS volume_ratio
FROM f
"""


def feed_sales(a: DataFrame, b: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The sales that each feed reports: ``feed, seller, listing, sold_on`` and the ``home`` id that both feeds share."""
    live = scan_feed(a, "event_ts", as_of).where(~F.col("deleted") & (F.col("status") == "Sale"))
    closed = b.where(
        (F.lower("status") == "closed") & (F.lower("source_status") == "sold") & F.col("source_id").isNotNull()
        & F.col("source_listing_id").isNotNull() & F.col("sale_date").between(F.lit(window_start(as_of)), F.lit(as_of))
    )

    def sales(rows: DataFrame, feed: str, seller: str, listing: str, day: Column) -> DataFrame:
        return rows.groupBy(F.col(seller).alias("seller"), F.col(listing).alias("listing")).agg(
            F.min(day).alias("sold_on"), F.min("alt_id").alias("home")
        ).select(F.lit(feed).alias("feed"), "seller", "listing", "sold_on", "home")

    return sales(live, "a", "property_id", "list_id", F.to_date("event_ts")).unionByName(
        sales(closed, "b", "source_id", "source_listing_id", F.col("sale_date"))
    )


def nearest_in_other_feed(sales: DataFrame, within: int = 31) -> DataFrame:
    """Per feed, home and day of sale: the number of sales, and the days to the other feed's nearest sale if close enough.

    Only one row for each day of a home is compared, by a window over time, so no pairs of sales are formed."""
    days = sales.groupBy("home", "feed", "sold_on").agg(F.count("*").alias("n"))
    day = F.unix_date("sold_on")
    time = Window.partitionBy("home").orderBy(day)
    gap = F.lit(None).cast("int")
    for feed, other in (("a", "b"), ("b", "a")):
        there = F.when(F.col("feed") == other, day)
        before = day - F.max(there).over(time.rangeBetween(-within, 0))
        after = F.min(there).over(time.rangeBetween(0, within)) - day
        gap = F.when((F.col("feed") == feed) & F.col("home").isNotNull(), F.least(before, after)).otherwise(gap)
    return days.withColumn("gap", gap)


def reconcile_feed_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Per feed and month: sales, those that the other feed reports too or misses, and how far their dates differ.

    The missing sales themselves are stored under ``out/missing_sales``, by default in the shared checkpoint folder."""
    start, end = panel_months(as_of)
    base = out or f"{checkpoint_dir(spark)}/feed_sales"
    stored = spark.read.parquet(save_table(
        feed_sales(read_table(spark, root, "status_events"), read_table(spark, root, "listing_snapshots"), as_of), f"{base}/sales"
    ))
    days = nearest_in_other_feed(stored)
    lonely = days.where("home IS NOT NULL AND gap IS NULL")
    save_table(stored.join(lonely, ["home", "feed", "sold_on"], "left_semi"), f"{base}/missing_sales")
    months = days.where(pn.in_panel("sold_on", start, end)).withColumn("report_date", F.last_day("sold_on"))
    keys = ["feed", "report_date"]

    def total(when: str) -> Column:
        return F.sum(F.expr(f"CASE WHEN {when} THEN n ELSE 0 END"))

    counts = months.groupBy(*keys).agg(
        F.sum("n").alias("sales"), total("home IS NULL").alias("no_home"), total("gap IS NOT NULL").alias("matched"),
        total("home IS NOT NULL AND gap IS NULL").alias("missing"),
    )
    gaps = months.where("gap IS NOT NULL").groupBy(*keys, "gap").agg(F.sum("n").alias("n"))
    return counts.join(median_of_counts(gaps, keys, "gap", "median_gap_days"), keys, "left")


RECONCILE_FEED_SALES_SQL = """
WITH s AS (
  SELECT 'a' AS feed, property_id AS x, list_id AS y, min(CAST(event_ts AS DATE)) AS d, min(alt_id) AS home FROM status_events
  WHERE status = 'Sale' AND NOT deleted AND CAST(event_ts AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2025-08-20' GROUP BY ALL
  UNION ALL
  SELECT 'b', source_id, source_listing_id, min(sale_date), min(alt_id) FROM listing_snapshots
  WHERE lower(status) = 'closed' AND lower(source_status) = 'sold' AND source_id IS NOT NULL AND source_listing_id IS NOT NULL
    AND sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-08-20' GROUP BY ALL
),
m AS (SELECT *, (SELECT min(abs(o.d - s.d)) FROM s o WHERE o.home = s.home AND o.feed <> s.feed AND abs(o.d - s.d) <= 31) AS gap FROM s)
SELECT feed, last_day(d) AS report_date, count(*) AS sales, count(*) - count(home) AS no_home, count(gap) AS matched,
  count(home) - count(gap) AS missing, CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap_days
FROM m WHERE d <= DATE '2025-07-31' GROUP BY ALL
"""


def known_rows(raw: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """What a refresh can know, each with the day ``known`` from which it does.

    The first table has each market that a listing's rows name; the second the prices and sales of the days on which a
    listing sold. Every later refresh filters these by day instead of reading the feed again."""
    seen = F.greatest(F.to_date("received_ts"), F.to_date("event_ts"))
    live = scan_feed(raw, "event_ts", as_of).where(~F.col("deleted") & (F.to_date("received_ts") <= F.lit(as_of)))
    markets = live.groupBy(*LISTING, cbsa_as_int().alias("cbsa_code")).agg(F.min(seen).alias("known")).where("cbsa_code IS NOT NULL")
    rows = distinct_rows(live).select(*LISTING, F.to_date("event_ts").alias("day"), (F.col("status") == "Sale").alias("sale"), "price",
                                      seen.alias("known"))
    sold = F.bool_or("sale").over(Window.partitionBy(*LISTING, "day"))
    return markets, rows.withColumn("_sold", sold).where("_sold").drop("_sold")


def market_figures(markets: DataFrame, sales: DataFrame, refresh_date: date, start: date) -> DataFrame:
    """Sales and median price per market and month as a refresh on ``refresh_date`` publishes them; 0 where none sold."""
    last = month_index_of(refresh_date) - 1
    known = F.col("known") <= F.lit(refresh_date)
    homes = markets.where(known).groupBy(*LISTING).agg(F.max("cbsa_code").alias("cbsa_code"))
    rows = sales.where(known).withColumn("sold_on", F.min(F.when(F.col("sale"), F.col("day"))).over(Window.partitionBy(*LISTING)))
    first = rows.where("day = sold_on").groupBy(*LISTING, "sold_on").agg(lower_median(pn.VALID_PRICE).alias("price"))
    sold = first.join(homes, LISTING).groupBy("cbsa_code", month_index(F.col("sold_on")).alias("i")).agg(
        F.count("*").alias("sales"), lower_median("price").alias("price")
    )
    months = F.explode(F.sequence(F.lit(month_index_of(start)), F.lit(last))).alias("i")
    return homes.select("cbsa_code").distinct().select("cbsa_code", months).join(sold, ["cbsa_code", "i"], "left").select(
        "cbsa_code", month_end_of_index(F.col("i")).alias("report_date"), F.coalesce("sales", F.lit(0)).alias("sales"), "price"
    )


def restated(old: DataFrame, new: DataFrame) -> DataFrame:
    """The figures that both versions cover and that differ, with their old and new values."""
    keys = ["cbsa_code", "report_date"]
    both = old.withColumnsRenamed({"sales": "old_sales", "price": "old_price"}).join(
        new.withColumnsRenamed({"sales": "new_sales", "price": "new_price"}), keys
    )
    same = F.col("old_sales").eqNullSafe(F.col("new_sales")) & F.col("old_price").eqNullSafe(F.col("new_price"))
    return both.where(~same).select(*keys, "old_sales", "new_sales", "old_price", "new_price")


def _run_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the shared checkpoint folder."""
    from casaflow.plans.refresh import _stage_run

    return _stage_run(spark, name)


def refresh_restatements(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, refreshes: int = 13,
                         out: str | None = None) -> DataFrame:
    """The published market figures that each monthly refresh restated, with old and new values.

    Each refresh stores its figures as a version of its own under ``out`` and is compared with the newest earlier
    refresh that finished; one whose write was cut off is passed over. ``out`` defaults to the shared checkpoint folder."""
    known_markets, known_sales = known_rows(read_table(spark, root, "status_events"), as_of)
    base = out or _run_folder(spark, "refresh_versions")
    markets = spark.read.parquet(save_table(known_markets, f"{base}/known_markets"))
    sales = spark.read.parquet(save_table(known_sales, f"{base}/known_sales"))
    dates = [add_months_py(as_of.replace(day=1), -k).replace(day=as_of.day) for k in reversed(range(refreshes))]
    log = None
    for n, day in enumerate(dates):
        figures = market_figures(markets, sales, day, window_start(as_of))
        save_table(figures, f"{base}/figures/{day}")
        earlier = next((p for d in reversed(dates[:n]) if (p := newest_version(spark, f"{base}/figures/{d}"))), None)
        if earlier:
            new = spark.read.schema(figures.schema).parquet(newest_version(spark, f"{base}/figures/{day}"))
            changes = restated(spark.read.schema(figures.schema).parquet(earlier), new).select(F.lit(day).alias("refresh_date"), "*")
            log = changes if log is None else log.unionByName(changes)
    return spark.read.schema(log.schema).parquet(save_table(log, f"{base}/restatements"))


REFRESH_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(event_ts AS DATE) AS d FROM status_events WHERE NOT deleted),
v AS (SELECT CAST(t AS DATE) AS v FROM generate_series(TIMESTAMP '2024-08-20', TIMESTAMP '2025-08-20', INTERVAL 1 MONTH) g(t)),
k AS (SELECT v, r.* FROM v JOIN r ON CAST(received_ts AS DATE) <= v AND d BETWEEN DATE '2017-08-01' AND v),
l AS (SELECT v, property_id, list_id, max(TRY_CAST(cbsa_id AS INTEGER)) AS m, min(d) FILTER (status = 'Sale') AS sold FROM k GROUP BY ALL),
p AS (SELECT v, m, sold, quantile_disc(CASE WHEN price BETWEEN 50000 AND 99999999 THEN price END, 0.5) AS price
  FROM l JOIN k USING (v, property_id, list_id) WHERE d = sold AND m IS NOT NULL GROUP BY v, m, sold, property_id, list_id),
s AS (SELECT v, m, last_day(sold) AS e, count(*) AS sales, CAST(quantile_disc(price, 0.5) AS INTEGER) AS price FROM p GROUP BY ALL),
g AS (SELECT DISTINCT v, m, last_day(CAST(t AS DATE)) AS e
  FROM (SELECT DISTINCT v, m FROM l WHERE m IS NOT NULL), generate_series(TIMESTAMP '2017-08-01', v - INTERVAL 1 MONTH, INTERVAL 1 MONTH) q(t)),
f AS (SELECT v, m, e, coalesce(sales, 0) AS sales, price FROM g LEFT JOIN s USING (v, m, e))
SELECT n.v AS refresh_date, n.m AS cbsa_code, n.e AS report_date, o.sales AS old_sales, n.sales AS new_sales,
  o.price AS old_price, n.price AS new_price
FROM f n JOIN f o ON o.m = n.m AND o.e = n.e AND o.v = CAST(n.v - INTERVAL 1 MONTH AS DATE)
WHERE o.sales <> n.sales OR o.price IS DISTINCT FROM n.price
"""
