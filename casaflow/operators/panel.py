"""Monthly market metrics from feed A events.

Sales, pendings, month-end inventory, new listings and delistings by market
(metro), segment, county or ZIP. Per-listing facts are computed with windows
partitioned by listing, then aggregated by geography and month, so each
metric costs one shuffle by listing plus a small shuffle by geography.
Inventory is counted from interval start and end deltas and a running sum per
geography, which keeps the work proportional to the number of intervals
rather than to intervals times months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import OPEN_END, month_end_of_index, month_index, month_index_of, panel_months
from casaflow.operators.events import EVENTS_CTE, LISTING, cbsa_as_int, feed_a_events, listing_window
from casaflow.sources.tables import read_table

VALID_PRICE = "CASE WHEN price BETWEEN 50000 AND 99999999 THEN price END"

MULTI_UNIT_SQL_TYPES = (
    "'Condominium', 'Townhome', 'Duplex', 'Row House', 'General Single Family Attached', "
    "'General Multi Family', 'Triplex', 'Fourplex'"
)


# ---------------------------------------------------------------- geographies

def market_of_listing() -> Column:
    """The listing's largest non-null metro code (as int)."""
    return F.max(cbsa_as_int())


def county_of_listing() -> Column:
    return F.min("county_fips")


class _FirstFive:
    """The first five characters of the listing's smallest non-null ZIP text."""

    def over(self, w: Window) -> Column:
        return F.substring(F.min("zip").over(w), 1, 5)


def zip_of_listing() -> _FirstFive:
    return _FirstFive()


def segment_of(property_class: Column, bedrooms: Column) -> Column:
    """Property-type and bedroom segment; rows outside every segment give NULL."""
    sf = property_class == "Single Family"
    mu = property_class == "Multi Unit"
    return (
        F.when(sf & bedrooms.between(1, 2), F.lit("sfr_2_br"))
        .when(sf & (bedrooms == 3), F.lit("sfr_3_br"))
        .when(sf & (bedrooms == 4), F.lit("sfr_4_br"))
        .when(sf & (bedrooms >= 5), F.lit("sfr_5_br"))
        .when(mu & bedrooms.between(1, 2), F.lit("mfb_2_br"))
        .when(mu & (bedrooms >= 3), F.lit("mfb_3_br"))
    )


def with_listing_geo(events: DataFrame, **geo: Column) -> DataFrame:
    """Adds per-listing geography columns (window aggregates over the listing)."""
    w = listing_window()
    for name, expr in geo.items():
        events = events.withColumn(name, expr.over(w))
    return events


# ------------------------------------------------------------ listing facts

def listing_sales(events: DataFrame, geo: list[str], with_ask: bool = False, with_sqft: bool = False) -> DataFrame:
    """One row per sold listing: its first sale day and sale price.

    ``sale_price`` is the lower median of the listing's valid prices
    (50,000..99,999,999) on its first sale day. ``ask_price`` is the lower
    median valid price on the latest event day before the sale day, and
    ``sqft`` the lower median positive area of the listing.
    """
    w = listing_window()
    e = events.withColumn(
        "sale_date", F.min(F.when(F.col("status") == "sale", F.col("event_date"))).over(w)
    ).where(F.col("sale_date").isNotNull())
    aggs = [
        lower_median(f"CASE WHEN event_date = sale_date AND price BETWEEN 50000 AND 99999999 THEN price END").alias(
            "sale_price"
        )
    ]
    if with_ask:
        e = e.withColumn(
            "ask_date", F.max(F.when(F.col("event_date") < F.col("sale_date"), F.col("event_date"))).over(w)
        )
        aggs.append(
            lower_median("CASE WHEN event_date = ask_date AND price BETWEEN 50000 AND 99999999 THEN price END").alias(
                "ask_price"
            )
        )
    if with_sqft:
        e = e.withColumn("sqft_int", F.expr("try_cast(replace(sqft, ',', '') AS INT)"))
        aggs.append(lower_median("CASE WHEN sqft_int > 0 THEN sqft_int END").alias("sqft"))
    return e.groupBy(*LISTING, *geo, "sale_date").agg(*aggs)


def active_intervals(events: DataFrame, geo: list[str]) -> DataFrame:
    """Active intervals: each active day ``status_date`` open until the next distinct event day.

    ``next_date`` is the listing's next distinct event day, or 2099-12-31.
    Intervals of one listing never overlap, so counting intervals at a date
    counts distinct listings.
    """
    days = events.groupBy(*LISTING, *geo, "event_date").agg(
        F.max((F.col("status") == "active").cast("int")).alias("has_active")
    )
    nxt = F.lead("event_date").over(Window.partitionBy(*LISTING).orderBy("event_date"))
    return (
        days.withColumn("next_date", F.coalesce(nxt, F.lit(OPEN_END)))
        .where(F.col("has_active") == 1)
        .select(*LISTING, *geo, F.col("event_date").alias("status_date"), "next_date")
    )


def interval_month_span(intervals: DataFrame, start: date, end: date) -> DataFrame:
    """First and last month index whose month end ``e`` has ``status_date <= e < next_date``.

    Clipped to the panel months; intervals that cover no panel month end drop out.
    """
    first_i = F.greatest(month_index(F.col("status_date")), F.lit(month_index_of(start)))
    # the last month end before next_date is the end of the month before next_date's month,
    # unless next_date is itself after its own month end (never), so: month(next_date) - 1
    last_i = F.least(month_index(F.col("next_date")) - 1, F.lit(month_index_of(end)))
    return intervals.withColumn("first_i", first_i).withColumn("last_i", last_i).where(
        F.col("first_i") <= F.col("last_i")
    )


def inventory_counts(intervals: DataFrame, geo: list[str], start: date, end: date) -> DataFrame:
    """Listings active at each month end, per geography: ``(*geo, report_date, active)``.

    Each interval adds +1 at its first counted month and -1 after its last;
    a running sum per geography gives the count, and months between change
    points are filled by a bounded ``sequence`` (at most the panel length).
    """
    span = interval_month_span(intervals, start, end)
    deltas = span.select(*geo, F.col("first_i").alias("i"), F.lit(1).alias("d")).unionByName(
        span.select(*geo, (F.col("last_i") + 1).alias("i"), F.lit(-1).alias("d"))
    )
    changes = deltas.groupBy(*geo, "i").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*geo).orderBy("i")
    run = (
        changes.withColumn("active", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_i", F.lead("i").over(w))
        .where(F.col("active") > 0)
    )
    stop = F.least(F.coalesce(F.col("next_i"), F.lit(month_index_of(end) + 1)) - 1, F.lit(month_index_of(end)))
    return run.select(
        *geo, F.explode(F.sequence(F.col("i"), stop)).alias("i"), F.col("active").cast("long").alias("active")
    ).select(*geo, month_end_of_index(F.col("i")).alias("report_date"), "active")


def in_panel(col: str, start: date, end: date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def monthly_sales(sales: DataFrame, geo: list[str], start: date, end: date, exact: bool = True) -> DataFrame:
    """Sold listings and their lower median sale price per geography and month."""
    return (
        sales.where(in_panel("sale_date", start, end))
        .groupBy(*geo, F.last_day("sale_date").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("sales"), lower_median("sale_price", exact).alias("median_price"))
    )


def with_trailing_mean_supply(df: DataFrame, geo: list[str], start: date, window_months: int = 6) -> DataFrame:
    """``months_supply`` = active / mean sales of this and the previous five months.

    Months absent from ``df`` have no sales, so a range frame over the month
    index sums the real months and the mean divides by six. NULL in the
    panel's first five months or for a zero mean.
    """
    i = month_index(F.col("report_date"))
    w = Window.partitionBy(*geo).orderBy(i).rangeBetween(-(window_months - 1), 0)
    mean = F.sum("sales").over(w) / F.lit(float(window_months))
    supply = F.when(i >= F.lit(month_index_of(start) + window_months - 1), F.try_divide(F.col("active"), mean))
    return df.withColumn("months_supply", supply.cast("double"))


# ----------------------------------------------------------------- queries

def _events(spark: SparkSession, root: str, as_of: date, columns: list[str] | None = None) -> DataFrame:
    return feed_a_events(read_table(spark, root, "status_events"), as_of, columns=columns)


def month_summary(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: sales, median sale price, month-end inventory and months supply."""
    start, end = panel_months(as_of)
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    sales = monthly_sales(listing_sales(e, ["cbsa_code"]), ["cbsa_code"], start, end)
    inv = inventory_counts(active_intervals(e, ["cbsa_code"]), ["cbsa_code"], start, end)
    joined = sales.join(inv, ["cbsa_code", "report_date"], "full").fillna(0, ["sales", "active"])
    return with_trailing_mean_supply(joined, ["cbsa_code"], start).select(
        "cbsa_code", "report_date", "sales", "median_price", "active", "months_supply"
    )


def market_month_summary(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: sales, median sale price, month-end inventory and months of supply."""
    return month_summary(_events(spark, root, as_of), as_of)


SALES_CTE = """
fs AS (SELECT property_id, list_id, min(event_date) AS sale_date FROM ev WHERE status = 'sale' GROUP BY ALL),
sp AS (
  SELECT fs.property_id, fs.list_id, fs.sale_date,
    CAST(quantile_disc(CASE WHEN e.price BETWEEN 50000 AND 99999999 THEN e.price END, 0.5) AS INTEGER) AS sale_price
  FROM fs JOIN ev e ON e.property_id = fs.property_id AND e.list_id = fs.list_id AND e.event_date = fs.sale_date
  GROUP BY ALL
)"""

INTERVALS_CTE = """
days AS (SELECT DISTINCT property_id, list_id, event_date FROM ev),
iv AS (
  SELECT a.property_id, a.list_id, a.event_date AS d, coalesce(min(x.event_date), DATE '2099-12-31') AS n
  FROM (SELECT DISTINCT property_id, list_id, event_date FROM ev WHERE status = 'active') a
  LEFT JOIN days x ON x.property_id = a.property_id AND x.list_id = a.list_id AND x.event_date > a.event_date
  GROUP BY ALL
)"""

MARKET_INVENTORY_CTE = """
inv AS (
  SELECT m.cbsa_code, mo.report_date, count(DISTINCT (iv.property_id, iv.list_id)) AS active
  FROM iv JOIN mkt m USING (property_id, list_id)
  JOIN months mo ON iv.d <= mo.report_date AND mo.report_date < iv.n
  GROUP BY ALL
)"""

MARKET_SALES_CTE = """
msales AS (
  SELECT m.cbsa_code, last_day(sp.sale_date) AS report_date, count(*) AS sales,
    CAST(quantile_disc(sp.sale_price, 0.5) AS INTEGER) AS median_price
  FROM sp JOIN mkt m USING (property_id, list_id)
  WHERE sp.sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
  GROUP BY ALL
)"""

SUPPLY_SELECT = """
base AS (
  SELECT coalesce(s.cbsa_code, i.cbsa_code) AS cbsa_code, coalesce(s.report_date, i.report_date) AS report_date,
    coalesce(s.sales, 0) AS sales, s.median_price, coalesce(i.active, 0) AS active
  FROM msales s FULL JOIN inv i ON s.cbsa_code = i.cbsa_code AND s.report_date = i.report_date
),
s6 AS (
  SELECT b.cbsa_code, b.report_date, coalesce(sum(x.sales), 0) AS total
  FROM base b LEFT JOIN msales x ON x.cbsa_code = b.cbsa_code
    AND x.report_date BETWEEN last_day(b.report_date - INTERVAL 5 MONTH) AND b.report_date
  GROUP BY ALL
)"""

MARKET_MONTH_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE}, {INTERVALS_CTE}, {MARKET_INVENTORY_CTE}, {MARKET_SALES_CTE}, {SUPPLY_SELECT}
SELECT b.cbsa_code, b.report_date, b.sales, b.median_price, b.active,
  CASE WHEN b.report_date >= DATE '2018-01-31' AND s6.total > 0 THEN b.active / (s6.total / 6.0) END AS months_supply
FROM base b JOIN s6 USING (cbsa_code, report_date)
"""


def months_supply_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: active listings over the trailing six-month mean of sales."""
    return market_month_summary(spark, root, as_of).select(
        "cbsa_code", "report_date", "active", "sales", "months_supply"
    )


MONTHS_SUPPLY_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE}, {INTERVALS_CTE}, {MARKET_INVENTORY_CTE}, {MARKET_SALES_CTE}, {SUPPLY_SELECT}
SELECT b.cbsa_code, b.report_date, b.active, b.sales,
  CASE WHEN b.report_date >= DATE '2018-01-31' AND s6.total > 0 THEN b.active / (s6.total / 6.0) END AS months_supply
FROM base b JOIN s6 USING (cbsa_code, report_date)
"""


def sales_metrics(events: DataFrame, as_of: date = DEFAULT_AS_OF, max_price: int = 10_000_000,
                  exact: bool = True) -> DataFrame:
    """Per market and month: sales, median price, median price per sqft, mean and median sale-to-ask."""
    start, end = panel_months(as_of)
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    s = (
        listing_sales(e, ["cbsa_code"], with_ask=True, with_sqft=True)
        .where(F.col("sale_price").isNull() | (F.col("sale_price") < max_price))
        .where(in_panel("sale_date", start, end))
        .withColumn("ppsf", F.when(F.col("sqft") > 0, F.expr("sale_price div sqft")))
        .withColumn("ratio", F.try_divide(F.col("sale_price").cast("double"), F.col("ask_price").cast("double")))
        .withColumn("ratio", F.when(F.col("ratio").between(0.5, 2.0), F.col("ratio")))
    )
    return s.groupBy("cbsa_code", F.last_day("sale_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("sales"),
        lower_median("sale_price", exact).alias("median_price"),
        lower_median("ppsf", exact).alias("median_ppsf"),
        F.avg("ratio").alias("mean_ratio"),
        lower_median("ratio", exact, cast="double").alias("median_ratio"),
    )


def monthly_sales_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: sales count, median sale price, median price per sqft and sale-to-ask ratios."""
    return sales_metrics(_events(spark, root, as_of), as_of)


MONTHLY_SALES_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE},
prev AS (
  SELECT fs.property_id, fs.list_id, max(e.event_date) AS ask_date
  FROM fs JOIN ev e ON e.property_id = fs.property_id AND e.list_id = fs.list_id AND e.event_date < fs.sale_date
  GROUP BY ALL
),
ask AS (
  SELECT p.property_id, p.list_id,
    quantile_disc(CASE WHEN e.price BETWEEN 50000 AND 99999999 THEN e.price END, 0.5) AS ask_price
  FROM prev p JOIN ev e ON e.property_id = p.property_id AND e.list_id = p.list_id AND e.event_date = p.ask_date
  GROUP BY ALL
),
area AS (
  SELECT property_id, list_id,
    quantile_disc(CASE WHEN TRY_CAST(replace(sqft, ',', '') AS INTEGER) > 0
                       THEN TRY_CAST(replace(sqft, ',', '') AS INTEGER) END, 0.5) AS sqft
  FROM ev GROUP BY ALL
),
s AS (
  SELECT m.cbsa_code, last_day(sp.sale_date) AS report_date, sp.sale_price,
    CASE WHEN a.sqft > 0 THEN sp.sale_price // a.sqft END AS ppsf,
    CASE WHEN sp.sale_price / k.ask_price BETWEEN 0.5 AND 2 THEN sp.sale_price / k.ask_price END AS ratio
  FROM sp JOIN mkt m USING (property_id, list_id)
  LEFT JOIN ask k USING (property_id, list_id)
  LEFT JOIN area a USING (property_id, list_id)
  WHERE sp.sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
    AND (sp.sale_price IS NULL OR sp.sale_price < 10000000)
)
SELECT cbsa_code, report_date, count(*) AS sales,
  CAST(quantile_disc(sale_price, 0.5) AS INTEGER) AS median_price,
  CAST(quantile_disc(ppsf, 0.5) AS INTEGER) AS median_ppsf,
  avg(ratio) AS mean_ratio, quantile_disc(ratio, 0.5) AS median_ratio
FROM s GROUP BY ALL
"""


def pending_metrics(events: DataFrame, as_of: date = DEFAULT_AS_OF, exact: bool = True) -> DataFrame:
    """Per market and month: distinct pending events and their median days on market."""
    start, end = panel_months(as_of)
    w = listing_window()
    e = (
        with_listing_geo(events, cbsa_code=market_of_listing())
        .where(F.col("cbsa_code").isNotNull())
        .withColumn("list_date", F.min(F.when(F.col("status") == "active", F.col("event_date"))).over(w))
        .where(F.col("status") == "pending")
        .select(*LISTING, "cbsa_code", "event_date", "list_date")
        .distinct()
        .where(in_panel("event_date", start, end))
    )
    dom = F.datediff("event_date", "list_date")
    return (
        e.withColumn("dom", F.when(dom.between(0, 730), dom))
        .groupBy("cbsa_code", F.last_day("event_date").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("pendings"), lower_median("dom", exact).alias("median_dom"))
    )


def monthly_pendings_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: listings going pending and their median days on market."""
    return pending_metrics(_events(spark, root, as_of, ["cbsa_id"]), as_of)


MONTHLY_PENDINGS_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE},
la AS (SELECT property_id, list_id, min(event_date) AS list_date FROM ek WHERE status = 'active' GROUP BY ALL),
p AS (
  SELECT DISTINCT k.property_id, k.list_id, k.event_date, m.cbsa_code,
    CASE WHEN k.event_date - la.list_date BETWEEN 0 AND 730 THEN k.event_date - la.list_date END AS dom
  FROM ek k JOIN mkt m USING (property_id, list_id) LEFT JOIN la USING (property_id, list_id)
  WHERE k.status = 'pending' AND k.event_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
)
SELECT cbsa_code, last_day(event_date) AS report_date, count(*) AS pendings,
  CAST(quantile_disc(dom, 0.5) AS INTEGER) AS median_dom
FROM p GROUP BY ALL
"""


def market_inventory(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    start, end = panel_months(as_of)
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    return inventory_counts(active_intervals(e, ["cbsa_code"]), ["cbsa_code"], start, end)


def month_end_inventory_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month end: listings active on that day."""
    return market_inventory(_events(spark, root, as_of, ["cbsa_id"]), as_of)


MONTH_END_INVENTORY_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE}, {INTERVALS_CTE}, {MARKET_INVENTORY_CTE}
SELECT cbsa_code, report_date, active FROM inv
"""


def first_status_counts(events: DataFrame, status: str, name: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Listings counted once, in the month of their first event of ``status``."""
    start, end = panel_months(as_of)
    first = (
        events.where(F.col("status") == status)
        .groupBy(*LISTING)
        .agg(F.min("event_date").alias("first_date"))
    )
    mk = events.groupBy(*LISTING).agg(market_of_listing().alias("cbsa_code")).where(F.col("cbsa_code").isNotNull())
    return (
        first.join(mk, LISTING)
        .where(in_panel("first_date", start, end))
        .groupBy("cbsa_code", F.last_day("first_date").alias("report_date"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def new_listings_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: listings whose first active day falls in the month."""
    return first_status_counts(_events(spark, root, as_of, ["cbsa_id"]), "active", "new_listings", as_of)


NEW_LISTINGS_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE},
f AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'active' GROUP BY ALL)
SELECT m.cbsa_code, last_day(f.d) AS report_date, count(*) AS new_listings
FROM f JOIN mkt m USING (property_id, list_id)
WHERE f.d <= DATE '2025-07-31'
GROUP BY ALL
"""


def delistings_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: listings delisted for the first time in the month."""
    return first_status_counts(_events(spark, root, as_of, ["cbsa_id"]), "delisted", "delistings", as_of)


DELISTINGS_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE},
f AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'delisted' GROUP BY ALL)
SELECT m.cbsa_code, last_day(f.d) AS report_date, count(*) AS delistings
FROM f JOIN mkt m USING (property_id, list_id)
WHERE f.d <= DATE '2025-07-31'
GROUP BY ALL
"""


def inventory_profile(events: DataFrame, as_of: date = DEFAULT_AS_OF, exact: bool = True) -> DataFrame:
    """Per ZIP and month end: active listings, median list price and median days listed.

    Here every counted listing-month carries values, so the intervals are
    expanded to their month ends (bounded by the panel length).
    """
    start, end = panel_months(as_of)
    e = with_listing_geo(events, zip5=zip_of_listing()).where(F.col("zip5").isNotNull())
    day_price = e.groupBy(*LISTING, "event_date").agg(lower_median(VALID_PRICE).alias("day_price"))
    iv = interval_month_span(active_intervals(e, ["zip5"]), start, end)
    counted = (
        iv.join(day_price.withColumnRenamed("event_date", "status_date"), [*LISTING, "status_date"], "left")
        .select("zip5", "status_date", "day_price", F.explode(F.sequence("first_i", "last_i")).alias("i"))
        .withColumn("report_date", month_end_of_index(F.col("i")))
    )
    days = F.datediff("report_date", "status_date")
    return (
        counted.withColumn("days", F.when(days.between(1, 365), days))
        .groupBy(F.col("zip5").alias("zip"), "report_date")
        .agg(
            F.count(F.lit(1)).alias("active"),
            lower_median("day_price", exact).alias("median_list_price"),
            lower_median("days", exact).alias("median_days_listed"),
        )
    )


def zip_inventory_profile(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per ZIP and month end: active listings, their median list price and median days listed."""
    return inventory_profile(_events(spark, root, as_of), as_of)


ZIP_INVENTORY_PROFILE_SQL = f"""
WITH {EVENTS_CTE}, {INTERVALS_CTE},
z AS (SELECT property_id, list_id, substr(min(zip), 1, 5) AS zip FROM ev GROUP BY ALL HAVING min(zip) IS NOT NULL),
dp AS (
  SELECT property_id, list_id, event_date,
    quantile_disc(CASE WHEN price BETWEEN 50000 AND 99999999 THEN price END, 0.5) AS price
  FROM ev GROUP BY ALL
),
c AS (
  SELECT z.zip, mo.report_date, iv.property_id, iv.list_id, dp.price,
    CASE WHEN mo.report_date - iv.d BETWEEN 1 AND 365 THEN mo.report_date - iv.d END AS days
  FROM iv JOIN z USING (property_id, list_id)
  JOIN months mo ON iv.d <= mo.report_date AND mo.report_date < iv.n
  LEFT JOIN dp ON dp.property_id = iv.property_id AND dp.list_id = iv.list_id AND dp.event_date = iv.d
)
SELECT zip, report_date, count(DISTINCT (property_id, list_id)) AS active,
  CAST(quantile_disc(price, 0.5) AS INTEGER) AS median_list_price,
  CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days_listed
FROM c GROUP BY ALL
"""


def top_markets(events: DataFrame, as_of: date = DEFAULT_AS_OF, n: int = 125) -> DataFrame:
    """Markets ranked by sold listings in the snapshot month; ties by market code."""
    from casaflow.functions.dates import last_settled_month_end

    snap = last_settled_month_end(as_of)
    w = listing_window()
    sold = (
        events.withColumn("cbsa_code", market_of_listing().over(w))
        .where(F.col("cbsa_code").isNotNull())
        .withColumn("sale_date", F.min(F.when(F.col("status") == "sale", F.col("event_date"))).over(w))
        .where(F.last_day("sale_date") == F.lit(snap))
        .select(*LISTING, "cbsa_code")
        .distinct()
        .groupBy("cbsa_code")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    # A single ordering over the (small, one row per market) sales table; the limit is the report size.
    r = F.row_number().over(Window.orderBy(F.col("sales").desc(), F.col("cbsa_code").asc()))
    return sold.withColumn("rank", r).where(F.col("rank") <= n)


def top_markets_by_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, n: int = 125) -> DataFrame:
    """The markets with the most sold listings in the snapshot month."""
    return top_markets(_events(spark, root, as_of, ["cbsa_id"]), as_of, n)


TOP_MARKETS_BY_SALES_SQL = f"""
WITH {EVENTS_CTE},
fs AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'sale' GROUP BY ALL),
s AS (
  SELECT m.cbsa_code, count(*) AS sales FROM fs JOIN mkt m USING (property_id, list_id)
  WHERE last_day(fs.d) = DATE '2025-07-31' GROUP BY ALL
),
r AS (SELECT cbsa_code, sales, CAST(row_number() OVER (ORDER BY sales DESC, cbsa_code) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 125
"""


def price_yoy(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: three-month mean of median sale price over the same a year earlier, minus one.

    Every market with a listing has all panel months; those without a sale have NULL prices.
    """
    start, end = panel_months(as_of)
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    sales = monthly_sales(listing_sales(e, ["cbsa_code"]), ["cbsa_code"], start, end)
    n = month_index_of(end) - month_index_of(start)
    months = (
        e.select("cbsa_code").distinct()
        .select("cbsa_code", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("k"))
        .withColumn("report_date", F.last_day(F.add_months(F.lit(start), F.col("k"))))
    )
    i = month_index(F.col("report_date"))
    w3 = Window.partitionBy("cbsa_code").orderBy(i).rangeBetween(-2, 0)
    w12 = Window.partitionBy("cbsa_code").orderBy(i).rangeBetween(-12, -12)
    return (
        months.join(sales, ["cbsa_code", "report_date"], "left")
        .withColumn("ma3", F.when(F.count("median_price").over(w3) == 3, F.avg("median_price").over(w3)))
        .withColumn("prev", F.max("ma3").over(w12))
        .withColumn("price_yoy", F.try_divide(F.col("ma3"), F.col("prev")) - 1)
        .withColumn("price_yoy", F.when(F.col("prev") != 0, F.col("price_yoy")))
        .select("cbsa_code", "report_date", "median_price", "ma3", "price_yoy")
    )


def price_yoy_by_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: yearly change of the three-month mean median sale price."""
    return price_yoy(_events(spark, root, as_of), as_of)


PRICE_YOY_BY_MARKET_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE}, {MARKET_SALES_CTE},
g AS (
  SELECT k.cbsa_code, mo.report_date, s.median_price
  FROM (SELECT DISTINCT cbsa_code FROM mkt) k CROSS JOIN months mo
  LEFT JOIN msales s ON s.cbsa_code = k.cbsa_code AND s.report_date = mo.report_date
),
a AS (
  SELECT g.cbsa_code, g.report_date, g.median_price,
    CASE WHEN count(x.median_price) = 3 THEN avg(x.median_price) END AS ma3
  FROM g JOIN g x ON x.cbsa_code = g.cbsa_code
    AND x.report_date BETWEEN last_day(g.report_date - INTERVAL 2 MONTH) AND g.report_date
  GROUP BY ALL
)
SELECT a.cbsa_code, a.report_date, a.median_price, a.ma3,
  CASE WHEN p.ma3 <> 0 THEN a.ma3 / p.ma3 - 1 END AS price_yoy
FROM a LEFT JOIN a p ON p.cbsa_code = a.cbsa_code AND p.report_date = last_day(a.report_date - INTERVAL 12 MONTH)
"""


def complete_series(events: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 62) -> DataFrame:
    """Markets with sales and inventory in each of the last ``months`` panel months."""
    start, end = panel_months(as_of)
    first = month_index_of(end) - months + 1
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    sale_months = (
        listing_sales(e, ["cbsa_code"])
        .where(month_index(F.col("sale_date")).between(first, month_index_of(end)))
        .groupBy("cbsa_code").agg(F.count_distinct(F.last_day("sale_date")).alias("sale_months"))
    )
    inv_months = (
        inventory_counts(active_intervals(e, ["cbsa_code"]), ["cbsa_code"], start, end)
        .where(month_index(F.col("report_date")) >= first)
        .groupBy("cbsa_code").agg(F.count(F.lit(1)).alias("inventory_months"))
    )
    return (
        sale_months.join(inv_months, "cbsa_code")
        .where((F.col("sale_months") == months) & (F.col("inventory_months") == months))
    )


def complete_market_series(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, months: int = 62) -> DataFrame:
    """Markets whose monthly sales and inventory are present in each of the last 62 months."""
    return complete_series(_events(spark, root, as_of, ["cbsa_id", "price"]), as_of, months)


COMPLETE_MARKET_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {INTERVALS_CTE}, {MARKET_INVENTORY_CTE},
fs AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'sale' GROUP BY ALL),
sm AS (
  SELECT m.cbsa_code, count(DISTINCT last_day(fs.d)) AS sale_months FROM fs JOIN mkt m USING (property_id, list_id)
  WHERE fs.d BETWEEN DATE '2020-06-01' AND DATE '2025-07-31' GROUP BY ALL
),
im AS (SELECT cbsa_code, count(*) AS inventory_months FROM inv WHERE report_date >= DATE '2020-06-30' GROUP BY ALL)
SELECT cbsa_code, sale_months, inventory_months FROM sm JOIN im USING (cbsa_code)
WHERE sale_months = 62 AND inventory_months = 62
"""


def listing_segments(events: DataFrame) -> DataFrame:
    """Per listing: property class, lower median bedrooms and segment."""
    from casaflow.functions.status import MULTI_UNIT_TYPES

    multi = F.max((F.col("unit").isNotNull() | F.col("property_type").isin(MULTI_UNIT_TYPES)).cast("int"))
    return (
        events.groupBy(*LISTING)
        .agg(multi.alias("multi"), lower_median("bedrooms").alias("bedrooms"))
        .withColumn("property_class", F.when(F.col("multi") == 1, "Multi Unit").otherwise("Single Family"))
        .withColumn("segment", segment_of(F.col("property_class"), F.col("bedrooms")))
        .select(*LISTING, "property_class", "bedrooms", "segment")
    )


def segment_of_listing(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each feed A listing's property class, median bedrooms and segment."""
    return listing_segments(_events(spark, root, as_of))


SEGMENTS_CTE = f"""
seg AS (
  SELECT property_id, list_id,
    CASE WHEN bool_or(unit IS NOT NULL OR property_type IN ({MULTI_UNIT_SQL_TYPES}))
         THEN 'Multi Unit' ELSE 'Single Family' END AS property_class,
    CAST(quantile_disc(bedrooms, 0.5) AS INTEGER) AS bedrooms
  FROM ev GROUP BY ALL
),
segs AS (
  SELECT *, CASE
    WHEN property_class = 'Single Family' AND bedrooms BETWEEN 1 AND 2 THEN 'sfr_2_br'
    WHEN property_class = 'Single Family' AND bedrooms = 3 THEN 'sfr_3_br'
    WHEN property_class = 'Single Family' AND bedrooms = 4 THEN 'sfr_4_br'
    WHEN property_class = 'Single Family' AND bedrooms >= 5 THEN 'sfr_5_br'
    WHEN property_class = 'Multi Unit' AND bedrooms BETWEEN 1 AND 2 THEN 'mfb_2_br'
    WHEN property_class = 'Multi Unit' AND bedrooms >= 3 THEN 'mfb_3_br' END AS segment
  FROM seg
)"""

SEGMENT_OF_LISTING_SQL = f"""
WITH {EVENTS_CTE}, {SEGMENTS_CTE}
SELECT property_id, list_id, property_class, bedrooms, segment FROM segs
"""


def segment_sales(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    start, end = panel_months(as_of)
    e = with_listing_geo(events, cbsa_code=market_of_listing()).where(F.col("cbsa_code").isNotNull())
    sold = listing_sales(e, ["cbsa_code"]).join(listing_segments(events), LISTING).where(
        F.col("segment").isNotNull()
    )
    return monthly_sales(sold, ["cbsa_code", "segment"], start, end)


def segment_monthly_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market, segment and month: sales count and median sale price."""
    return segment_sales(_events(spark, root, as_of), as_of)


SEGMENT_MONTHLY_SALES_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE}, {SEGMENTS_CTE}
SELECT m.cbsa_code, g.segment, last_day(sp.sale_date) AS report_date, count(*) AS sales,
  CAST(quantile_disc(sp.sale_price, 0.5) AS INTEGER) AS median_price
FROM sp JOIN mkt m USING (property_id, list_id) JOIN segs g USING (property_id, list_id)
WHERE g.segment IS NOT NULL AND sp.sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
GROUP BY ALL
"""


def area_sales(events: DataFrame, geo_name: str, geo_expr: Column, min_sales: int,
               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales count and median price per small area and month, kept where sales >= ``min_sales``."""
    start, end = panel_months(as_of)
    e = with_listing_geo(events, **{geo_name: geo_expr}).where(F.col(geo_name).isNotNull())
    return monthly_sales(listing_sales(e, [geo_name]), [geo_name], start, end).where(
        F.col("sales") >= min_sales
    )


def county_monthly_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, min_sales: int = 10) -> DataFrame:
    """Per county and month with at least ``min_sales`` sales: sales count and median sale price."""
    return area_sales(_events(spark, root, as_of), "county_fips", county_of_listing(), min_sales, as_of)


def zip_monthly_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, min_sales: int = 5) -> DataFrame:
    """Per ZIP and month with at least ``min_sales`` sales: sales count and median sale price."""
    return area_sales(_events(spark, root, as_of), "zip", zip_of_listing(), min_sales, as_of)


COUNTY_MONTHLY_SALES_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE},
c AS (SELECT property_id, list_id, min(county_fips) AS county_fips FROM ev GROUP BY ALL HAVING min(county_fips) IS NOT NULL)
SELECT c.county_fips, last_day(sp.sale_date) AS report_date, count(*) AS sales,
  CAST(quantile_disc(sp.sale_price, 0.5) AS INTEGER) AS median_price
FROM sp JOIN c USING (property_id, list_id)
WHERE sp.sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
GROUP BY ALL HAVING count(*) >= 10
"""

ZIP_MONTHLY_SALES_SQL = f"""
WITH {EVENTS_CTE}, {SALES_CTE},
z AS (SELECT property_id, list_id, substr(min(zip), 1, 5) AS zip FROM ev GROUP BY ALL HAVING min(zip) IS NOT NULL)
SELECT z.zip, last_day(sp.sale_date) AS report_date, count(*) AS sales,
  CAST(quantile_disc(sp.sale_price, 0.5) AS INTEGER) AS median_price
FROM sp JOIN z USING (property_id, list_id)
WHERE sp.sale_date BETWEEN DATE '2017-08-01' AND DATE '2025-07-31'
GROUP BY ALL HAVING count(*) >= 5
"""


def market_sales_counts(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sold listings per market and month (months without sales are absent)."""
    start, end = panel_months(as_of)
    w = listing_window()
    return (
        events.withColumn("cbsa_code", market_of_listing().over(w))
        .where(F.col("cbsa_code").isNotNull())
        .withColumn("sale_date", F.min(F.when(F.col("status") == "sale", F.col("event_date"))).over(w))
        .where(in_panel("sale_date", start, end))
        .select(*LISTING, "cbsa_code", "sale_date")
        .distinct()
        .groupBy("cbsa_code", F.last_day("sale_date").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
