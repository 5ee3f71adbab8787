"""Monthly market metric panel at four levels, built from the status-interval fact.

Levels are market, market segment (property class x bedrooms), county and
ZIP. Each metric first reduces the fact to one narrow row per listing (or pending
day) that counts. Only these rows are tagged with the level keys they belong to (an
``inline`` of at most four structs), so one aggregation over ``(cbsa_code,
region_type, region, report_date)`` serves all levels.

Volume floors keep small areas honest: a ZIP month needs 5 sales, a county
month 10, and the same floors apply to active counts. Counts of months with
no activity are 0; medians stay NULL. The floors decide which months are published;
supply and price change still see the months below them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import month_end_of_index, month_index, month_index_of, panel_months
from casaflow.operators.panel import inventory_counts, interval_month_span, segment_of, with_trailing_mean_supply
from casaflow.session import checkpoint_dir
from casaflow.sources.tables import newest_version, read_stored, save_table, source_version

KEYS = ["cbsa_code", "region_type", "region"]
LISTING = ["feed", "property_id", "list_id"]
#: A listing has one value of each.
GEOGRAPHY = ["cbsa_code", "segment", "county_fips", "zip"]

# Minimum monthly sales and active listings of a published month, per level.
FLOORS = {"market": 0, "market_segment": 0, "county": 10, "zip": 5}
COMPLETE_MONTHS = 62
#: The columns of the stored panel.
PANEL = (
    "cbsa_code int, region_type string, region string, report_date date, sales long, pendings long, active long, "
    "new_listings long, delistings long, median_sale_price int, median_ppsf int, mean_sale_to_ask double, "
    "median_sale_to_ask double, median_dom int, months_supply double, price_yoy double, median_list_price int, "
    "median_list_ppsf int, median_days_listed int, complete boolean"
)


def with_geography(fact: DataFrame) -> DataFrame:
    """The fact's rows in a market, with their segment."""
    return fact.where(F.col("cbsa_code").isNotNull()).withColumn("segment", segment_of(F.col("property_class"), F.col("bedrooms")))


def tag_levels(rows: DataFrame) -> DataFrame:
    """One row per row and level it belongs to, with ``KEYS`` in place of the ``GEOGRAPHY``."""
    levels = F.array(
        F.struct(F.lit("market").alias("region_type"), F.lit("all").alias("region")),
        F.struct(F.lit("market_segment").alias("region_type"), F.col("segment").alias("region")),
        F.struct(F.lit("county").alias("region_type"), F.col("county_fips").cast("string").alias("region")),
        F.struct(F.lit("zip").alias("region_type"), F.col("zip").alias("region")),
    )
    others = [c for c in rows.columns if c not in GEOGRAPHY[1:]]
    return rows.select(*others, F.inline(F.filter(levels, lambda level: level["region"].isNotNull())))


def _months(col: str, start: date, end: date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def sales_metrics(fact: DataFrame, start: date, end: date, max_price: int = 10_000_000) -> DataFrame:
    """Sold listings per month: count, median price, median price per sqft, mean and median sale-to-ask."""
    ppsf = F.when((F.col("sale_price") > 0) & (F.col("sqft") > 0), F.expr("sale_price div sqft"))
    ratio = F.try_divide(F.col("sale_price").cast("double"), F.col("list_price").cast("double"))
    sales = (
        fact.where((F.col("status") == "sale") & _months("status_date", start, end))
        .where(F.col("sale_price").isNull() | (F.col("sale_price") < max_price)).dropDuplicates(LISTING)
        .select(*GEOGRAPHY, F.last_day("status_date").alias("report_date"), "sale_price", ppsf.alias("_ppsf"),
                F.when(ratio.between(0.5, 2.0), ratio).alias("_ratio"))
    )
    return tag_levels(sales).groupBy(*KEYS, "report_date").agg(
        F.count(F.lit(1)).alias("sales"),
        lower_median("sale_price").alias("median_sale_price"),
        lower_median("_ppsf").alias("median_ppsf"),
        F.avg("_ratio").alias("mean_sale_to_ask"),
        lower_median("_ratio", cast=None).alias("median_sale_to_ask"),
    )


def pending_metrics(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Listings going pending per month and their median days on market."""
    pending = fact.where((F.col("status") == "pending") & _months("status_date", start, end)).dropDuplicates(
        [*LISTING, "status_date"]
    )
    return tag_levels(pending.select(*GEOGRAPHY, F.last_day("status_date").alias("report_date"), "dom")).groupBy(
        *KEYS, "report_date"
    ).agg(F.count(F.lit(1)).alias("pendings"), lower_median("dom").alias("median_dom"))


def _counted(listings: DataFrame, day: str, name: str) -> DataFrame:
    """Rows by month of ``day``, summed before they are tagged."""
    months = listings.groupBy(*GEOGRAPHY, F.last_day(day).alias("report_date")).agg(F.count(F.lit(1)).alias("n"))
    return tag_levels(months).groupBy(*KEYS, "report_date").agg(F.sum("n").alias(name))


def new_listing_counts(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Listings first listed in the month."""
    first = fact.where(F.col("is_first_listing") & _months("list_date", start, end))
    return _counted(first.select(*LISTING, *GEOGRAPHY, "list_date").distinct(), "list_date", "new_listings")


def delisting_counts(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Each listing counted once, in the month of its first delisting."""
    first = fact.where(F.col("status") == "delisted").groupBy(*LISTING, *GEOGRAPHY).agg(F.min("status_date").alias("d"))
    return _counted(first.where(_months("d", start, end)), "d", "delistings")


def inventory(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Listings active at each month end (a status interval covering the day)."""
    active = fact.where(F.col("status") == "active").select(
        *GEOGRAPHY, "status_date", F.col("next_status_date").alias("next_date")
    )
    return inventory_counts(tag_levels(active), KEYS, start, end)


def stock_profile(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Per ZIP and county month end: median list price, list price per sqft and days listed of active listings.

    Medians need each listing's values in every month, so intervals are expanded (bounded by the panel length).
    """
    ppsf = F.when((F.col("list_price") > 0) & (F.col("sqft") > 0), F.expr("list_price div sqft"))
    active = fact.where(F.col("status") == "active").select(
        *GEOGRAPHY, "status_date", F.col("next_status_date").alias("next_date"), "list_price", ppsf.alias("_ppsf")
    )
    span = tag_levels(interval_month_span(active, start, end)).where(F.col("region_type").isin("zip", "county"))
    days = F.datediff("report_date", "status_date")
    return (
        span.select(*KEYS, "status_date", "list_price", "_ppsf",
                    F.explode(F.sequence("first_i", "last_i")).alias("i"))
        .withColumn("report_date", month_end_of_index(F.col("i")))
        .withColumn("_days", F.when(days.between(1, 365), days))
        .groupBy(*KEYS, "report_date").agg(
            lower_median("list_price").alias("median_list_price"), lower_median("_ppsf").alias("median_list_ppsf"),
            lower_median("_days").alias("median_days_listed"),
        )
    )


def metric_panel(fact: DataFrame, as_of: date = DEFAULT_AS_OF, floors: dict[str, int] | None = None) -> DataFrame:
    """The monthly panel of every level: sales, pendings, inventory, new listings, delistings, supply, YoY.

    ``complete`` marks series with sales and inventory in each of the last ``COMPLETE_MONTHS`` published months.
    """
    floors = floors or FLOORS
    start, end = panel_months(as_of)
    fact = with_geography(fact)
    sales_side = sales_metrics(fact, start, end).join(
        pending_metrics(fact, start, end), [*KEYS, "report_date"], "full"
    )
    stock_side = (
        inventory(fact, start, end)
        .join(new_listing_counts(fact, start, end), [*KEYS, "report_date"], "full")
        .join(delisting_counts(fact, start, end), [*KEYS, "report_date"], "full")
        .join(stock_profile(fact, start, end), [*KEYS, "report_date"], "left")
    )
    counts = ["sales", "pendings", "active", "new_listings", "delistings"]
    panel = sales_side.join(stock_side, [*KEYS, "report_date"], "full").fillna(0, counts)
    floor = F.create_map(*[x for k, v in floors.items() for x in (F.lit(k), F.lit(v))])[F.col("region_type")]
    panel = with_trailing_mean_supply(panel, KEYS, start)
    i = month_index(F.col("report_date"))
    w3 = Window.partitionBy(*KEYS).orderBy(i).rangeBetween(-2, 0)
    mean3 = F.when(F.count("median_sale_price").over(w3) == 3, F.avg("median_sale_price").over(w3))
    panel = panel.withColumn("_m3", mean3)
    w12 = Window.partitionBy(*KEYS).orderBy(i).rangeBetween(-12, -12)
    yoy = F.try_divide(F.col("_m3"), F.max("_m3").over(w12)) - F.lit(1.0)
    published = panel.withColumn("price_yoy", yoy).where((F.col("sales") >= floor) & (F.col("active") >= floor))
    recent = month_index(F.col("report_date")) > month_index_of(end) - COMPLETE_MONTHS
    busy = F.count_if(recent & (F.col("sales") > 0) & (F.col("active") > 0)).over(Window.partitionBy(*KEYS))
    return published.withColumn("complete", busy == COMPLETE_MONTHS).select(
        *KEYS, "report_date", *counts, "median_sale_price", "median_ppsf", "mean_sale_to_ask",
        "median_sale_to_ask", "median_dom", "months_supply", "price_yoy", "median_list_price", "median_list_ppsf",
        "median_days_listed", "complete",
    )


def _panel_path(spark: SparkSession, root: str, as_of: date, out: str | None) -> str:
    inputs = source_version(spark, root, "status_events", "listing_snapshots", "metro_counties", "state_names")
    return f"{out or checkpoint_dir(spark)}/market_panel/{inputs}/as_of={as_of}"


def market_metric_panel(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None
                        ) -> DataFrame:
    """Rebuilds the fact, computes the four-level panel and stores it for index fitting and forecasting.

    Every run writes a new version under ``out`` (by default the session's
    shared checkpoint folder); the stored panel is returned.
    """
    from casaflow.plans.refresh import _run_id, listing_intervals

    path = _panel_path(spark, root, as_of, out)
    run = f"{path}/facts/run_id={_run_id()}"
    fact = listing_intervals(spark, root, f"{run}/stage", as_of)
    fact.write.partitionBy("status").parquet(f"{run}/intervals")
    panel = metric_panel(read_stored(spark, fact, f"{run}/intervals"), as_of)
    return read_stored(spark, panel, save_table(panel, f"{path}/panel", partition_by=["region_type"]))


def stored_panel(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The newest panel stored for these input tables and this date. The first caller builds it."""
    newest = newest_version(spark, f"{_panel_path(spark, root, as_of, out)}/panel")
    return spark.read.schema(PANEL).parquet(newest) if newest else market_metric_panel(spark, root, as_of, out)
