"""Refresh of the status-interval fact table from both listing feeds.

The job reads each feed with its declared schema, cleans it into a typed
stage table (invalid rows go to a quarantine table with a reason), repairs
every listing's history with the same chain of window rules for both feeds,
turns the repaired events into status intervals, merges the feeds and writes
the fact partitioned by status. A row-count audit gates the run: stage
tables of the run are dropped only when it passes.

Scale notes. Every repair rule is a window partitioned by listing or by
property; repeated rows collapse map-side before any shuffle, and no step
gathers a property's rows into one set. Lookups that are broadcast are fixed-size reference tables
(51 states, a few hundred counties). Feed A's intervals are written before
feed B's repair reads them, which cuts the plan in two. Each repair step that several
later steps read is stored once, and feed-sized rows are dealt into parts of bounded size, so
a task holds few sorts of few rows at a time however large the feeds are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions import text as tx
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import OPEN_END
from casaflow.functions.status import (
    RESIDENTIAL_TYPES, map_status_a, map_status_b, property_class_a, property_class_b,
)
from casaflow.operators import history as h
from casaflow.operators.cleaning import event_price_b, extract_unit_from_address, snapshot_list_id, usable_snapshot_address
from casaflow.operators.events import EVENT_KEY, LISTING
from casaflow.operators.snapshots import duplicated_listings
from casaflow.sources.tables import read_table, scan_feed
from casaflow.session import checkpoint_dir

# Address fields settled per listing by the most frequent value.
ADDRESS_FIELDS = ["street_number", "dir_prefix", "street_name", "street_suffix", "dir_suffix", "unit",
                  "city", "state", "zip", "county"]

# Home attributes carried through the repair and settled per listing.
ATTRIBUTES = ["latitude", "longitude", "bedrooms", "full_baths", "half_baths", "sqft", "year_built", "property_class"]

#: Rows that one task sorts and groups at a time, on average.
PART_ROWS = 100_000


@dataclass(frozen=True)
class FeedRules:
    """What differs between the feeds' history repairs."""

    name: str
    expiry_days: int
    grace_months: int
    backdate_late_delisting: bool
    drop_sale_day_delistings: bool


FEED_A = FeedRules("a", expiry_days=180, grace_months=12, backdate_late_delisting=True, drop_sale_day_delistings=False)
FEED_B = FeedRules("b", expiry_days=365, grace_months=6, backdate_late_delisting=False, drop_sale_day_delistings=True)


# ------------------------------------------------------------------ cleaning

def _int_text(col: str) -> Column:
    return F.expr(f"try_cast(nullif(replace({col}, ',', ''), '') AS INT)")


def _state_code(state: Column, source_name: Column, states: DataFrame) -> tuple[Column, DataFrame]:
    """Two-letter state: codes kept, full names looked up, missing ones from the board name."""
    lookup = F.broadcast(states.select(F.col("state_name").alias("_sn"), F.col("state").alias("_sc")))
    text = tx.clean_state_text(state)
    code = F.when(state.isNull(), F.substring(F.lower(source_name), 1, 2)).otherwise(F.coalesce(F.col("_sc"), text))
    return code, lookup


def clean_feed_a(raw: DataFrame, states: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 96
                 ) -> tuple[DataFrame, DataFrame]:
    """Typed stage rows of feed A and the quarantined rows with their reason.

    Stage rows are live, residential, carry a usable street address and a
    mapped status; identifiers, address parts, prices and attributes are
    cleaned and ids that hide several homes are split.
    """
    scanned = scan_feed(raw, "event_ts", as_of, months).withColumn("_status", map_status_a(F.col("status")))
    reason = (
        F.when(F.col("deleted"), "deleted")
        .when(~F.coalesce(F.col("property_type").isin(*RESIDENTIAL_TYPES), F.lit(False)), "not residential")
        .when(F.col("street_number").isNull() | F.col("street_name").isNull() | F.col("zip").isNull(), "no address")
        .when(tx.clean_street_number(F.col("street_number")) == "", "no street number")
        .when(F.col("_status").isNull(), "unmapped status")
    )
    tagged = scanned.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("_status")
    parts = ["street_number", "street_name", "dir_prefix", "street_suffix", "dir_suffix"]
    unit = tx.clean_unit(extract_unit_from_address(
        F.col("address"), F.col("unit"), F.col("street_number"), F.col("street_name"), [F.col(p) for p in parts]
    ))
    state, lookup = _state_code(F.col("state"), F.col("source_name"), states)
    good = tagged.where(F.col("reason").isNull()).distinct()
    stage = good.withColumn("_s", tx.clean_state_text(F.col("state"))).join(
        lookup, F.col("_s") == F.col("_sn"), "left"
    ).select(
        "property_id", "list_id",
        F.to_date("event_ts").alias("event_date"),
        F.col("_status").alias("status"),
        F.col("status").alias("raw_status"),
        tx.valid_price(F.col("price")).alias("price"),
        tx.clean_apn(F.col("apn")).alias("apn"),
        "alt_id",
        tx.clean_street_number(F.col("street_number")).alias("street_number"),
        tx.clean_direction(F.col("dir_prefix")).alias("dir_prefix"),
        tx.clean_street_name(F.col("street_name")).alias("street_name"),
        tx.clean_street_suffix(F.col("street_suffix")).alias("street_suffix"),
        tx.clean_direction(F.col("dir_suffix")).alias("dir_suffix"),
        unit.alias("unit"),
        tx.clean_city(F.col("city")).alias("city"),
        state.alias("state"),
        tx.zip5_feed_a(F.col("zip")).alias("zip"),
        tx.clean_county(F.col("county")).alias("county"),
        "county_fips",
        F.expr("try_cast(cbsa_id AS INT)").alias("cbsa_code"),
        property_class_a(F.col("property_type"), unit).alias("property_class"),
        "bedrooms", "full_baths", "half_baths",
        F.when(_int_text("sqft") > 0, _int_text("sqft")).alias("sqft"),
        _int_text("year_built").alias("year_built"),
        F.coalesce("latitude", "fallback_latitude").alias("latitude"),
        F.coalesce("longitude", "fallback_longitude").alias("longitude"),
        "prior_sale_price", "prior_sale_ts",
    )
    return split_shared_ids(_checkpointed(stage)), quarantine


def split_shared_ids(stage: DataFrame) -> DataFrame:
    """Replaces property ids that hide several homes by the split ids (unit, area or prior sale)."""
    return h.with_split_ids(stage).withColumn("property_id", F.col("new_property_id")).select(*stage.columns)


def clean_feed_b(raw: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 96) -> tuple[DataFrame, DataFrame]:
    """Typed stage rows of feed B with listing and property keys, and the quarantined rows."""
    scanned = scan_feed(raw, "status_ts", as_of, months).withColumn(
        "_status", map_status_b(F.col("status"), F.col("source_status"))
    )
    reason = (
        F.when(~F.coalesce(usable_snapshot_address(), F.lit(False)), "unusable address")
        .when(F.col("_status").isNull(), "unmapped status")
        .when(F.col("source_listing_id").isNull(), "no listing id")
    )
    tagged = scanned.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("_status")
    unit = tx.clean_unit(F.col("unit"))
    number = tx.clean_street_number(F.col("street_number"))
    street = tx.clean_street_name(F.col("street_name"))
    zip5 = tx.zip5_feed_b(F.col("zip"))
    good = tagged.where(F.col("reason").isNull()).distinct()
    half = (F.coalesce(F.col("baths_half"), F.lit(0)) + F.coalesce(F.col("baths_three_quarter"), F.lit(0))
            + F.coalesce(F.col("baths_quarter"), F.lit(0)))
    stage = good.select(
        F.concat_ws(" ", number, street, F.coalesce(unit, F.lit("")), zip5).alias("property_id"),
        snapshot_list_id().alias("list_id"),
        F.to_date("status_ts").alias("snapshot_date"),
        F.col("_status").alias("status"),
        F.col("status").alias("raw_status"),
        event_price_b("_status").alias("price"),
        F.when(F.col("sale_price").between(50_000, 99_999_999), F.round("sale_price").cast("int")).alias("sale_price"),
        F.when(F.col("list_price").between(50_000, 99_999_999), F.round("list_price").cast("int")).alias("list_price"),
        "list_date", F.to_date("pending_ts").alias("pending_date"), "sale_date",
        tx.clean_apn(F.col("apn")).alias("apn"),
        "alt_id",
        number.alias("street_number"),
        tx.clean_direction(F.col("dir_prefix")).alias("dir_prefix"),
        street.alias("street_name"),
        tx.clean_street_suffix(F.col("street_suffix")).alias("street_suffix"),
        tx.clean_direction(F.col("dir_suffix")).alias("dir_suffix"),
        unit.alias("unit"),
        tx.clean_city(F.col("city")).alias("city"),
        F.lower("state").alias("state"),
        zip5.alias("zip"),
        tx.clean_county(F.col("county")).alias("county"),
        property_class_b(F.col("property_type"), unit).alias("property_class"),
        "bedrooms", F.col("baths_full").alias("full_baths"), half.alias("half_baths"),
        F.when(F.col("sqft") > 100, F.round("sqft").cast("int")).alias("sqft"),
        "year_built", "latitude", "longitude",
        F.lit(None).cast("int").alias("county_fips"),
        F.lit(None).cast("int").alias("cbsa_code"),
    )
    return stage, quarantine


def snapshot_event_rows(stage: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Dated status events of feed B listings with the price each carries.

    Each snapshot emits its milestones (active at the listing's first list
    date, pending and sale at the first such dates) and its own status at
    the snapshot date. Undated events, events after the first sale and
    events after ``as_of`` drop out.
    """
    w = Window.partitionBy(*LISTING)
    sold = F.when((F.col("status") == "sale") & (F.col("snapshot_date") <= F.lit(as_of)), F.col("snapshot_date"))
    rows = (
        dealt(stage, *LISTING)
        .withColumn("_l", F.min("list_date").over(w))
        .withColumn("_p", F.min("pending_date").over(w))
        .withColumn("_s", F.min("sale_date").over(w))
        .withColumn("_fs", F.least(F.when(F.col("_s") <= F.lit(as_of), F.col("_s")), F.min(sold).over(w)))
    )
    attrs = [c for c in stage.columns if c in ADDRESS_FIELDS + ATTRIBUTES + ["cbsa_code", "county_fips"]]
    milestones = F.array(
        F.struct(F.lit("active").alias("status"), F.col("_l").alias("event_date"), F.col("list_price").alias("price")),
        F.struct(F.lit("pending").alias("status"), F.col("_p").alias("event_date"), F.col("list_price").alias("price")),
        F.struct(F.lit("sale").alias("status"), F.col("_s").alias("event_date"),
                 F.coalesce("sale_price", "list_price").alias("price")),
        F.struct(F.col("status").alias("status"), F.col("snapshot_date").alias("event_date"), F.col("price").alias("price")),
    )
    return rows.select(*LISTING, *attrs, "_fs", F.inline(milestones)).where(
        F.col("status").isNotNull() & F.col("event_date").isNotNull() & (F.col("event_date") <= F.lit(as_of))
        & (F.col("_fs").isNull() | (F.col("event_date") <= F.col("_fs")))
    ).drop("_fs").distinct()


def drop_feed_a_duplicates(b_events: DataFrame, b_stage: DataFrame, a_stage: DataFrame) -> DataFrame:
    """Feed B events of listings that no feed A listing duplicates (parcel, shared id or street address)."""
    keys = ["apn", "alt_id", "street_number", "street_name", "unit_key", "zip"]

    def spans(events: DataFrame, stage: DataFrame, date_col: str) -> DataFrame:
        parts = part_count(events)
        k = stage.select(*LISTING, "apn", "alt_id", "street_number", "street_name",
                         F.coalesce("unit", F.lit("")).alias("unit_key"), "zip").repartition(parts, *LISTING).distinct()
        d = events.select(*LISTING, date_col).repartition(parts, *LISTING).groupBy(*LISTING).agg(
            F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
        )
        # Both sides grow with the feeds, so neither is to be sent whole to every task.
        return d.join(k.hint("merge"), LISTING)

    b_spans = spans(b_events, b_stage, "event_date")
    a_spans = spans(a_stage, a_stage, "event_date")
    passes = [["apn", "street_number", "zip"], ["alt_id", "street_number", "zip"],
              ["street_name", "unit_key", "street_number", "zip"]]
    duplicated = _checkpointed(duplicated_listings(b_spans, a_spans, passes, LISTING))
    return b_events.join(duplicated.hint("merge"), LISTING, "left_anti")


# ------------------------------------------------------------------ repair

def part_count(rows: DataFrame) -> int:
    """How many parts hold about ``PART_ROWS`` of these rows each; at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with those of a key together, in parts of about ``PART_ROWS`` rows."""
    return rows.repartition(part_count(rows), *keys)


def listing_episodes(events: DataFrame, grace_months: int) -> DataFrame:
    """Episodes of overlapping listings per property, from the events' listing spans."""
    return h.merge_overlaps(h.spans(events, grace_months))


def apply_episodes(rows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rows dated inside an episode of their property take the episode's id as their listing.

    An equi-join on the property with the date range as a residual; the
    episodes of one property never overlap, so at most one matches.
    """
    ep = episodes.select(
        F.col("property_id").alias("_ep_p"), F.col("episode_start").alias("_ep_s"), F.col("episode_end").alias("_ep_e"),
        F.concat(F.lit("episode_"), F.date_format("episode_start", "yyyyMMdd")).alias("_ep_id"),
    )
    cond = (F.col("property_id") == F.col("_ep_p")) & F.col("event_date").between(F.col("_ep_s"), F.col("_ep_e"))
    parts = part_count(rows)
    return (
        rows.repartition(parts, "property_id").join(ep.repartition(parts, "_ep_p"), cond, "left")
        .withColumn("list_id", F.coalesce("_ep_id", "list_id"))
        .drop("_ep_p", "_ep_s", "_ep_e", "_ep_id")
    )


def _backdate(events: DataFrame) -> DataFrame:
    moves = h.late_delisting_backdates(events.select(*EVENT_KEY).distinct())
    moved = events.join(moves, LISTING, "left")
    hit = (F.col("status") == "delisted") & (F.col("event_date") == F.col("old_date"))
    return moved.withColumn("event_date", F.when(hit, F.col("new_date")).otherwise(F.col("event_date"))).drop(
        "old_date", "new_date"
    )


def repair_history(events: DataFrame, rules: FeedRules, as_of: date = DEFAULT_AS_OF,
                   attributes: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The repair chain on event rows ``(property_id, list_id, event_date, status, price, ...)``.

    Order: truncate after the first sale, (drop sale-day delistings), trim
    before the first active day, expire stale listings, impute pendings,
    collapse repeated delistings, (backdate late delistings), merge
    overlapping listings, truncate again, resolve each day's status, then
    truncate and collapse once more because merging creates new conflicts.
    ``attributes`` rows (dated, per listing) are relabelled with the same
    episodes and returned alongside, so attributes follow merged listings.
    """
    ev = h.truncate_after_sale(dealt(events, *LISTING))
    if rules.drop_sale_day_delistings:
        ev = h.drop_sale_day_delistings(ev)
    # Several steps read each of the stored results below; without that, each would repeat all before it in one task.
    ev = _checkpointed(h.trim_before_active(ev))
    added = h.stale_listing_expiries(ev, as_of, rules.expiry_days).unionByName(h.pending_imputations(ev))
    ev = _checkpointed(h.collapse_delistings(ev.unionByName(added, allowMissingColumns=True)))
    if rules.backdate_late_delisting:
        ev = _checkpointed(_backdate(ev))
    episodes = _checkpointed(listing_episodes(ev, rules.grace_months))
    ev = h.truncate_after_sale(apply_episodes(ev, episodes))
    ev = _checkpointed(h.collapse_delistings(h.truncate_after_sale(resolve_days(ev))))
    return ev, (apply_episodes(attributes, episodes) if attributes is not None else None)


def _checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared checkpoint folder (cuts lineage; survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_days(events: DataFrame) -> DataFrame:
    """One row per listing, day and kept status with the lower median price (sale = pending > active > delisted)."""
    return h.resolve_day(events.select(*EVENT_KEY, "price"))


def settle_attributes(rows: DataFrame) -> DataFrame:
    """Per listing: mean coordinates, median rooms and area, latest build year, Multi Unit if any row is,
    and the most frequent value of each address field."""
    aggs = [
        F.round(F.avg("latitude"), 6).alias("latitude"),
        F.round(F.avg("longitude"), 6).alias("longitude"),
        lower_median("bedrooms").alias("bedrooms"),
        lower_median("full_baths").alias("full_baths"),
        lower_median("half_baths").alias("half_baths"),
        lower_median("sqft").alias("sqft"),
        F.max(F.when(F.col("year_built").between(1800, 2030), F.col("year_built"))).alias("year_built"),
        F.when(F.max((F.col("property_class") == "Multi Unit").cast("int")) == 1, "Multi Unit")
        .otherwise("Single Family").alias("property_class"),
    ]
    for f in ADDRESS_FIELDS:
        aggs.append(F.mode(F.nullif(F.col(f).cast("string"), F.lit("")), True).alias(f))
    aggs.append(F.max("cbsa_code").alias("cbsa_code"))
    aggs.append(F.max("county_fips").alias("county_fips"))
    return rows.groupBy(*LISTING).agg(*aggs)


def to_intervals(events: DataFrame, max_dom: int = 730) -> DataFrame:
    """Status intervals from repaired events.

    Adds the list date (first active day; listings without one drop out),
    the next distinct event day (open intervals end 2099-12-31), status and
    first-listing flags, the sale price, the list price of a sale (the
    lower median price on the previous distinct day) and days on market on
    pending rows (pending day - list date, kept in 0..``max_dom``).
    """
    w = Window.partitionBy(*LISTING)
    by_day = Window.partitionBy(*LISTING).orderBy(F.unix_date("event_date"))
    nxt = F.min("event_date").over(by_day.rangeBetween(1, Window.unboundedFollowing))
    day_price = lower_median("price", cast=None).over(Window.partitionBy(*LISTING, "event_date")).cast("int")
    iv = (
        events.withColumn("_day_price", day_price)
        .withColumn("_prev_price", F.last("_day_price").over(by_day.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("next_status_date", F.coalesce(nxt, F.lit(OPEN_END)))
        .withColumn("list_date", F.min(F.when(F.col("status") == "active", F.col("event_date"))).over(w))
        .where(F.col("list_date").isNotNull())
    )
    dom = F.datediff("event_date", "list_date")
    return iv.select(
        *LISTING,
        F.col("event_date").alias("status_date"),
        "next_status_date", "status", "list_date", "price",
        ((F.col("status") == "active") & (F.col("event_date") == F.col("list_date"))).alias("is_first_listing"),
        (F.col("status") == "sale").alias("is_sale"),
        (F.col("status") == "pending").alias("is_pending"),
        F.when(F.col("status") == "sale", F.col("price")).alias("sale_price"),
        F.when(F.col("status") == "sale", F.col("_prev_price")).otherwise(F.col("price")).alias("list_price"),
        F.when((F.col("status") == "pending") & dom.between(0, max_dom), dom).alias("dom"),
    )


def cap_long_active(intervals: DataFrame, as_of: date = DEFAULT_AS_OF, max_days: int = 365) -> DataFrame:
    """An active interval that began over a year ago and lasts over a year ends a year after it began."""
    long_old = (
        (F.col("status") == "active")
        & (F.datediff(F.lit(as_of), F.col("status_date")) > max_days)
        & (F.datediff("next_status_date", "status_date") > max_days)
    )
    return intervals.withColumn(
        "next_status_date", F.when(long_old, F.add_months("status_date", 12)).otherwise(F.col("next_status_date"))
    )


def feed_intervals(stage_events: DataFrame, rules: FeedRules, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Repaired intervals of one feed with settled listing attributes."""
    repaired, attr_rows = repair_history(stage_events.select(*EVENT_KEY, "price"), rules, as_of, stage_events)
    intervals = to_intervals(repaired)
    attrs = settle_attributes(attr_rows)
    return intervals.join(attrs, LISTING, "left").withColumn("feed", F.lit(rules.name))


def assign_feed_markets(intervals: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Fills a missing metro code from the county crosswalk by county code, else county name and state."""
    from casaflow.sources.lookups import market_keys

    keys = market_keys(read_table(spark, root, "metro_counties"), read_table(spark, root, "state_names"))
    # The crosswalk is a fixed reference table of a few hundred counties.
    by_fips = F.broadcast(keys.groupBy("county_fips").agg(F.min("cbsa_code").alias("_by_fips")))
    by_name = F.broadcast(
        keys.where(F.col("state_code").isNotNull()).groupBy("county_key", "state_code")
        .agg(F.min("cbsa_code").alias("_by_name"))
    )
    df = intervals.withColumn("county_key", tx.county_key(F.col("county"))).withColumn("state_code", F.upper("state"))
    return (
        df.join(by_fips, "county_fips", "left")
        .join(by_name, ["county_key", "state_code"], "left")
        .withColumn("cbsa_code", F.coalesce("cbsa_code", "_by_fips", "_by_name"))
        .drop("_by_fips", "_by_name", "county_key", "state_code")
    )


# ------------------------------------------------------------------ job

def listing_intervals(spark: SparkSession, root: str, stage_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The status-interval fact of both feeds.

    The stage tables, the quarantines and each feed's intervals are written
    under ``stage_dir`` (a folder of this run) before the next step reads
    them. That cuts the lineage between the steps, so a lost executor
    recomputes one step rather than the whole refresh, and keeps each
    query plan small.
    """
    a_stage, a_quarantine = clean_feed_a(read_table(spark, root, "status_events"),
                                         read_table(spark, root, "state_names"), as_of)
    b_stage, b_quarantine = clean_feed_b(read_table(spark, root, "listing_snapshots"), as_of)
    a_stage = _store(spark, a_stage, f"{stage_dir}/feed_a_stage")
    b_stage = _store(spark, b_stage, f"{stage_dir}/feed_b_stage")
    a_quarantine.write.mode("errorifexists").parquet(f"{stage_dir}/feed_a_quarantine")
    b_quarantine.write.mode("errorifexists").parquet(f"{stage_dir}/feed_b_quarantine")
    a_iv = _store(spark, feed_intervals(a_stage, FEED_A, as_of), f"{stage_dir}/feed_a_intervals")
    b_events = _store(spark, snapshot_event_rows(b_stage, as_of), f"{stage_dir}/feed_b_events")
    b_events = _checkpointed(drop_feed_a_duplicates(b_events, b_stage, a_stage))
    b_iv = _store(spark, feed_intervals(b_events, FEED_B, as_of), f"{stage_dir}/feed_b_intervals")
    merged = a_iv.unionByName(b_iv, allowMissingColumns=True)
    return assign_feed_markets(cap_long_active(merged, as_of), spark, root)


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Removes a folder this run created (a stage table), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def drop_stage(spark: SparkSession, stage_dir: str, passed: bool) -> None:
    """Removes a run's own stage tables once its audit has passed; after a failure they stay for inspection."""
    if passed:
        _delete_own(spark, stage_dir)


def audit_count(row_count: int, min_rows: int) -> bool:
    """A refresh passes when the fact holds more than ``min_rows`` rows."""
    return row_count > min_rows


def refresh(spark: SparkSession, root: str, out: str, as_of: date = DEFAULT_AS_OF, min_rows: int = 100_000_000
            ) -> dict:
    """Rebuilds the fact into a new run folder under ``out`` and records the audit.

    The fact is written to ``out/intervals/run_id=<id>`` partitioned by
    status; its row count is observed during the write, so the audit costs
    no second pass. One row per run is appended to ``out/refresh_log``;
    readers take the latest passed run (``latest_intervals``), so a rerun
    replaces the output without deleting earlier runs. The run's stage
    tables are dropped only when the audit passes.
    """
    run_id = _run_id()
    stage_dir = f"{out}/stage/run_id={run_id}"
    fact = listing_intervals(spark, root, stage_dir, as_of)
    obs = Observation("fact_rows")
    path = f"{out}/intervals/run_id={run_id}"
    fact.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy("status").mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"] or 0)
    passed = audit_count(rows, min_rows)
    log = spark.createDataFrame(
        [(run_id, path, rows, passed, as_of)], "run_id string, path string, row_count long, passed boolean, as_of date"
    )
    log.write.mode("append").parquet(f"{out}/refresh_log")
    drop_stage(spark, stage_dir, passed)
    return {"run_id": run_id, "path": path, "row_count": rows, "passed": passed, "schema": fact.schema}


def latest_intervals(spark: SparkSession, out: str) -> DataFrame:
    """The fact written by the latest passed refresh under ``out`` (a passed refresh holds rows)."""
    log = spark.read.parquet(f"{out}/refresh_log").where("passed").orderBy(F.col("run_id").desc()).limit(1).collect()
    if not log:
        raise ValueError(f"no passed refresh under {out}")
    return spark.read.parquet(log[0]["path"])


def refresh_listing_intervals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None,
                              min_rows: int = 100_000_000) -> DataFrame:
    """Rebuild the status-interval fact from both feeds and return the stored fact of this run.

    ``out`` defaults to a ``listing_refresh`` folder in the session's shared
    checkpoint folder (``spark.checkpoint.dir``).
    """
    base = out or f"{checkpoint_dir(spark)}/listing_refresh"
    result = refresh(spark, root, base, as_of, min_rows)
    return spark.read.schema(result["schema"]).parquet(result["path"])


def to_status_intervals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed A's repaired events as status intervals with list date, next date, flags, prices and days on market.

    The stage table is written to a fresh run folder under the shared
    checkpoint folder first, which keeps the repair plan small.
    """
    run = f"{checkpoint_dir(spark)}/status_intervals/run_id={_run_id()}"
    stage, _ = clean_feed_a(read_table(spark, root, "status_events"), read_table(spark, root, "state_names"), as_of)
    stage = _store(spark, stage, f"{run}/feed_a_stage")
    repaired, _ = repair_history(stage.select(*EVENT_KEY, "price"), FEED_A, as_of)
    return to_intervals(repaired)


def _run_id() -> str:
    return datetime.now().strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _stage_run(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}/run_id={_run_id()}"


def clean_status_events(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed A cleaned into a typed stage table; deleted and invalid rows go to a quarantine table.

    Both are written to a fresh run folder under the shared checkpoint
    folder; the stored stage table is returned.
    """
    run = _stage_run(spark, "feed_a_stage")
    stage, quarantine = clean_feed_a(read_table(spark, root, "status_events"),
                                     read_table(spark, root, "state_names"), as_of)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return _store(spark, stage, f"{run}/stage")


def clean_listing_snapshots(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed B cleaned into a typed stage table with listing and property keys; unusable rows are quarantined."""
    run = _stage_run(spark, "feed_b_stage")
    stage, quarantine = clean_feed_b(read_table(spark, root, "listing_snapshots"), as_of)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return _store(spark, stage, f"{run}/stage")


def audit_stage(spark: SparkSession, rows: DataFrame, stage_dir: str, min_rows: int = 100_000_000) -> DataFrame:
    """Stores ``rows`` in the new folder ``stage_dir`` and audits their number, counted during the write.

    Returns one row, ``row_count`` and ``passed``; the stage is dropped only when the audit passes.
    """
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(stage_dir)
    count = int(seen.get["rows"] or 0)
    passed = audit_count(count, min_rows)
    drop_stage(spark, stage_dir, passed)
    return spark.createDataFrame([(count, passed)], "row_count long, passed boolean")


def audit_refresh_row_count(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                            min_rows: int = 100_000_000) -> DataFrame:
    """The refresh gate over the distinct live feed A rows of the look-back window."""
    rows = scan_feed(read_table(spark, root, "status_events"), "event_ts", as_of).where(~F.col("deleted")).distinct()
    return audit_stage(spark, rows, _stage_run(spark, "row_audit"), min_rows)


AUDIT_REFRESH_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, count(*) > 100000000 AS passed FROM (
  SELECT DISTINCT * FROM status_events
  WHERE NOT deleted AND CAST(event_ts AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2025-08-20'
)
"""
