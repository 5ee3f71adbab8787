"""Feed B: listing snapshots turned into dated status events, and cross-feed de-duplication.

A snapshot carries milestone dates (list, pending, sale) as columns; each
snapshot can therefore emit up to four events. Events are generated with
``inline`` over an array of structs, so no join is needed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.status import FEED_B_DELISTED, FEED_B_OTHER_DELISTED, map_status_b
from casaflow.operators.events import _sql_list
from casaflow.session import checkpoint_dir
from casaflow.sources.tables import read_table

SNAPSHOT_LISTING = ["source_id", "source_listing_id"]


def snapshot_events(snapshots: DataFrame, as_of: date = DEFAULT_AS_OF, listing: list[str] | None = None) -> DataFrame:
    """Dated status events per feed B listing.

    Milestones: active at the listing's earliest list date, pending at its
    earliest pending date, sale at its earliest sale date; plus each mapped
    snapshot status at the snapshot date. Undated events, events after the
    first sale day and events after ``as_of`` are dropped.
    """
    listing = listing or SNAPSHOT_LISTING
    rows = snapshots.where(F.col(listing[0]).isNotNull() & F.col(listing[1]).isNotNull()).distinct()
    w = Window.partitionBy(*listing)
    rows = (
        rows.withColumn("_l", F.min("list_date").over(w))
        .withColumn("_p", F.min(F.to_date("pending_ts")).over(w))
        .withColumn("_s", F.min("sale_date").over(w))
        .withColumn("_m", map_status_b(F.col("status"), F.col("source_status")))
    )
    milestones = F.array(
        F.struct(F.lit("active").alias("status"), F.col("_l").alias("event_date")),
        F.struct(F.lit("pending").alias("status"), F.col("_p").alias("event_date")),
        F.struct(F.lit("sale").alias("status"), F.col("_s").alias("event_date")),
        F.struct(F.col("_m").alias("status"), F.to_date("status_ts").alias("event_date")),
    )
    events = (
        rows.select(*listing, F.inline(milestones))
        .where(F.col("status").isNotNull() & F.col("event_date").isNotNull())
        .distinct()
    )
    first_sale = F.min(F.when(F.col("status") == "sale", F.col("event_date"))).over(w)
    return (
        events.withColumn("_fs", first_sale)
        .where(F.col("_fs").isNull() | (F.col("event_date") <= F.col("_fs")))
        .where(F.col("event_date") <= F.lit(as_of))
        .select(*listing, "event_date", "status")
    )


def snapshots_to_events(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed B snapshots turned into dated status events per listing."""
    return snapshot_events(read_table(spark, root, "listing_snapshots"), as_of)


SNAPSHOTS_TO_EVENTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM listing_snapshots WHERE source_id IS NOT NULL AND source_listing_id IS NOT NULL
),
m AS (
  SELECT source_id, source_listing_id, CAST(status_ts AS DATE) AS event_date, CASE
    WHEN lower(status) = 'active' THEN 'active'
    WHEN lower(status) IN ('active under contract', 'pending') THEN 'pending'
    WHEN lower(status) IN ({_sql_list(FEED_B_DELISTED)}) THEN 'delisted'
    WHEN lower(status) = 'closed' AND lower(source_status) = 'sold' THEN 'sale'
    WHEN lower(status) = 'closed' AND source_status IS NOT NULL THEN 'delisted'
    WHEN lower(status) = 'other' AND lower(source_status) IN ({_sql_list(FEED_B_OTHER_DELISTED)}) THEN 'delisted'
    WHEN lower(status) = 'other' AND lower(source_status) = 'contingent' THEN 'active' END AS status
  FROM r
),
ms AS (
  SELECT source_id, source_listing_id, min(list_date) AS l, min(CAST(pending_ts AS DATE)) AS p, min(sale_date) AS s
  FROM r GROUP BY ALL
),
e AS (
  SELECT source_id, source_listing_id, l AS event_date, 'active' AS status FROM ms
  UNION SELECT source_id, source_listing_id, p, 'pending' FROM ms
  UNION SELECT source_id, source_listing_id, s, 'sale' FROM ms
  UNION SELECT source_id, source_listing_id, event_date, status FROM m
),
f AS (SELECT source_id, source_listing_id, min(event_date) AS fs FROM e WHERE status = 'sale' GROUP BY ALL)
SELECT DISTINCT e.source_id, e.source_listing_id, e.event_date, e.status
FROM e LEFT JOIN f USING (source_id, source_listing_id)
WHERE e.status IS NOT NULL AND e.event_date IS NOT NULL AND (f.fs IS NULL OR e.event_date <= f.fs)
  AND e.event_date <= DATE '2025-08-20'
"""


def listing_date_spans(events: DataFrame, listing: list[str], keys: list[str]) -> DataFrame:
    """First and last event day per listing, once for each set of its matching keys."""
    days = events.groupBy(*listing).agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    return days.join(events.select(*listing, *keys).distinct(), listing)


def _matchable(spans: DataFrame, key_sets: list[list[str]]) -> DataFrame:
    """Each span once for every key set whose keys it has, and for every year it touches."""
    def values(keys: list[str]) -> Column:
        return F.when(reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys)), F.array(*keys))

    sets = F.array(*(F.struct(F.lit(i).alias("key_set"), values(keys).alias("match_on")) for i, keys in enumerate(key_sets)))
    years = F.explode(F.sequence(F.year("first_date"), F.year("last_date"))).alias("year")
    return spans.select("*", years).select("*", F.inline(F.filter(sets, lambda x: x["match_on"].isNotNull())))


def duplicated_listings(b_spans: DataFrame, a_spans: DataFrame, key_sets: list[list[str]], listing: list[str]) -> DataFrame:
    """The ids of B listings that an A listing with overlapping dates duplicates, by any of their keys.

    Each key set is one way to match (for example parcel number, shared id, street name and unit), always together
    with street number and ZIP; NULL matches nothing. Spans are dealt into years, so one equi-join on key set, keys
    and year finds every overlap, and an address with very many listings spreads over the years. Both sides
    grow with the feeds, so they are merged in sorted parts and neither is sent whole to every task.
    """
    on = ["key_set", "match_on", "year"]
    a = _matchable(a_spans, key_sets).select(*(F.col(c).alias(f"a_{c}") for c in (*on, "first_date", "last_date"))).distinct()
    b = _matchable(b_spans, key_sets)
    same = reduce(lambda x, y: x & y, (b[c] == a[f"a_{c}"] for c in on))
    overlap = (F.col("a_first_date") <= F.col("last_date")) & (F.col("a_last_date") >= F.col("first_date"))
    return b.join(a.hint("merge"), same & overlap, "left_semi").select(*listing).distinct()


def drop_cross_feed_duplicates(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed B listings that do not duplicate a feed A listing by parcel, shared id or street address.

    Both feeds are reduced to listing spans keyed by cleaned parcel number,
    shared id, cleaned street name and unit, street number and ZIP; one join
    finds the duplicated B listings.
    """
    from casaflow.functions import text as tx
    from casaflow.operators.events import feed_a_events

    a_raw = feed_a_events(
        read_table(spark, root, "status_events"), as_of,
        columns=["apn", "alt_id", "street_number", "street_name", "unit", "zip"],
    )
    a = a_raw.select(
        "property_id", "list_id", "event_date",
        tx.clean_apn(F.col("apn")).alias("apn_key"), F.col("alt_id").alias("alt_key"),
        tx.clean_street_number(F.col("street_number")).alias("number_key"),
        tx.clean_street_name(F.col("street_name")).alias("street_key"),
        F.coalesce(tx.clean_unit(F.col("unit")), F.lit("")).alias("unit_key"),
        tx.zip5_feed_a(F.col("zip")).alias("zip_key"),
    )
    b_raw = read_table(spark, root, "listing_snapshots")
    b_events = snapshot_events(b_raw, as_of)
    b_keys = b_raw.select(
        *SNAPSHOT_LISTING,
        tx.clean_apn(F.col("apn")).alias("apn_key"), F.col("alt_id").alias("alt_key"),
        tx.clean_street_number(F.col("street_number")).alias("number_key"),
        tx.clean_street_name(F.col("street_name")).alias("street_key"),
        F.coalesce(tx.clean_unit(F.col("unit")), F.lit("")).alias("unit_key"),
        tx.zip5_feed_b(F.col("zip")).alias("zip_key"),
    ).distinct()
    keys = ["apn_key", "alt_key", "number_key", "street_key", "unit_key", "zip_key"]
    b_spans = b_events.join(b_keys, SNAPSHOT_LISTING).groupBy(*SNAPSHOT_LISTING, *keys).agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")
    )
    checkpoint_dir(spark)
    b_spans = b_spans.checkpoint()
    a_spans = listing_date_spans(a, ["property_id", "list_id"], keys)
    passes = [
        ["apn_key", "number_key", "zip_key"],
        ["alt_key", "number_key", "zip_key"],
        ["street_key", "unit_key", "number_key", "zip_key"],
    ]
    duplicated = duplicated_listings(b_spans, a_spans, passes, SNAPSHOT_LISTING)
    return b_spans.select(*SNAPSHOT_LISTING).distinct().join(duplicated, SNAPSHOT_LISTING, "left_anti")
