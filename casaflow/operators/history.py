"""Listing-history repair: the rules that turn raw status events into clean histories.

Every rule works on one listing's events at a time, so each is a window
partitioned by listing (or property) over distinct
``(property_id, list_id, event_date, status)`` events. Rules that look at
"the previous distinct event day" use range frames on the day number
rather than ``lag``, because one day can hold several statuses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import OPEN_END
from casaflow.functions.status import status_priority
from casaflow.operators.events import EVENT_KEY, EVENTS_CTE, LISTING, event_keys, feed_a_events, listing_window
from casaflow.sources.tables import read_table


def _keys(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    raw = read_table(spark, root, "status_events")
    return event_keys(feed_a_events(raw, as_of, columns=[]))


def _rows(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    return feed_a_events(read_table(spark, root, "status_events"), as_of)


def _day() -> Column:
    return F.unix_date(F.col("event_date"))


def _first(status: str, w: Window | None = None) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("event_date"))).over(w or listing_window())


# --------------------------------------------------------------- row rules

def truncate_after_sale(events: DataFrame) -> DataFrame:
    """Keeps events up to the listing's first sale; delistings must be strictly before it."""
    first_sale = _first("sale")
    return (
        events.withColumn("_fs", first_sale)
        .where(
            F.col("_fs").isNull()
            | ((F.col("status") != "delisted") & (F.col("event_date") <= F.col("_fs")))
            | ((F.col("status") == "delisted") & (F.col("event_date") < F.col("_fs")))
        )
        .drop("_fs")
    )


def truncate_after_sale_query(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feed A events with everything after a listing's first sale dropped."""
    return truncate_after_sale(_keys(spark, root, as_of))


TRUNCATE_AFTER_SALE_SQL = f"""
WITH {EVENTS_CTE},
fs AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'sale' GROUP BY ALL)
SELECT k.* FROM ek k LEFT JOIN fs USING (property_id, list_id)
WHERE fs.d IS NULL OR (k.status <> 'delisted' AND k.event_date <= fs.d) OR (k.status = 'delisted' AND k.event_date < fs.d)
"""


def drop_sale_day_delistings(events: DataFrame) -> DataFrame:
    """Removes a delisting dated on the same day as a sale of the listing."""
    w = Window.partitionBy(*LISTING, "event_date")
    sale_day = F.max((F.col("status") == "sale").cast("int")).over(w)
    return events.withColumn("_sd", sale_day).where(~((F.col("status") == "delisted") & (F.col("_sd") == 1))).drop("_sd")


def drop_sale_day_delistings_query(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return drop_sale_day_delistings(_keys(spark, root, as_of))


DROP_SALE_DAY_DELISTINGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT k.* FROM ek k
WHERE NOT (k.status = 'delisted' AND EXISTS (
  SELECT 1 FROM ek s WHERE s.property_id = k.property_id AND s.list_id = k.list_id
    AND s.event_date = k.event_date AND s.status = 'sale'))
"""


def trim_before_active(events: DataFrame) -> DataFrame:
    """Keeps events from the listing's first active day on; listings never active vanish."""
    return events.withColumn("_fa", _first("active")).where(F.col("event_date") >= F.col("_fa")).drop("_fa")


def trim_before_active_query(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return trim_before_active(_keys(spark, root, as_of))


TRIM_BEFORE_ACTIVE_SQL = f"""
WITH {EVENTS_CTE},
fa AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'active' GROUP BY ALL)
SELECT k.* FROM ek k JOIN fa USING (property_id, list_id) WHERE k.event_date >= fa.d
"""


def stale_listing_expiries(events: DataFrame, as_of: date = DEFAULT_AS_OF, offset_days: int = 180) -> DataFrame:
    """Added delistings for unsold listings whose last day is active only and over a year old.

    Returns only the added events (one per qualifying listing), dated
    ``offset_days`` after the last day; union them onto the history.
    """
    cutoff = F.add_months(F.lit(as_of), -12)
    per_day = events.groupBy(*LISTING, "event_date").agg(
        F.max((F.col("status") != "active").cast("int")).alias("not_active"),
        F.max((F.col("status") == "sale").cast("int")).alias("has_sale"),
    )
    w = listing_window()
    return (
        per_day.withColumn("_last", F.max("event_date").over(w))
        .withColumn("_sold", F.max("has_sale").over(w))
        .where((F.col("event_date") == F.col("_last")) & (F.col("_sold") == 0) & (F.col("not_active") == 0))
        .where(F.col("_last") < cutoff)
        .select(*LISTING, F.date_add("_last", offset_days).alias("event_date"), F.lit("delisted").alias("status"))
    )


def expire_stale_listings(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Delistings added to unsold listings left active for over a year."""
    return stale_listing_expiries(_keys(spark, root, as_of), as_of)


EXPIRE_STALE_LISTINGS_SQL = f"""
WITH {EVENTS_CTE},
l AS (
  SELECT property_id, list_id, max(event_date) AS last_day, bool_or(status = 'sale') AS sold FROM ek GROUP BY ALL
),
q AS (
  SELECT l.* FROM l WHERE NOT sold AND last_day < DATE '2024-08-20'
    AND NOT EXISTS (SELECT 1 FROM ek k WHERE k.property_id = l.property_id AND k.list_id = l.list_id
                    AND k.event_date = l.last_day AND k.status <> 'active')
)
SELECT property_id, list_id, CAST(last_day + INTERVAL 180 DAY AS DATE) AS event_date, 'delisted' AS status FROM q
"""


def pending_imputations(events: DataFrame) -> DataFrame:
    """Added pending events: one on the first sale day of each sold listing that never went pending."""
    return (
        events.groupBy(*LISTING)
        .agg(
            F.min(F.when(F.col("status") == "sale", F.col("event_date"))).alias("event_date"),
            F.max((F.col("status") == "pending").cast("int")).alias("_p"),
        )
        .where(F.col("event_date").isNotNull() & (F.col("_p") == 0))
        .select(*LISTING, "event_date", F.lit("pending").alias("status"))
    )


def impute_pending(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pending events added for sold listings that have none."""
    return pending_imputations(_keys(spark, root, as_of))


IMPUTE_PENDING_SQL = f"""
WITH {EVENTS_CTE}
SELECT property_id, list_id, min(event_date) FILTER (WHERE status = 'sale') AS event_date, 'pending' AS status
FROM ek GROUP BY property_id, list_id
HAVING bool_or(status = 'sale') AND NOT bool_or(status = 'pending')
"""


def collapse_delistings(events: DataFrame) -> DataFrame:
    """Removes a delisting whose previous distinct event day also holds a delisting.

    The previous day and the last earlier delisting day come from one range
    frame ending a day before the current one; the rule fires when they match.
    """
    w = Window.partitionBy(*LISTING).orderBy(_day()).rangeBetween(Window.unboundedPreceding, -1)
    prev_day = F.max("event_date").over(w)
    prev_del = F.max(F.when(F.col("status") == "delisted", F.col("event_date"))).over(w)
    return (
        events.withColumn("_pd", prev_day).withColumn("_pdl", prev_del)
        .where(~((F.col("status") == "delisted") & F.coalesce(F.col("_pd") == F.col("_pdl"), F.lit(False))))
        .drop("_pd", "_pdl")
    )


def collapse_delistings_query(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return collapse_delistings(_keys(spark, root, as_of))


COLLAPSE_DELISTINGS_SQL = f"""
WITH {EVENTS_CTE},
p AS (
  SELECT k.property_id, k.list_id, k.event_date, max(x.event_date) AS prev_day
  FROM (SELECT DISTINCT property_id, list_id, event_date FROM ek) k
  JOIN ek x ON x.property_id = k.property_id AND x.list_id = k.list_id AND x.event_date < k.event_date
  GROUP BY ALL
)
SELECT k.* FROM ek k LEFT JOIN p USING (property_id, list_id, event_date)
WHERE NOT (k.status = 'delisted' AND p.prev_day IS NOT NULL AND EXISTS (
  SELECT 1 FROM ek d WHERE d.property_id = k.property_id AND d.list_id = k.list_id
    AND d.event_date = p.prev_day AND d.status = 'delisted'))
"""


def late_delisting_backdates(events: DataFrame, min_gap_days: int = 365) -> DataFrame:
    """Listings whose final delisting follows an active day over a year older: the delisting moves back a day.

    Events are ranked by day, latest first, with ties sharing a rank; two
    events on the last day leave no rank 2, which disables the rule.
    """
    w = Window.partitionBy(*LISTING).orderBy(F.col("event_date").desc())
    ranked = events.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= 2)
    g = ranked.groupBy(*LISTING).agg(
        F.sum((F.col("_r") == 1).cast("int")).alias("n1"),
        F.max(F.when((F.col("_r") == 1) & (F.col("status") == "delisted"), F.col("event_date"))).alias("old_date"),
        F.max(F.when((F.col("_r") == 2) & (F.col("status") == "active"), F.col("event_date"))).alias("active_date"),
    )
    return (
        g.where((F.col("n1") == 1) & F.col("old_date").isNotNull() & F.col("active_date").isNotNull())
        .where(F.datediff("old_date", "active_date") > min_gap_days)
        .select(*LISTING, "old_date", F.date_sub("old_date", 1).alias("new_date"))
    )


def backdate_late_delisting(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Final delistings moved back one day when they follow an active event over a year older."""
    return late_delisting_backdates(_keys(spark, root, as_of))


BACKDATE_LATE_DELISTING_SQL = f"""
WITH {EVENTS_CTE},
r AS (SELECT *, rank() OVER (PARTITION BY property_id, list_id ORDER BY event_date DESC) AS rk FROM ek),
g AS (
  SELECT property_id, list_id, count(*) FILTER (WHERE rk = 1) AS n1,
    max(event_date) FILTER (WHERE rk = 1 AND status = 'delisted') AS old_date,
    max(event_date) FILTER (WHERE rk = 2 AND status = 'active') AS active_date
  FROM r GROUP BY ALL
)
SELECT property_id, list_id, old_date, CAST(old_date - INTERVAL 1 DAY AS DATE) AS new_date FROM g
WHERE n1 = 1 AND old_date IS NOT NULL AND active_date IS NOT NULL AND old_date - active_date > 365
"""


def resolve_day(rows: DataFrame, exact: bool = True) -> DataFrame:
    """Keeps the top status class per listing and day with the lower median price of each kept status.

    Sale and pending (priority 1) beat active (2), which beats delisted (3);
    sale and pending can both stay. ``rows`` are distinct event rows with a price.
    """
    per_status = rows.groupBy(*EVENT_KEY).agg(lower_median("price", exact).alias("price"))
    best = F.min(status_priority(F.col("status"))).over(Window.partitionBy(*LISTING, "event_date"))
    return (
        per_status.withColumn("_best", best)
        .where(status_priority(F.col("status")) == F.col("_best"))
        .drop("_best")
    )


def resolve_same_day_status(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One status class per listing and day, with its median price."""
    return resolve_day(_rows(spark, root, as_of))


RESOLVE_SAME_DAY_STATUS_SQL = f"""
WITH {EVENTS_CTE},
p AS (
  SELECT property_id, list_id, event_date, status, CAST(quantile_disc(price, 0.5) AS INTEGER) AS price,
    CASE WHEN status IN ('sale', 'pending') THEN 1 WHEN status = 'active' THEN 2 WHEN status = 'delisted' THEN 3 END AS pr
  FROM ev GROUP BY ALL
),
b AS (SELECT property_id, list_id, event_date, min(pr) AS pr FROM p GROUP BY ALL)
SELECT p.property_id, p.list_id, p.event_date, p.status, p.price
FROM p JOIN b USING (property_id, list_id, event_date, pr)
"""


# ------------------------------------------------------------ listing facts

def adjacent_days(events: DataFrame) -> DataFrame:
    """Per listing and distinct event day: the nearest earlier and later days and their statuses."""
    days = events.groupBy(*LISTING, "event_date").agg(F.sort_array(F.collect_set("status")).alias("_st"))
    w = Window.partitionBy(*LISTING).orderBy("event_date")
    empty = F.array().cast("array<string>")
    return days.select(
        *LISTING, "event_date",
        F.lag("event_date").over(w).alias("prev_date"),
        F.lead("event_date").over(w).alias("next_date"),
        F.coalesce(F.lag("_st").over(w), empty).alias("prev_statuses"),
        F.coalesce(F.lead("_st").over(w), empty).alias("next_statuses"),
    )


def adjacent_event_days(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """For each event day of a listing, the nearest earlier and later distinct event days."""
    return adjacent_days(_keys(spark, root, as_of))


ADJACENT_EVENT_DAYS_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT property_id, list_id, event_date, list_sort(list(DISTINCT status)) AS st FROM ek GROUP BY ALL),
n AS (
  SELECT d.property_id, d.list_id, d.event_date,
    (SELECT max(x.event_date) FROM d x WHERE x.property_id = d.property_id AND x.list_id = d.list_id AND x.event_date < d.event_date) AS prev_date,
    (SELECT min(x.event_date) FROM d x WHERE x.property_id = d.property_id AND x.list_id = d.list_id AND x.event_date > d.event_date) AS next_date
  FROM d
)
SELECT n.property_id, n.list_id, n.event_date, n.prev_date, n.next_date,
  coalesce(p.st, []::VARCHAR[]) AS prev_statuses, coalesce(q.st, []::VARCHAR[]) AS next_statuses
FROM n LEFT JOIN d p ON p.property_id = n.property_id AND p.list_id = n.list_id AND p.event_date = n.prev_date
LEFT JOIN d q ON q.property_id = n.property_id AND q.list_id = n.list_id AND q.event_date = n.next_date
"""


def summarize_statuses(events: DataFrame) -> DataFrame:
    """Per listing: first and last day, last day of each status, whether it sold or went pending."""
    def last(s):
        return F.max(F.when(F.col("status") == s, F.col("event_date")))

    return events.groupBy(*LISTING).agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        last("active").alias("last_active"),
        last("pending").alias("last_pending"),
        last("sale").alias("last_sale"),
        last("delisted").alias("last_delisted"),
        F.max((F.col("status") == "sale")).alias("has_sale"),
        F.max((F.col("status") == "pending")).alias("has_pending"),
        F.count_distinct("event_date", "status").alias("n_events"),
    ).withColumn("has_sale", F.coalesce("has_sale", F.lit(False))).withColumn(
        "has_pending", F.coalesce("has_pending", F.lit(False))
    )


def status_summary(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per listing, the last date of each status and whether it occurred."""
    return summarize_statuses(_keys(spark, root, as_of))


STATUS_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT property_id, list_id, min(event_date) AS first_date, max(event_date) AS last_date,
  max(event_date) FILTER (WHERE status = 'active') AS last_active,
  max(event_date) FILTER (WHERE status = 'pending') AS last_pending,
  max(event_date) FILTER (WHERE status = 'sale') AS last_sale,
  max(event_date) FILTER (WHERE status = 'delisted') AS last_delisted,
  coalesce(bool_or(status = 'sale'), false) AS has_sale, coalesce(bool_or(status = 'pending'), false) AS has_pending,
  count(DISTINCT (event_date, status)) AS n_events
FROM ek GROUP BY ALL
"""


def spans(events: DataFrame, grace_months: int = 12) -> DataFrame:
    """First-to-last span per listing, extended ``grace_months`` when the last day is not a sale or delisting."""
    closing = F.col("status").isin("sale", "delisted")
    g = events.groupBy(*LISTING).agg(
        F.min("event_date").alias("span_start"),
        F.max("event_date").alias("last_day"),
        F.max(F.when(closing, F.col("event_date"))).alias("_last_close"),
    )
    open_end = F.coalesce(F.col("_last_close") != F.col("last_day"), F.lit(True))
    return g.select(
        *LISTING, "span_start", "last_day",
        F.when(open_end, F.add_months("last_day", grace_months)).otherwise(F.col("last_day")).alias("span_end"),
        open_end.alias("open_end"),
    )


def listing_spans(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """First-to-last span of each feed A listing, extended a year when it ends open."""
    return spans(_keys(spark, root, as_of))


SPANS_CTE = """
sp0 AS (
  SELECT property_id, list_id, min(event_date) AS span_start, max(event_date) AS last_day,
    max(event_date) FILTER (WHERE status IN ('sale', 'delisted')) AS last_close
  FROM ek GROUP BY ALL
),
spn AS (
  SELECT property_id, list_id, span_start, last_day,
    CASE WHEN last_close IS NOT DISTINCT FROM last_day THEN last_day
         ELSE CAST(last_day + INTERVAL 12 MONTH AS DATE) END AS span_end,
    last_close IS DISTINCT FROM last_day AS open_end
  FROM sp0
)"""

LISTING_SPANS_SQL = f"""
WITH {EVENTS_CTE}, {SPANS_CTE}
SELECT * FROM spn
"""


def overlapping_pairs(sp: DataFrame) -> DataFrame:
    """Ordered pairs of listings of one property where b starts inside a's span.

    An equi-join on the property with a range residual: only overlapping
    pairs are emitted, never all pairs of a property.
    """
    a = sp.select("property_id", F.col("list_id").alias("list_id_a"), F.col("span_start").alias("start_a"),
                  F.col("span_end").alias("end_a"))
    b = sp.select("property_id", F.col("list_id").alias("list_id_b"), F.col("span_start").alias("start_b"),
                  F.col("span_end").alias("end_b"))
    cond = (
        (a.property_id == b.property_id) & (F.col("start_b") >= F.col("start_a")) & (F.col("start_b") <= F.col("end_a"))
        & ((F.col("start_a") < F.col("start_b")) | (F.col("list_id_a") < F.col("list_id_b")))
    )
    return a.join(b, cond).select(
        a.property_id, "list_id_a", "list_id_b", "start_a", "end_a", "start_b", "end_b"
    )


def overlapping_listing_pairs(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of listings of one property where one starts inside the other's span."""
    return overlapping_pairs(spans(_keys(spark, root, as_of)))


OVERLAPPING_LISTING_PAIRS_SQL = f"""
WITH {EVENTS_CTE}, {SPANS_CTE}
SELECT a.property_id, a.list_id AS list_id_a, b.list_id AS list_id_b, a.span_start AS start_a, a.span_end AS end_a,
  b.span_start AS start_b, b.span_end AS end_b
FROM spn a JOIN spn b ON a.property_id = b.property_id AND b.span_start BETWEEN a.span_start AND a.span_end
  AND (a.span_start < b.span_start OR (a.span_start = b.span_start AND a.list_id < b.list_id))
"""


def chain_spans(sp: DataFrame) -> DataFrame:
    """Numbers the chains of overlapping or touching spans within each property.

    Gaps and islands: a span starts a new chain when it begins after every
    earlier span of the property has ended (running max of ends).
    """
    order = Window.partitionBy("property_id").orderBy("span_start", "span_end", "list_id")
    prev_end = F.max("span_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    brk = F.when(prev_end.isNull() | (F.col("span_start") > prev_end), 1).otherwise(0)
    return sp.withColumn("_brk", brk).withColumn(
        "chain", F.sum("_brk").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_brk")


def merge_overlaps(sp: DataFrame) -> DataFrame:
    """Episodes: chains of two or more listings with the union of their spans."""
    return (
        chain_spans(sp)
        .groupBy("property_id", "chain")
        .agg(
            F.min("span_start").alias("episode_start"),
            F.max("span_end").alias("episode_end"),
            F.count(F.lit(1)).alias("n_listings"),
            F.sort_array(F.collect_list("list_id")).alias("list_ids"),
        )
        .where(F.col("n_listings") >= 2)
        .drop("chain")
    )


def merge_overlapping_listings(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Overlapping listings of one property chained into episodes covering their union."""
    return merge_overlaps(spans(_keys(spark, root, as_of)))


EPISODES_CTE = """
ch AS (
  SELECT *, sum(brk) OVER (PARTITION BY property_id ORDER BY span_start, span_end, list_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM (
    SELECT *, CASE WHEN max(span_end) OVER (PARTITION BY property_id ORDER BY span_start, span_end, list_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= span_start THEN 0 ELSE 1 END AS brk
    FROM spn)
),
epi AS (
  SELECT property_id, min(span_start) AS episode_start, max(span_end) AS episode_end, count(*) AS n_listings,
    list_sort(list(list_id)) AS list_ids
  FROM ch GROUP BY property_id, chain HAVING count(*) >= 2
)"""

MERGE_OVERLAPPING_LISTINGS_SQL = f"""
WITH {EVENTS_CTE}, {SPANS_CTE}, {EPISODES_CTE}
SELECT * FROM epi
"""


def relabel(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Events inside an episode take its start and a per-property episode id; others get NULL.

    Episodes of a property never overlap, so at most one matches a day.
    """
    ep = episodes.select(
        F.col("property_id").alias("_p"), "episode_start", "episode_end",
        F.concat(F.lit("episode_"), F.date_format("episode_start", "yyyyMMdd")).alias("episode_id"),
    )
    cond = (F.col("property_id") == F.col("_p")) & F.col("event_date").between(F.col("episode_start"), F.col("episode_end"))
    return events.join(ep, cond, "left").select(*EVENT_KEY, "episode_start", "episode_id")


def relabel_listings(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Events inside a merged episode given one shared listing identity per property."""
    keys = _keys(spark, root, as_of)
    return relabel(keys, merge_overlaps(spans(keys)))


def consensus(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per listing, each field's most frequent non-null value (ties to the smallest)."""
    aggs = []
    for f in fields:
        v = F.nullif(F.lower(F.trim(F.col(f))), F.lit(""))
        aggs.append(F.mode(v, True).alias(f))
    return rows.groupBy(*LISTING).agg(*aggs)


ADDRESS_CONSENSUS_FIELDS = ["city", "state", "zip", "street_name", "county"]


def consensus_address(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per listing, the most frequent non-null value of each address field."""
    return consensus(_rows(spark, root, as_of), ADDRESS_CONSENSUS_FIELDS)


def _consensus_sql() -> str:
    parts, joins = [], []
    for i, f in enumerate(ADDRESS_CONSENSUS_FIELDS):
        parts.append(f"""
c{i} AS (
  SELECT property_id, list_id, v FROM (
    SELECT property_id, list_id, v, row_number() OVER (PARTITION BY property_id, list_id ORDER BY n DESC, v) AS rn
    FROM (SELECT property_id, list_id, v, count(*) AS n
          FROM (SELECT property_id, list_id, nullif(lower(trim({f})), '') AS v FROM ev) WHERE v IS NOT NULL GROUP BY ALL))
  WHERE rn = 1)""")
        joins.append(f"LEFT JOIN c{i} ON c{i}.property_id = l.property_id AND c{i}.list_id = l.list_id")
    cols = ", ".join(f"c{i}.v AS {f}" for i, f in enumerate(ADDRESS_CONSENSUS_FIELDS))
    return (
        f"WITH {EVENTS_CTE}, " + ",".join(parts)
        + f"\nSELECT l.property_id, l.list_id, {cols}\nFROM (SELECT DISTINCT property_id, list_id FROM ev) l\n"
        + "\n".join(joins)
    )


CONSENSUS_ADDRESS_SQL = _consensus_sql()


def harmonize(rows: DataFrame) -> DataFrame:
    """One set of home attributes per listing: mean coordinates, median rooms and area, latest build year."""
    sqft = F.expr("try_cast(replace(sqft, ',', '') AS INT)")
    year = F.expr("try_cast(year_built AS INT)")
    return (
        rows.withColumn("_lat", F.coalesce("latitude", "fallback_latitude"))
        .withColumn("_lon", F.coalesce("longitude", "fallback_longitude"))
        .withColumn("_sqft", F.when(sqft != 0, sqft))
        .withColumn("_year", F.when(year.between(1800, 2030), year))
        .groupBy(*LISTING)
        .agg(
            F.round(F.avg("_lat"), 6).alias("latitude"),
            F.round(F.avg("_lon"), 6).alias("longitude"),
            lower_median("bedrooms").alias("bedrooms"),
            lower_median("full_baths").alias("full_baths"),
            lower_median("_sqft").alias("sqft"),
            F.max("_year").alias("year_built"),
            F.coalesce(F.max(F.col("unit").isNotNull()), F.lit(False)).alias("multi_unit"),
        )
    )


def harmonize_attributes(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One set of home attributes per feed A listing."""
    return harmonize(_rows(spark, root, as_of))


HARMONIZE_ATTRIBUTES_SQL = f"""
WITH {EVENTS_CTE},
r AS (
  SELECT *, coalesce(latitude, fallback_latitude) AS lat, coalesce(longitude, fallback_longitude) AS lon,
    nullif(TRY_CAST(replace(sqft, ',', '') AS INTEGER), 0) AS sq,
    CASE WHEN TRY_CAST(year_built AS INTEGER) BETWEEN 1800 AND 2030 THEN TRY_CAST(year_built AS INTEGER) END AS yr
  FROM ev
)
SELECT property_id, list_id, round(avg(lat), 6) AS latitude, round(avg(lon), 6) AS longitude,
  CAST(quantile_disc(bedrooms, 0.5) AS INTEGER) AS bedrooms, CAST(quantile_disc(full_baths, 0.5) AS INTEGER) AS full_baths,
  CAST(quantile_disc(sq, 0.5) AS INTEGER) AS sqft, max(yr) AS year_built, bool_or(unit IS NOT NULL) AS multi_unit
FROM r GROUP BY ALL
"""


def cap_active(events: DataFrame, as_of: date = DEFAULT_AS_OF, max_days: int = 365) -> DataFrame:
    """Active intervals; one that began over a year before ``as_of`` and lasts over a year ends a year after it began."""
    days = events.groupBy(*LISTING, "event_date").agg(F.max((F.col("status") == "active").cast("int")).alias("_a"))
    nxt = F.coalesce(F.lead("event_date").over(Window.partitionBy(*LISTING).orderBy("event_date")), F.lit(OPEN_END))
    iv = days.withColumn("next_date", nxt).where(F.col("_a") == 1)
    long_old = (F.datediff(F.lit(as_of), F.col("event_date")) > max_days) & (
        F.datediff("next_date", "event_date") > max_days
    )
    return iv.select(
        *LISTING, F.col("event_date").alias("status_date"),
        F.when(long_old, F.add_months("event_date", 12)).otherwise(F.col("next_date")).alias("interval_end"),
    )


def cap_active_intervals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Active intervals with very long ones ended a year after they began."""
    return cap_active(_keys(spark, root, as_of), as_of)


CAP_ACTIVE_INTERVALS_SQL = f"""
WITH {EVENTS_CTE},
days AS (SELECT DISTINCT property_id, list_id, event_date FROM ek),
iv AS (
  SELECT a.property_id, a.list_id, a.event_date AS d, coalesce(min(x.event_date), DATE '2099-12-31') AS n
  FROM (SELECT DISTINCT property_id, list_id, event_date FROM ek WHERE status = 'active') a
  LEFT JOIN days x ON x.property_id = a.property_id AND x.list_id = a.list_id AND x.event_date > a.event_date
  GROUP BY ALL
)
SELECT property_id, list_id, d AS status_date,
  CASE WHEN DATE '2025-08-20' - d > 365 AND n - d > 365 THEN CAST(d + INTERVAL 12 MONTH AS DATE) ELSE n END AS interval_end
FROM iv
"""


# ------------------------------------------------------------ property ids

def with_split_ids(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``split_by`` and ``new_property_id``, which splits property ids that hide several homes.

    The first rule that holds and whose value is present wins: two or more
    distinct units, else three or more distinct areas, else three or more
    distinct prior (price, time) sales. The new id suffixes the split value.
    """
    prior_sale = F.when(
        F.col("prior_sale_price").isNotNull() & F.col("prior_sale_ts").isNotNull(),
        F.concat_ws("_", F.col("prior_sale_price").cast("string"), F.col("prior_sale_ts").cast("string")),
    )
    keyed = rows.withColumn("_sale", prior_sale)
    counts = keyed.groupBy("property_id").agg(
        F.count_distinct("unit").alias("_units"), F.count_distinct("sqft").alias("_areas"),
        F.count_distinct("_sale").alias("_sales"),
    )
    # Only properties that are split are joined back, and these are few.
    shared = counts.where((F.col("_units") >= 2) | (F.col("_areas") >= 3) | (F.col("_sales") >= 3))
    split_by = (
        F.when((F.col("_units") >= 2) & F.col("unit").isNotNull(), F.lit("unit"))
        .when((F.col("_areas") >= 3) & F.col("sqft").isNotNull(), F.lit("sqft"))
        .when((F.col("_sales") >= 3) & F.col("_sale").isNotNull(), F.lit("prior_sale"))
    )
    new_id = (
        F.when(F.col("split_by") == "unit", F.concat_ws("_unit_", "property_id", "unit"))
        .when(F.col("split_by") == "sqft", F.concat_ws("_sqft_", "property_id", "sqft"))
        .when(F.col("split_by") == "prior_sale", F.concat_ws("_sale_", "property_id", "_sale"))
        .otherwise(F.col("property_id"))
    )
    return (
        keyed.join(shared, "property_id", "left").withColumn("split_by", split_by)
        .withColumn("new_property_id", new_id).select(*rows.columns, "split_by", "new_property_id")
    )


def split_shared_property_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed A property ids that hide several homes, split by unit, area or prior sale."""
    live = read_table(spark, root, "status_events").where(~F.col("deleted"))
    return with_split_ids(live.select("property_id", "unit", "sqft", "prior_sale_price", "prior_sale_ts").distinct())


RELABEL_LISTINGS_SQL = f"""
WITH {EVENTS_CTE}, {SPANS_CTE}, {EPISODES_CTE}
SELECT k.property_id, k.list_id, k.event_date, k.status, e.episode_start,
  CASE WHEN e.episode_start IS NOT NULL THEN 'episode_' || strftime(e.episode_start, '%Y%m%d') END AS episode_id
FROM ek k LEFT JOIN epi e ON e.property_id = k.property_id AND k.event_date BETWEEN e.episode_start AND e.episode_end
"""

SPLIT_SHARED_PROPERTY_IDS_SQL = """
WITH r AS (SELECT DISTINCT property_id, unit, sqft, prior_sale_price, prior_sale_ts FROM status_events WHERE NOT deleted),
p AS (
  SELECT *, CASE WHEN prior_sale_price IS NOT NULL AND prior_sale_ts IS NOT NULL
    THEN CAST(prior_sale_price AS VARCHAR) || '_' || CAST(prior_sale_ts AS VARCHAR) END AS pair FROM r
),
c AS (
  SELECT property_id, count(DISTINCT unit) AS nu, count(DISTINCT sqft) AS ns, count(DISTINCT pair) AS np
  FROM p GROUP BY ALL
),
s AS (
  SELECT p.*, CASE WHEN c.nu >= 2 AND p.unit IS NOT NULL THEN 'unit'
                   WHEN c.ns >= 3 AND p.sqft IS NOT NULL THEN 'sqft'
                   WHEN c.np >= 3 AND p.pair IS NOT NULL THEN 'prior_sale' END AS split_by
  FROM p JOIN c USING (property_id)
)
SELECT property_id, unit, sqft, prior_sale_price, prior_sale_ts, split_by,
  CASE split_by WHEN 'unit' THEN property_id || '_unit_' || unit WHEN 'sqft' THEN property_id || '_sqft_' || sqft
    WHEN 'prior_sale' THEN property_id || '_sale_' || pair ELSE property_id END AS new_property_id
FROM s
"""
