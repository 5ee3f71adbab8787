"""What became of listings and homes: sales by listing month, and time for sale across relistings.

Events are first reduced to one row per key and day, so a listing or home has at most one row
for each day of the look-back window, however often its events repeat.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.aggregates import lower_median
from casaflow.functions.dates import month_end_of_index, month_index, month_index_of, panel_months
from casaflow.functions.status import map_status_a
from casaflow.operators import panel as pn
from casaflow.operators.events import EVENTS_CTE, LISTING, cbsa_as_int, feed_a_events
from casaflow.sources.tables import read_table, scan_feed

MARKET_MONTH = ["cbsa_code", "report_date"]


def event_days(raw: DataFrame, keys: list[str], as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per key and event day: which statuses it holds, and its largest market code.

    Repeated rows change none of these, so they need no shuffle of their own to be removed."""
    live = scan_feed(raw, "event_ts", as_of).where(~F.col("deleted")).withColumn("_status", map_status_a(F.col("status")))
    return live.groupBy(*keys, F.to_date("event_ts").alias("day")).agg(
        *(F.bool_or(F.coalesce(F.col("_status") == s, F.lit(False))).alias(s) for s in ("active", "pending", "sale", "delisted")),
        F.max(cbsa_as_int()).alias("cbsa_code"),
    )


def cohort_outcomes(days: DataFrame, as_of: date = DEFAULT_AS_OF, within: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Per market and month of first listing: how many listings sold, and how soon, were delisted or stay open.

    ``days`` has one row per listing and day. A count of quick sales is NULL where the month's last
    listings have not been followed for that long yet."""
    start, end = panel_months(as_of)
    listed = days.withColumn("start", F.min(F.when(F.col("active"), F.col("day"))).over(Window.partitionBy(*LISTING)))
    listings = listed.groupBy(*LISTING).agg(
        F.max("cbsa_code").alias("cbsa_code"), F.first("start").alias("start"),
        F.min(F.when(F.col("sale") & (F.col("day") >= F.col("start")), F.col("day"))).alias("sold_on"),
        F.max_by("delisted", "day").alias("delisted"),
    ).where(F.col("cbsa_code").isNotNull() & pn.in_panel("start", start, end))
    sold = F.col("sold_on").isNotNull()
    wait = F.datediff("sold_on", "start")
    counts = listings.withColumn("wait", wait).groupBy("cbsa_code", F.last_day("start").alias("report_date")).agg(
        F.count("*").alias("listings"), *(F.count_if(wait <= n).alias(f"sold_{n}") for n in within),
        F.count_if(sold).alias("sold"), F.count_if(~sold & F.col("delisted")).alias("delisted"),
        F.count_if(~sold & ~F.col("delisted")).alias("still_open"), lower_median("wait").alias("median_days_to_sale"),
    )
    return counts.withColumns({
        f"sold_{n}": F.when(F.date_add("report_date", n) <= F.lit(as_of), F.col(f"sold_{n}")) for n in within
    })


def listing_cohort_outcomes(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Follow each market's new listings by listing month: sold within 30, 90 and 180 days, delisted or still open."""
    return cohort_outcomes(event_days(read_table(spark, root, "status_events"), LISTING, as_of), as_of)


LISTING_COHORT_OUTCOMES_SQL = f"""
WITH {EVENTS_CTE},
begun AS (SELECT property_id, list_id, min(event_date) AS d FROM ek WHERE status = 'active' GROUP BY ALL),
closed AS (SELECT property_id, list_id, min(event_date) AS sale_day FROM ek JOIN begun USING (property_id, list_id)
  WHERE status = 'sale' AND event_date >= d GROUP BY ALL),
final AS (SELECT property_id, list_id, max(event_date) AS event_date FROM ek GROUP BY ALL),
gone AS (SELECT DISTINCT property_id, list_id FROM ek JOIN final USING (property_id, list_id, event_date) WHERE status = 'delisted'),
l AS (
  SELECT cbsa_code, last_day(d) AS report_date, sale_day - d AS wait, gone.list_id IS NOT NULL AS off
  FROM begun JOIN mkt USING (property_id, list_id) LEFT JOIN closed USING (property_id, list_id)
  LEFT JOIN gone ON gone.property_id = begun.property_id AND gone.list_id = begun.list_id
  WHERE d <= DATE '2025-07-31'
)
SELECT cbsa_code, report_date, count(*) AS listings,
  CASE WHEN report_date <= DATE '2025-08-20' - 30 THEN count(*) FILTER (wait <= 30) END AS sold_30,
  CASE WHEN report_date <= DATE '2025-08-20' - 90 THEN count(*) FILTER (wait <= 90) END AS sold_90,
  CASE WHEN report_date <= DATE '2025-08-20' - 180 THEN count(*) FILTER (wait <= 180) END AS sold_180,
  count(wait) AS sold, count(*) FILTER (wait IS NULL AND off) AS delisted,
  count(*) FILTER (wait IS NULL AND NOT off) AS still_open, CAST(quantile_disc(wait, 0.5) AS INTEGER) AS median_days_to_sale
FROM l GROUP BY cbsa_code, report_date
"""


def campaigns(days: DataFrame, off_gap: int = 90, quiet_gap: int = 365) -> DataFrame:
    """One row per start of each home's sale campaigns, with ``first_start``, ``last_start`` and ``sold_on``.

    ``days`` has one row per home and day. A campaign ends with a sale, or with a pause: over ``off_gap`` days
    after a day with delistings only, over ``quiet_gap`` days after any other. It starts at its first active
    day and again at the first active day after each withdrawal, under whatever listing id."""
    home = Window.partitionBy("property_id")
    by_day = home.orderBy("day")
    off = F.col("delisted") & ~(F.col("active") | F.col("pending") | F.col("sale"))
    pause = F.datediff("day", F.lag("day").over(by_day))
    longest = F.when(F.lag("off").over(by_day), off_gap).otherwise(quiet_gap)
    begins = F.coalesce(F.lag("sale").over(by_day) | (pause > longest), F.lit(True))
    numbered = (
        days.withColumn("off", off).withColumn("cbsa_code", F.max("cbsa_code").over(home))
        .withColumn("begins", begins.cast("int")).withColumn("campaign", F.sum("begins").over(by_day))
    )
    campaign = Window.partitionBy("property_id", "campaign")
    earlier = campaign.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_active = F.max(F.when(F.col("active"), F.col("day"))).over(earlier)
    last_off = F.max(F.when(F.col("off"), F.col("day"))).over(earlier)
    start = F.when(F.col("active") & (last_active.isNull() | (last_off > last_active)), F.col("day"))
    return (
        numbered.withColumn("start", start)
        .withColumn("sold_on", F.max(F.when(F.col("sale"), F.col("day"))).over(campaign))
        .withColumn("first_start", F.min("start").over(campaign)).withColumn("last_start", F.max("start").over(campaign))
        .where("start IS NOT NULL AND cbsa_code IS NOT NULL")
        .select("property_id", "cbsa_code", "campaign", "start", "first_start", "last_start", "sold_on")
    )


def true_time_on_market(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: new listings that are relistings, and sold homes' days for sale counted through withdrawals."""
    begin, end = panel_months(as_of)
    starts = campaigns(event_days(read_table(spark, root, "status_events"), ["property_id"], as_of))
    again = F.col("start") > F.col("first_start")
    # One event for each start, and one for the sale beside the campaign's first start.
    listed = F.struct(F.col("start").alias("day"), F.lit(1).alias("starts"), again.cast("int").alias("relistings"), F.lit(0).alias("sales"),
                      F.lit(None).cast("int").alias("full"), F.lit(None).cast("int").alias("shown"))
    sold = F.struct(F.col("sold_on").alias("day"), F.lit(0).alias("starts"), F.lit(0).alias("relistings"), F.lit(1).alias("sales"),
                    F.datediff("sold_on", "first_start").alias("full"), F.datediff("sold_on", "last_start").alias("shown"))
    both = F.when(again | F.col("sold_on").isNull(), F.array(listed)).otherwise(F.array(listed, sold))
    return (
        starts.select("cbsa_code", F.inline(both)).where(pn.in_panel("day", begin, end))
        .groupBy("cbsa_code", F.last_day("day").alias("report_date"))
        .agg(*(F.sum(c).alias(c) for c in ("starts", "relistings", "sales")),
             lower_median("full").alias("full_days"), lower_median("shown").alias("shown_days"))
    )


TRUE_TIME_ON_MARKET_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT property_id, event_date AS day, bool_or(status = 'active') AS active, bool_or(status = 'sale') AS sale,
  bool_and(status = 'delisted') AS off FROM ek GROUP BY ALL),
p AS (SELECT a.*, (SELECT max(b.day) FROM d b WHERE b.property_id = a.property_id AND b.day < a.day) AS before FROM d a),
opening AS (SELECT p.property_id, p.day FROM p LEFT JOIN d b ON b.property_id = p.property_id AND b.day = p.before
  WHERE p.before IS NULL OR b.sale OR p.day - p.before > CASE WHEN b.off THEN 90 ELSE 365 END),
c AS (SELECT d.*, (SELECT max(o.day) FROM opening o WHERE o.property_id = d.property_id AND o.day <= d.day) AS campaign FROM d),
s AS (
  SELECT property_id, campaign, min(day) AS start FROM c WHERE active GROUP BY ALL
  UNION SELECT o.property_id, o.campaign, min(a.day) FROM c o JOIN c a ON a.property_id = o.property_id
    AND a.campaign = o.campaign AND a.day > o.day WHERE o.off AND a.active GROUP BY o.property_id, o.campaign, o.day
),
home AS (SELECT property_id, max(cbsa_code) AS cbsa_code FROM mkt GROUP BY ALL),
runs AS (SELECT property_id, campaign, min(start) AS first_start, max(start) AS last_start FROM s GROUP BY ALL),
sold AS (SELECT cbsa_code, last_day(day) AS report_date, day - first_start AS full_run, day - last_start AS shown
  FROM runs JOIN c USING (property_id, campaign) JOIN home USING (property_id) WHERE sale),
every AS (
  SELECT cbsa_code, last_day(start) AS report_date, 1 AS starts, CAST(start > first_start AS INTEGER) AS relistings,
    0 AS sales, NULL AS full_run, NULL AS shown
  FROM s JOIN runs USING (property_id, campaign) JOIN home USING (property_id)
  UNION ALL SELECT cbsa_code, report_date, 0, 0, 1, full_run, shown FROM sold
)
SELECT cbsa_code, report_date, CAST(sum(starts) AS BIGINT) AS starts, CAST(sum(relistings) AS BIGINT) AS relistings,
  CAST(sum(sales) AS BIGINT) AS sales, CAST(quantile_disc(full_run, 0.5) AS INTEGER) AS full_days,
  CAST(quantile_disc(shown, 0.5) AS INTEGER) AS shown_days
FROM every WHERE report_date <= DATE '2025-07-31' GROUP BY ALL
"""


def national_shares(inventory: DataFrame) -> DataFrame:
    """The nation's new, pending and price-reduced listings in percent of its active ones, per month."""
    def share(name: str) -> Column:
        part, whole = (F.expr(f"try_cast({c} AS DOUBLE)") for c in (name, "active_listing_count"))
        return F.when((part > 0) & (whole > 0), 100 * part / whole)

    first = F.to_date(F.concat("month_code", F.lit("01")), "yyyyMMdd")
    return inventory.select(
        F.last_day(first).alias("report_date"), share("new_listing_count").alias("_new"),
        share("pending_listing_count").alias("_pending"), share("price_reduced_count").alias("_reduced"),
    )


def market_vs_nation(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month: new, pending and price-reduced listings in percent of active ones, and the gaps to the nation."""
    start, end = panel_months(as_of)
    events = feed_a_events(read_table(spark, root, "status_events"), as_of)
    by_day = Window.partitionBy(*LISTING).orderBy("day")
    listing = Window.partitionBy(*LISTING)
    days = events.groupBy(*LISTING, F.col("event_date").alias("day")).agg(
        F.bool_or(F.col("status") == "active").alias("active"), F.bool_or(F.col("status") == "pending").alias("pending"),
        lower_median(pn.VALID_PRICE).alias("price"), F.max(cbsa_as_int()).alias("cbsa_code"),
    )
    cut = F.coalesce(F.col("active") & (F.col("price") < F.lag("price").over(by_day)), F.lit(False))
    i = month_index(F.col("day"))
    last = F.coalesce(month_index(F.lead("day").over(by_day)) - 1, F.lit(month_index_of(end)))
    states = (
        days.withColumn("cbsa_code", F.max("cbsa_code").over(listing)).where("cbsa_code IS NOT NULL")
        .withColumn("i", i).withColumn("last", F.least(last, F.lit(month_index_of(end)))).withColumn("cut", cut)
        .withColumn("fresh", F.col("active") & (F.col("day") == F.min(F.when(F.col("active"), F.col("day"))).over(listing)))
        # A price cut counts if the listing is still active at the month's end, that is on the month's last event day.
        .withColumn("cut", F.max("cut").over(Window.partitionBy(*LISTING, "i")))
    )

    def change(at: Column, **counts: Column) -> Column:
        names = ("active", "pending", "new", "reduced")
        return F.struct(at.alias("i"), *(counts.get(n, F.lit(0)).cast("long").alias(n) for n in names))

    lasting = F.col("last") >= F.col("i")
    active, pending = ((F.col(c) & lasting).cast("int") for c in ("active", "pending"))
    changes = F.array(
        change(F.col("i"), active=active, pending=pending, new=F.col("fresh").cast("int"), reduced=active * F.col("cut").cast("int")),
        change(F.col("last") + 1, active=-active, pending=-pending),
    )
    sums = states.select("cbsa_code", F.inline(changes)).groupBy("cbsa_code", "i").agg(
        *(F.sum(c).alias(c) for c in ("active", "pending", "new", "reduced"))
    )
    months = F.sequence(F.lit(month_index_of(start)), F.lit(month_index_of(end)))
    grid = sums.select("cbsa_code").distinct().select("cbsa_code", F.explode(months).alias("i"))
    so_far = Window.partitionBy("cbsa_code").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(sums, ["cbsa_code", "i"], "left").fillna(0).withColumns(
        {c: F.sum(c).over(so_far) for c in ("active", "pending")}
    ).where("active > 0").withColumn("report_date", month_end_of_index(F.col("i")))
    shares = {f"{c}_pct": 100 * F.col(c) / F.col("active") for c in ("new", "pending", "reduced")}
    # The national table has one row for each month.
    nation = F.broadcast(national_shares(read_table(spark, root, "national_inventory")))
    return counts.withColumns(shares).join(nation, "report_date").select(
        *MARKET_MONTH, *shares, *((F.col(f"{c}_pct") - F.col(f"_{c}")).alias(f"{c}_gap") for c in ("new", "pending", "reduced"))
    )


MARKET_VS_NATION_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT property_id, list_id, event_date AS day, bool_or(status = 'active') AS active, bool_or(status = 'pending') AS pending,
  quantile_disc(CASE WHEN price BETWEEN 50000 AND 99999999 THEN price END, 0.5) AS price FROM ev GROUP BY ALL),
n AS (SELECT last_day(strptime(month_code || '01', '%Y%m%d')::DATE) AS report_date, TRY_CAST(active_listing_count AS DOUBLE) AS a,
  TRY_CAST(new_listing_count AS DOUBLE) AS n, TRY_CAST(pending_listing_count AS DOUBLE) AS p,
  TRY_CAST(price_reduced_count AS DOUBLE) AS r FROM national_inventory),
state AS (
  SELECT report_date, property_id, list_id, max(day) AS day FROM d JOIN n ON day <= report_date GROUP BY ALL
),
cuts AS (SELECT DISTINCT x.property_id, x.list_id, last_day(x.day) AS report_date
  FROM d x ASOF JOIN d y ON x.property_id = y.property_id AND x.list_id = y.list_id AND x.day > y.day
  WHERE x.active AND x.price < y.price),
counted AS (
  SELECT cbsa_code, s.report_date, count(*) FILTER (active) AS active, count(*) FILTER (pending) AS pending,
    count(*) FILTER (active AND c.list_id IS NOT NULL) AS reduced
  FROM state s JOIN d USING (property_id, list_id, day) JOIN mkt USING (property_id, list_id)
  LEFT JOIN cuts c ON c.property_id = s.property_id AND c.list_id = s.list_id AND c.report_date = s.report_date GROUP BY ALL
),
fresh AS (SELECT cbsa_code, last_day(day) AS report_date, count(*) AS new FROM (
    SELECT property_id, list_id, min(day) AS day FROM d WHERE active GROUP BY ALL) JOIN mkt USING (property_id, list_id) GROUP BY ALL),
pct AS (SELECT cbsa_code, report_date, 100 * coalesce(new, 0) / active AS new_pct, 100 * pending / active AS pending_pct,
  100 * reduced / active AS reduced_pct FROM counted LEFT JOIN fresh USING (cbsa_code, report_date) WHERE active > 0)
SELECT cbsa_code, report_date, new_pct, pending_pct, reduced_pct,
  new_pct - CASE WHEN n > 0 AND a > 0 THEN 100 * n / a END AS new_gap,
  pending_pct - CASE WHEN p > 0 AND a > 0 THEN 100 * p / a END AS pending_gap,
  reduced_pct - CASE WHEN r > 0 AND a > 0 THEN 100 * r / a END AS reduced_gap
FROM pct JOIN n USING (report_date)
"""
