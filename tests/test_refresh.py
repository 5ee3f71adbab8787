"""The refresh job: repair rules on hand-built histories, and invariants of the stored fact."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from casaflow.plans import refresh as r


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "property_id string, list_id string, event_date date, status string, price int"
    )


def test_history_ends_at_first_sale_and_sale_takes_previous_day_price(spark):
    # Made-up history: listed, pending, sold, then a stray delisting after the sale.
    ev = _events(spark, [
        ("p1", "l1", date(2024, 1, 5), "active", 300000),
        ("p1", "l1", date(2024, 2, 1), "pending", 310000),
        ("p1", "l1", date(2024, 3, 1), "sale", 320000),
        ("p1", "l1", date(2024, 4, 1), "delisted", None),
    ])
    repaired, _ = r.repair_history(ev, r.FEED_A, date(2025, 8, 20))
    iv = r.to_intervals(repaired).orderBy("status_date").collect()
    assert [x.status for x in iv] == ["active", "pending", "sale"]
    assert iv[-1].list_price == 310000 and iv[-1].sale_price == 320000
    assert iv[1].dom == (date(2024, 2, 1) - date(2024, 1, 5)).days
    assert iv[0].next_status_date == date(2024, 2, 1) and iv[-1].next_status_date == date(2099, 12, 31)


def test_same_day_sale_beats_delisting_and_pending_is_imputed(spark):
    # Made-up history: a sale and a delisting on one day, with no pending event.
    ev = _events(spark, [
        ("p2", "l2", date(2023, 5, 1), "active", 200000),
        ("p2", "l2", date(2023, 6, 1), "sale", 210000),
        ("p2", "l2", date(2023, 6, 1), "delisted", 205000),
    ])
    repaired, _ = r.repair_history(ev, r.FEED_A, date(2025, 8, 20))
    got = sorted((x.event_date, x.status) for x in repaired.collect())
    assert got == [(date(2023, 5, 1), "active"), (date(2023, 6, 1), "pending"), (date(2023, 6, 1), "sale")]


def test_stale_active_listing_is_expired_once(spark):
    # Made-up history: listed long ago and never closed.
    ev = _events(spark, [
        ("p3", "l3", date(2022, 1, 10), "active", 250000),
        ("p3", "l3", date(2022, 2, 10), "active", 240000),
    ])
    repaired, _ = r.repair_history(ev, r.FEED_A, date(2025, 8, 20))
    delisted = [x.event_date for x in repaired.collect() if x.status == "delisted"]
    assert delisted == [date(2022, 8, 9)]


def test_overlapping_listings_merge_into_one_episode(spark):
    # Made-up history: a relisting that starts while the first listing is still open.
    ev = _events(spark, [
        ("p4", "a", date(2024, 1, 1), "active", 400000),
        ("p4", "b", date(2024, 3, 1), "active", 390000),
        ("p4", "b", date(2024, 4, 1), "sale", 380000),
    ])
    repaired, _ = r.repair_history(ev, r.FEED_A, date(2025, 8, 20))
    ids = {x.list_id for x in repaired.collect()}
    assert len(ids) == 1 and next(iter(ids)).startswith("episode_")


def test_a_task_holds_few_sorts_of_a_bounded_part(spark, monkeypatch, capsys):
    # Made-up histories: each home is listed, delisted twice and sold through a second listing.
    ev = _events(spark, [
        (f"p{i}", name, date(2023, month, 1 + i % 20), status, 200000 + i)
        for i in range(60)
        for name, month, status in (("a", 1, "active"), ("a", 2, "delisted"), ("a", 3, "delisted"),
                                    ("b", 6, "active"), ("b", 8, "sale"))
    ])
    whole = r.to_intervals(r.repair_history(ev, r.FEED_B, date(2025, 8, 20))[0])
    monkeypatch.setattr(r, "PART_ROWS", 5)
    assert r.dealt(ev, "property_id").rdd.getNumPartitions() == 60
    parts = r.to_intervals(r.repair_history(ev, r.FEED_B, date(2025, 8, 20))[0])
    capsys.readouterr()
    parts.explain()
    assert capsys.readouterr().out.count("Sort [") <= 4
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def test_list_price_of_a_sale_is_the_median_of_the_day_before(spark):
    # Made-up history: two statuses with different prices on the day before the sale.
    ev = _events(spark, [
        ("p", "l", date(2024, 1, 1), "active", 100000), ("p", "l", date(2024, 2, 1), "pending", 300000),
        ("p", "l", date(2024, 2, 1), "active", 200000), ("p", "l", date(2024, 3, 1), "sale", 400000),
    ])
    sale = r.to_intervals(ev).where("status = 'sale'").collect()
    assert [(x.list_price, x.sale_price) for x in sale] == [(200000, 400000)]


@pytest.fixture(scope="module")
def fact(spark, odd_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refresh"))
    result = r.refresh(spark, odd_root, out, min_rows=0)
    return result, out, spark.read.parquet(result["path"])


def test_refresh_writes_partitions_by_status_and_logs_the_audit(spark, fact):
    result, out, df = fact
    assert result["passed"] and result["row_count"] == df.count() > 0
    assert {x.status for x in df.select("status").distinct().collect()} <= {"active", "pending", "sale", "delisted"}
    assert r.latest_intervals(spark, out).count() == result["row_count"]


def test_fact_invariants(fact):
    _, _, df = fact
    listing = ["feed", "property_id", "list_id"]
    first_sale = df.where("status = 'sale'").groupBy(*listing).agg(F.min("status_date").alias("fs"))
    after = df.join(first_sale, listing).where(
        (F.col("status_date") > F.col("fs")) | ((F.col("status") == "delisted") & (F.col("status_date") >= F.col("fs")))
    )
    assert after.count() == 0
    assert df.where("list_date IS NULL OR next_status_date <= status_date").count() == 0
    assert df.where("dom IS NOT NULL AND (status <> 'pending' OR dom NOT BETWEEN 0 AND 730)").count() == 0
    never_active = df.groupBy(*listing).agg(F.max((F.col("status") == "active").cast("int")).alias("a"))
    assert never_active.where("a = 0").count() == 0


def test_failed_audit_keeps_stage_tables(spark, odd_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refresh_fail"))
    result = r.refresh(spark, odd_root, out, min_rows=10**12)
    assert not result["passed"]
    stage = spark.read.parquet(f"{out}/stage/run_id={result['run_id']}/feed_a_stage")
    assert stage.count() > 0
    with pytest.raises(ValueError):
        r.latest_intervals(spark, out)


def test_metric_panel_counts_each_level_once(spark):
    from casaflow.plans.market_panel import metric_panel

    # Made-up fact: two sold listings in one ZIP of market 100, one still active.
    rows = [
        ("a", "p1", "l1", "active", date(2025, 1, 3), date(2025, 2, 10), date(2025, 1, 3), True, None, None, None),
        ("a", "p1", "l1", "pending", date(2025, 2, 10), date(2025, 3, 5), date(2025, 1, 3), False, None, None, 38),
        ("a", "p1", "l1", "sale", date(2025, 3, 5), date(2099, 12, 31), date(2025, 1, 3), False, 500000, 480000, None),
        ("a", "p2", "l2", "active", date(2025, 1, 20), date(2099, 12, 31), date(2025, 1, 20), True, None, None, None),
    ]
    fact = spark.createDataFrame(
        rows,
        "feed string, property_id string, list_id string, status string, status_date date, next_status_date date, "
        "list_date date, is_first_listing boolean, sale_price int, list_price int, dom int",
    ).select("*", F.lit(100).alias("cbsa_code"), F.lit("Single Family").alias("property_class"),
             F.lit(3).alias("bedrooms"), F.lit(1000).alias("sqft"), F.lit(6001).alias("county_fips"),
             F.lit("12345").alias("zip"))
    panel = metric_panel(fact, date(2025, 8, 20), floors={"market": 0, "market_segment": 0, "county": 0, "zip": 0})
    got = {(x.region_type, x.region, x.report_date): x for x in panel.collect()}
    jan = got[("market", "all", date(2025, 1, 31))]
    assert (jan.active, jan.new_listings, jan.sales) == (2, 2, 0)
    mar = got[("zip", "12345", date(2025, 3, 31))]
    assert (mar.sales, mar.median_sale_price, mar.median_ppsf, mar.active) == (1, 500000, 500, 1)
    assert abs(mar.mean_sale_to_ask - 500000 / 480000) < 1e-12
    feb = got[("market_segment", "sfr_3_br", date(2025, 2, 28))]
    assert (feb.pendings, feb.median_dom, feb.active) == (1, 38, 1)


def test_panel_does_not_depend_on_partition_count(spark, odd_root):
    from casaflow.operators.panel import market_month_summary

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in market_month_summary(spark, odd_root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in market_month_summary(spark, odd_root).repartition(7).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and len(few) > 0


STAGE = ("property_id string, list_id string, event_date date, apn string, alt_id string, street_number string, "
         "street_name string, unit string, zip string")


def test_only_listings_that_feed_a_holds_are_dropped(spark):
    day = date(2024, 5, 1)
    b = spark.createDataFrame([
        ("p1", "parcel", day, "77", None, "12", "oak", None, "00001"),
        ("p2", "no keys", day, None, None, None, None, None, None),
        ("p3", "two parcels", day, "88", None, "5", None, None, "00001"),
        ("p3", "two parcels", day, None, None, "5", None, None, "00001"),
        ("p4", "other home", day, "99", None, "7", "elm", None, "00001"),
    ], STAGE)
    a = spark.createDataFrame([
        ("q1", "x", day, "77", None, "12", None, None, "00001"), ("q2", "y", day, "88", None, "5", None, None, "00001"),
    ], STAGE)
    kept = r.drop_feed_a_duplicates(b, b, a)
    assert {row.list_id for row in kept.collect()} == {"no keys", "other home"}
    assert r.drop_feed_a_duplicates(b, b, a.limit(0)).count() == b.count()


def test_listings_are_matched_in_bounded_parts(spark, monkeypatch):
    # Made-up listings: every second home of feed B is in feed A too.
    day = date(2024, 5, 1)
    b = spark.createDataFrame([(f"p{i}", "l", day, str(i), None, "1", None, None, "00001") for i in range(40)], STAGE)
    a = b.where("cast(apn AS int) % 2 = 0")
    monkeypatch.setattr(r, "PART_ROWS", 2)
    assert r.part_count(b) == max(spark.sparkContext.defaultParallelism, 20)
    kept = r.drop_feed_a_duplicates(b, b, a)
    assert {int(row.apn) % 2 for row in kept.collect()} == {1} and kept.count() == 20


def test_rows_that_differ_in_where_a_value_stands_are_not_repeats(spark):
    from casaflow.operators.events import distinct_rows

    rows = [("l", 5, None), ("l", None, 5), ("l", 5, None)]
    assert distinct_rows(spark.createDataFrame(rows, "list_id string, price int, prior_sale_price int")).count() == 2
