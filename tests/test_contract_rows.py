"""Hand-built rows at the edges of queries: quiet markets, split ids, audits, volume floors, training windows."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from casaflow.operators import history, index, indicators, panel, series
from casaflow.plans import market_panel, refresh, zip_reports

AS_OF = date(2025, 8, 20)


@pytest.fixture
def listings(spark):
    # Made-up listings: market 1 sold recently, market 2 only had a listing in 2018.
    return spark.createDataFrame(
        [("p1", "l1", date(2025, 5, 2), "active", 300_000, "1"), ("p1", "l1", date(2025, 6, 3), "sale", 310_000, "1"),
         ("p2", "l2", date(2018, 3, 4), "active", 200_000, "2")],
        "property_id string, list_id string, event_date date, status string, price int, cbsa_id string",
    )


def test_price_change_has_every_month_of_a_market_without_sales(listings):
    got = panel.price_yoy(listings, AS_OF).collect()
    assert {m: sum(r.cbsa_code == m for r in got) for m in (1, 2)} == {1: 96, 2: 96}
    assert [(r.cbsa_code, r.report_date) for r in got if r.median_price] == [(1, date(2025, 6, 30))]


def test_market_without_recent_events_still_gets_future_months(listings):
    got = sorted((r.cbsa_code, r.kind, r.report_date) for r in series.extend_horizon(listings, AS_OF).collect())
    assert [d for m, k, d in got if (m, k) == (1, "actual")] == [date(2025, 5, 31), date(2025, 6, 30)]
    assert [k for m, k, _ in got if m == 2] == ["forecast"] * 12
    assert got[-1] == (2, "forecast", date(2026, 7, 31)) and (2, "forecast", date(2026, 2, 28)) in got


def test_prior_sales_at_different_times_of_one_day_are_different_sales(spark):
    # Made-up property with three prior sales on one day, and one with a single prior sale.
    rows = [("shared", None, None, 100, datetime(2010, 1, 1, hour)) for hour in (1, 2, 3)]
    rows += [("single", None, None, 100, datetime(2010, 1, 1, 1)), ("shared", None, None, None, None)]
    df = spark.createDataFrame(
        rows, "property_id string, unit string, sqft string, prior_sale_price int, prior_sale_ts timestamp")
    got = history.with_split_ids(df).collect()
    assert len(got) == 5 and len({r.new_property_id for r in got if r.split_by == "prior_sale"}) == 3
    assert {r.new_property_id for r in got if r.split_by is None} == {"single", "shared"}


def test_stage_is_dropped_only_when_the_audit_passes(spark, tmp_path):
    for name, min_rows, passed in (("pass", 2, True), ("fail", 3, False)):
        stage = tmp_path / name
        got = refresh.audit_stage(spark, spark.range(3), str(stage), min_rows).collect()
        assert [tuple(r) for r in got] == [(3, passed)] and stage.exists() != passed


def test_months_below_the_floor_are_hidden_but_still_count_for_supply(spark):
    # Made-up ZIP: six sales a month from January, but four in May; ten listings stay active throughout.
    rows = [(f"s{m}-{i}", "sale", date(2025, m, 5), date(2099, 12, 31), 500_000)
            for m in range(1, 8) for i in range(4 if m == 5 else 6)]
    rows += [(f"a{i}", "active", date(2025, 1, 2), date(2099, 12, 31), 400_000 + i) for i in range(10)]
    fact = spark.createDataFrame(
        rows, "list_id string, status string, status_date date, next_status_date date, list_price int"
    ).select(
        "*", F.lit("a").alias("feed"), F.col("list_id").alias("property_id"), F.col("status_date").alias("list_date"),
        F.lit(False).alias("is_first_listing"), F.lit(500_000).alias("sale_price"), F.lit(None).cast("int").alias("dom"),
        F.lit(1).alias("cbsa_code"), F.lit("Single Family").alias("property_class"), F.lit(3).alias("bedrooms"),
        F.lit(1000).alias("sqft"), F.lit(6001).alias("county_fips"), F.lit("12345").alias("zip"),
    )
    got = {r.report_date: r for r in market_panel.metric_panel(fact, AS_OF).where("region_type = 'zip'").collect()}
    assert date(2025, 5, 31) not in got and len(got) == 6
    july = got[date(2025, 7, 31)]
    assert july.months_supply == pytest.approx(10 / (34 / 6))
    assert (july.median_list_price, july.median_list_ppsf, july.median_days_listed) == (400_004, 400, 210)
    assert not july.complete


def _factors(spark, markets=120):
    # Made-up factors: market m sells m + 3 homes in July 2025; market 1 also has a month from 2017.
    rows = [(m, date(2025, 7, 31), m + 3, 5, 30.0 + m % 7, 3.0 + m % 5, 1.0, 0.01 * (m % 3)) for m in range(1, markets + 1)]
    rows.append((1, date(2017, 9, 30), 50, 5, 30.0, 3.0, 1.0, 0.0))
    return spark.createDataFrame(
        rows, "cbsa_code int, report_date date, sales long, pendings long, dom double, supply double, ratio double, yoy double")


def test_index_learns_from_the_last_84_months_and_pools_the_100_largest_markets(spark):
    rows = index.training_rows(_factors(spark), AS_OF)
    assert rows.count() == 120
    stats = {r.cbsa_code: r for r in index.factor_stats(rows).where("cbsa_code IN (0, 1)").collect()}
    assert stats[0].n == 100 and stats[1].n == 1
    assert stats[0].dom_mean == pytest.approx(np.mean([30.0 + m % 7 for m in range(21, 121)]))


def test_centroids_return_to_the_units_of_their_own_market(spark):
    stats = spark.createDataFrame(
        [(code, 9, *(v for _ in range(4) for v in (10.0 * code, 2.0))) for code in (0, 5)],
        "cbsa_code int, n long, " + ", ".join(f"{f}_mean double, {f}_std double" for f in index.FACTORS))
    clusters = spark.createDataFrame([(5, "dom", 1, 5.5, 1.5, None, None, None)],
                                     "cbsa_code int, fit string, cluster int, cluster_score double, "
                                     "c_dom double, c_supply double, c_ratio double, c_yoy double")
    models = spark.createDataFrame([(5, 1.0, 3.0, 0.0, 0.0)],
                                   "cbsa_code int, w_dom double, w_supply double, w_ratio double, w_yoy double")
    shares, centroids = index.explain(models, clusters, stats)
    assert [(r.dom, r.supply) for r in centroids.collect()] == [(50.0 - 1.5 * 2.0, None)]
    assert shares.collect()[0].share_supply == 0.75


def test_raw_values_replace_smoothed_ones_on_actual_months_only(spark):
    month, ahead = date(2025, 7, 31), date(2025, 8, 31)
    smoothed = spark.createDataFrame(
        [("12345", "median_price", month, 95.0, "actual"), ("12345", "median_price", ahead, 97.0, "forecast"),
         ("12345", "price_yoy", month, 0.1, "actual")],
        "zip string, metric string, report_date date, value double, kind string")
    raw = spark.createDataFrame([("12345", month, 100, 20, 1.0)],
                                "zip string, report_date date, median_price int, median_days_listed int, sale_to_ask double")
    got = {(r.metric, r.kind): r.value for r in zip_reports.restore_raw(smoothed, raw).collect()}
    assert got == {("median_price", "actual"): 100.0, ("median_price", "forecast"): 97.0, ("price_yoy", "actual"): 0.1}


def test_national_tables_keep_all_answers_and_tell_forecasts(spark, data_root):
    got = indicators.national_indicator_tables(spark, data_root)
    shares = got.where("source = 'survey_shares'")
    assert shares.count() == 3 * indicators.survey_answer_shares(spark, data_root).count()
    assert {r.kind for r in got.where("source = 'quarterly_indicators'").select("kind").distinct().collect()} == {
        "actual", "forecast"}
