"""Market acceptance, index labels and scores, backtests, corrections and snapshots on small made-up tables."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from casaflow.functions.dates import last_day_of, month_index_of
from casaflow.operators import index
from casaflow.plans import zip_reports

AS_OF = date(2025, 8, 20)
LAST = month_index_of(date(2025, 7, 1))


def month(i: int) -> date:
    return last_day_of(date(i // 12, i % 12 + 1, 1))


def test_markets_are_accepted_from_their_verdict_on(spark):
    """51 months count the first and the last; a verdict one month later is too late, and so is an unacceptable market."""
    verdicts = spark.createDataFrame(
        [(1, True, month(LAST - 50)), (2, True, month(LAST - 49)), (3, False, month(LAST - 90))],
        "cbsa_code int, acceptable boolean, effective_date date",
    )
    rows = spark.createDataFrame([(m, month(LAST - k)) for m in (1, 2, 3) for k in range(60)], "cbsa_code int, report_date date")
    got = index.accepted_rows(rows, verdicts, AS_OF).collect()
    assert {r.cbsa_code for r in got} == {1} and min(r.report_date for r in got) == month(LAST - 50) and len(got) == 51


def test_labels_weigh_only_the_fits_that_a_month_has(spark):
    clusters = spark.createDataFrame(
        [(1, month(LAST), "all", 4.0), (1, month(LAST), "dom", 1.0), (2, month(LAST), "dom", -2.0)],
        "cbsa_code int, report_date date, fit string, cluster_score double",
    )
    got = {r.cbsa_code: r.target for r in index.blend_labels(clusters, {"all": 3, "dom": 1}).collect()}
    assert got == {1: pytest.approx(3.25), 2: -2.0}


def growing(spark, months: int):
    """Two series that grow by 1 % a month; the second is shorter."""
    rows = [("p", key, "sales", month(LAST - k), 100 * math.exp(-0.01 * k)) for key, n in (("long", months), ("short", 40)) for k in range(n)]
    return spark.createDataFrame(rows, "panel string, series_key string, metric string, report_date date, value double")


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_small_areas_fit_their_models_once(spark):
    """Derived supply and price change read the stored forecasts."""
    rows = [("01234", month(LAST - k), 300_000.0 - 500 * k, 20.0, 1.0, 30, 60) for k in range(60)]
    panel = spark.createDataFrame(rows, "zip string, report_date date, median_price double, median_days_listed double, "
                                        "sale_to_ask double, sales long, active long")
    series = zip_reports.with_derived(zip_reports.small_area_forecasts(panel, AS_OF))
    assert "FlatMapGroupsInPandas" not in plan(series)
    months = {r.metric: r.n for r in series.where("kind = 'forecast'").groupBy("metric").agg(F.count("*").alias("n")).collect()}
    assert months["median_price"] == months["sales"] == months["months_supply"] == months["price_yoy"] == 12


def test_markets_of_zip_reports_are_ranked_once(spark, data_root, monkeypatch):
    """The ZIP tables get stored markets, not a plan that reads the feed again."""
    class Given(Exception):
        pass

    def tables(spark, root, as_of, markets):
        raise Given(markets)

    monkeypatch.setattr(zip_reports, "_tables", tables)
    with pytest.raises(Given) as given:
        zip_reports.forecast_zip_series(spark, data_root, AS_OF)
    assert "status_events" not in plan(given.value.args[0]) and "parquet" not in plan(given.value.args[0]).lower()


def test_snapshots_compare_each_time_with_the_year_before(spark):
    rows = [("01234", "median_price", month(LAST + k), 1000.0 + k * k) for k in range(-24, 13)]
    series = spark.createDataFrame(rows + [("01234", "sales", month(LAST), 5.0)], "zip string, metric string, report_date date, value double")
    (got,) = zip_reports.snapshots(series, month(LAST)).collect()
    assert (got.year_ago_value, got.current_value, got.forecast_value) == (1144.0, 1000.0, 1144.0)
    assert (got.year_ago_change, got.current_change, got.forecast_change) == (-432.0, -144.0, 144.0)


def test_history_averages_both_models_and_needs_only_the_pooled_one(spark):
    """Statistics of mean 0 and deviation 1, doubled for the first market; both models weigh the sale-to-ask ratio alone.
    The index is the mean of the scores as a whole number."""
    names = [f"{f}_{m} double" for f in index.FACTORS for m in ("mean", "std")]
    stats = spark.createDataFrame([(m, 90, *[0.0, deviation] * 4) for m, deviation in ((0, 1.0), (1, 2.0), (2, 1.0))],
                                  "cbsa_code int, n long, " + ", ".join(names))
    models = spark.createDataFrame([(0, 90, 0.5, 0.0, 0.0, 1.0, 0.0), (1, 90, 1.0, 0.0, 0.0, 3.0, 0.0)], index.MODEL_SCHEMA)
    rows = spark.createDataFrame([(m, month(LAST - k), 0.0, 0.0, ratio, 0.0) for m in (1, 2) for k, ratio in enumerate((1.0, 9.0))],
                                 "cbsa_code int, report_date date, dom double, supply double, ratio double, yoy double")
    got = {(r.cbsa_code, r.report_date): (r.pooled_score, r.regional_score, r["index"]) for r in index.score_history(rows, stats, models).collect()}
    assert got == {(1, month(LAST)): (1.5, 2.5, 2.0), (1, month(LAST - 1)): (9.5, 14.5, 5.0),
                   (2, month(LAST)): (1.5, None, 2.0), (2, month(LAST - 1)): (9.5, None, 5.0)}
