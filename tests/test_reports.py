"""Report rules on hand-built forecast rows."""

from datetime import date

from pyspark.sql import functions as F


def _series(spark, rows):
    return spark.createDataFrame(
        rows, "cbsa_code int, metric string, report_date date, value double, pred_lo double, pred_hi double, kind string"
    ).select("cbsa_code", F.lit("market").alias("region_type"), F.lit("all").alias("region"), "metric",
             "report_date", "value", "pred_lo", "pred_hi", "kind")


def test_zip_index_uses_the_market_model(spark):
    from casaflow.plans import zip_reports as zr

    # Made-up ZIP factors for one month, a market with its statistics and a pooled and a market model.
    series = spark.createDataFrame(
        [("12345", m, date(2025, 7, 31), v, None, None, "actual")
         for m, v in (("median_days_listed", 20.0), ("months_supply", 2.0), ("sale_to_ask", 1.02), ("price_yoy", 0.05))],
        "zip string, metric string, report_date date, value double, pred_lo double, pred_hi double, kind string",
    )
    zm = spark.createDataFrame([("12345", 100)], "zip5 string, cbsa_code int")
    stat_row = (30.0, 10.0, 4.0, 2.0, 1.0, 0.02, 0.0, 0.1)
    stats = spark.createDataFrame(
        [(0, 50, *stat_row), (100, 50, *stat_row)],
        "cbsa_code int, n long, dom_mean double, dom_std double, supply_mean double, supply_std double, "
        "ratio_mean double, ratio_std double, yoy_mean double, yoy_std double",
    )
    models = spark.createDataFrame(
        [(0, 50, 0.0, 1.0, 1.0, 1.0, 1.0), (100, 50, 0.5, 1.0, 0.0, 0.0, 0.0)],
        "cbsa_code int, n long, intercept double, w_dom double, w_supply double, w_ratio double, w_yoy double",
    )
    got = zr.zip_index(series, zm, stats, models).collect()
    # z: dom +1, supply +1, ratio +1, yoy +0.5 (signed so high favours sellers).
    pooled, regional = 3.5, 1.5
    assert len(got) == 1 and got[0].value == round((pooled + regional) / 2)
