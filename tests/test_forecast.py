"""Forecast models recover planted trends and seasons; bands hold the forecast."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from casaflow.operators import forecast as fc


def _planted(n=48, h=12, growth=0.01, amp=0.1, noise=0.0, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n + h)
    logy = np.log(1000) + growth * t + amp * np.sin(2 * np.pi * t / 12) + noise * rng.standard_normal(n + h)
    return np.exp(logy[:n]), np.exp(logy[n:])


@pytest.mark.parametrize("model", ["holt_winters", "ets", "stl", "theta", "arima", "harmonic", "trend_season",
                                   "multiscale", "random_features", "arima_regression"])
def test_models_follow_trend_and_season(model):
    y, future = _planted()
    point, se = fc.MODELS[model](np.log(y), 12)
    err = np.abs(np.exp(point) / future - 1)
    assert err.max() < 0.08, (model, err)
    assert np.all(se > 0)


def test_smoothing_of_a_constant_series_is_flat():
    point, _ = fc.MODELS["ses"](np.full(48, 5.0), 6)
    assert np.allclose(point, 5.0)


def test_seasonal_indexes_sum_to_zero_and_find_the_peak():
    t = np.arange(60)
    s = fc.seasonal_indexes(np.sin(2 * np.pi * t / 12))
    assert abs(s.sum()) < 1e-9 and int(np.argmax(s)) == 3


def test_panel_forecast_per_series_with_hybrid_band(spark):
    # Made-up panel: two series with planted growth, one too short and one with a zero.
    rows = []
    dates = pd.date_range("2021-08-31", periods=48, freq="ME").date
    for key, growth in (("a", 0.01), ("b", -0.005)):
        y, _ = _planted(growth=growth, noise=0.01, seed=1)
        rows += [(key, d, float(v)) for d, v in zip(dates, y)]
    rows += [("short", date(2025, 7, 31), 5.0)]
    rows += [("zero", d, 0.0 if i == 3 else 10.0) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "series string, report_date date, value double")
    out = fc.forecast_hybrid_panel(df, ["series"]).toPandas()
    assert set(out["series"]) == {"a", "b"}
    hy = out[out["model"] == "hybrid"]
    assert len(hy) == 24 and hy["report_date"].min() == date(2025, 8, 31)
    assert (hy["pred_lo"] <= hy["value"]).all() and (hy["value"] <= hy["pred_hi"]).all()
    members = out[out["model"] != "hybrid"].groupby(["series", "report_date"])
    assert np.allclose(members["pred_lo"].min().values, hy.sort_values(["series", "report_date"])["pred_lo"].values)
