"""Forecasting a panel of monthly series, one model fit per series.

Series arrive as long rows ``(keys..., report_date, value)``. Each model runs
through ``groupBy(keys).applyInPandas``: Spark shuffles the panel by series
key, and every Python task fits the series of its partition with NumPy on an
Arrow batch. A group is one series (at most a few hundred months), so the
work grows with the number of series and never gathers a panel in one task.

Forecasts are returned as ``(keys..., model, report_date, value, pred_lo,
pred_hi)`` for ``h`` month ends after the last actual month, with a 95% band.
Models:

* exponential smoothing (simple, Holt, damped Holt, additive Holt-Winters),
  parameters by grid search on the one-step squared error, automatic choice
  by AIC;
* Theta: simple smoothing plus half the linear trend, on seasonally
  adjusted data;
* seasonal decomposition: classical additive seasonal indexes removed, the
  adjusted series forecast by automatic non-seasonal smoothing, seasonality
  added back;
* ARIMA with automatic order among ARIMA(p, d, 0) with an optional seasonal
  AR term at lag 12, fitted by least squares, chosen by AICc;
* harmonic regression (Fourier terms, order by AICc) with AR(1) errors;
* a piecewise-linear trend with month effects;
* temporal aggregation: smoothing at 1 to 12-month levels, averaged;
* ridge regression on fixed random features of the lags;
* the hybrid: the equal-weight mean of ARIMA, ETS, decomposition and Theta,
  with the widest member band.

Series are forecast on the log scale when ``log=True`` (values must then be
positive) and transformed back with ``exp``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z95 = 1.959963984540054
SEASON = 12

# --------------------------------------------------------------- smoothing


def _grid(*axes: np.ndarray) -> np.ndarray:
    return np.array(list(itertools.product(*axes)), dtype=float).reshape(-1, len(axes))


def _ets_fit(y: np.ndarray, trend: bool, damped: bool, seasonal: bool, m: int = SEASON) -> dict:
    """Additive ETS by grid search; all parameter combinations run as one vectorised recursion."""
    n = len(y)
    alphas = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99])
    betas = np.array([0.01, 0.05, 0.1, 0.2, 0.3]) if trend else np.array([0.0])
    gammas = np.array([0.01, 0.05, 0.1, 0.2, 0.3]) if seasonal else np.array([0.0])
    phis = np.array([0.8, 0.9, 0.98]) if damped else np.array([1.0])
    params = _grid(alphas, betas, gammas, phis)
    a, b, g, phi = (params[:, i] for i in range(4))
    k = len(params)
    if seasonal:
        first = y[:m]
        b0 = (y[m:2 * m].mean() - first.mean()) / m if trend else 0.0
        level = np.full(k, first.mean() - b0 * (m + 1) / 2)
        slope = np.full(k, b0)
        season = np.tile(seasonal_indexes(y, m), (k, 1))
    else:
        level = np.full(k, y[0])
        slope = np.full(k, y[1] - y[0]) if trend else np.zeros(k)
        season = np.zeros((k, m))
    sse = np.zeros(k)
    for t in range(n):
        s = season[:, t % m]
        fit = level + phi * slope + s
        e = y[t] - fit
        sse += e * e
        new_level = level + phi * slope + a * e
        slope = phi * slope + b * e
        season[:, t % m] = s + g * e
        level = new_level
    best = int(np.argmin(sse))
    n_params = 1 + trend + damped + seasonal + 1 + (trend) + (m - 1 if seasonal else 0)
    sigma2 = sse[best] / max(n - n_params, 1)
    aic = n * np.log(max(sse[best], 1e-300) / n) + 2 * n_params
    return {
        "alpha": a[best], "beta": b[best], "gamma": g[best], "phi": phi[best],
        "level": level[best], "slope": slope[best], "season": season[best].copy(), "n": n, "m": m,
        "sigma2": sigma2, "aic": aic, "seasonal": seasonal,
    }


def _ets_forecast(fit: dict, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and standard errors (the usual additive-error variance approximation)."""
    steps = np.arange(1, h + 1)
    phi = fit["phi"]
    damp = np.cumsum(phi ** steps)
    season = fit["season"][(fit["n"] + steps - 1) % fit["m"]] if fit["seasonal"] else 0.0
    point = fit["level"] + damp * fit["slope"] + season
    c = fit["alpha"] * (1 + fit["beta"] * np.concatenate([[0.0], np.cumsum(phi ** steps)[:-1]]))
    if fit["seasonal"]:
        c = c + fit["gamma"] * ((steps % fit["m"]) == 0)
    var = fit["sigma2"] * (1 + np.concatenate([[0.0], np.cumsum(c[:-1] ** 2)]))
    return point, np.sqrt(var)


SMOOTHING_KINDS = {
    "ses": dict(trend=False, damped=False, seasonal=False),
    "holt": dict(trend=True, damped=False, seasonal=False),
    "damped_holt": dict(trend=True, damped=True, seasonal=False),
    "holt_winters": dict(trend=True, damped=False, seasonal=True),
}


def _auto_ets(y: np.ndarray, seasonal_allowed: bool = True) -> dict:
    kinds = [k for k, v in SMOOTHING_KINDS.items() if seasonal_allowed or not v["seasonal"]]
    fits = [_ets_fit(y, **SMOOTHING_KINDS[k]) for k in kinds if not SMOOTHING_KINDS[k]["seasonal"]
            or len(y) >= 2 * SEASON]
    return min(fits, key=lambda f: f["aic"])


def ets_model(kind: str) -> Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]:
    def run(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
        if kind == "ets_auto":
            fit = _auto_ets(y)
        else:
            spec = SMOOTHING_KINDS[kind]
            if spec["seasonal"] and len(y) < 2 * SEASON:
                raise ValueError("too short for a seasonal fit")
            fit = _ets_fit(y, **spec)
        return _ets_forecast(fit, h)

    return run


# ------------------------------------------------------------ decomposition


def seasonal_indexes(y: np.ndarray, m: int = SEASON) -> np.ndarray:
    """Classical additive seasonal indexes (centred 2 x m moving average), summing to 0, by position mod m."""
    n = len(y)
    if n < 2 * m:
        return np.zeros(m)
    kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, kernel, mode="valid")
    offset = m // 2
    detr = y[offset:offset + len(trend)] - trend
    pos = (np.arange(len(trend)) + offset) % m
    idx = np.array([detr[pos == j].mean() if np.any(pos == j) else 0.0 for j in range(m)])
    return idx - idx.mean()


def decomposed_model(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    s = seasonal_indexes(y)
    n = len(y)
    adj = y - s[np.arange(n) % SEASON]
    point, se = _ets_forecast(_auto_ets(adj, seasonal_allowed=False), h)
    return point + s[(n + np.arange(h)) % SEASON], se


def theta_model(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Theta method: SES on seasonally adjusted data plus half the fitted linear trend."""
    n = len(y)
    s = seasonal_indexes(y)
    adj = y - s[np.arange(n) % SEASON]
    fit = _ets_fit(adj, trend=False, damped=False, seasonal=False)
    slope = np.polyfit(np.arange(n, dtype=float), adj, 1)[0]
    a = fit["alpha"]
    steps = np.arange(1, h + 1)
    point = fit["level"] + slope / 2 * ((steps - 1) + 1 / a - (1 - a) ** n / a)
    se = np.sqrt(fit["sigma2"] * (1 + (steps - 1) * a * a))
    return point + s[(n + steps - 1) % SEASON], se


# ------------------------------------------------------------------ ARIMA


def _ar_design(z: np.ndarray, lags: list[int]) -> tuple[np.ndarray, np.ndarray]:
    start = max(lags) if lags else 0
    rows = len(z) - start
    cols = [np.ones(rows)] + [z[start - lag:len(z) - lag] for lag in lags]
    return np.column_stack(cols), z[start:]


def _acf1(y: np.ndarray) -> float:
    c = y - y.mean()
    den = c @ c
    return float(c[1:] @ c[:-1] / den) if den > 0 else 0.0


def arima_model(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """ARIMA(p, d, 0) with an optional seasonal AR(12) term, fitted by least squares.

    The series is differenced once when its lag-1 autocorrelation exceeds
    0.8 (a persistent level); the AR order and the seasonal term are then
    chosen by AICc on the (differenced) series.
    """
    best = None
    d = 1 if _acf1(y) > 0.8 else 0
    z = np.diff(y, d) if d else y
    for p in range(0, 4):
        for seasonal in (False, True):
            lags = list(range(1, p + 1)) + ([SEASON] if seasonal else [])
            if seasonal and len(z) < 3 * SEASON:
                continue
            x, target = _ar_design(z, lags)
            k = x.shape[1] + 1
            if len(target) <= k + 1:
                continue
            coef, *_ = np.linalg.lstsq(x, target, rcond=None)
            resid = target - x @ coef
            nobs = len(target)
            sigma2 = max(resid @ resid / nobs, 1e-300)
            aicc = nobs * np.log(sigma2) + 2 * k + 2 * k * (k + 1) / (nobs - k - 1)
            if best is None or aicc < best[0]:
                best = (aicc, d, lags, coef, resid @ resid / max(nobs - k + 1, 1))
    _, d, lags, coef, sigma2 = best
    z = list(np.diff(y, d) if d else y)
    preds = []
    for _ in range(h):
        val = coef[0] + sum(c * z[-lag] for c, lag in zip(coef[1:], lags))
        z.append(val)
        preds.append(val)
    preds = np.array(preds)
    point = y[-1] + np.cumsum(preds) if d else preds
    ar = np.zeros(max(lags) + 1 if lags else 1)
    for c, lag in zip(coef[1:], lags):
        ar[lag] += c
    poly = np.convolve(np.r_[1.0, -ar[1:]], [1.0, -1.0]) if d else np.r_[1.0, -ar[1:]]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        psi[j] = -sum(poly[i] * psi[j - i] for i in range(1, min(j, len(poly) - 1) + 1))
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return point, se


# --------------------------------------------------------- regression models


def _ols(x: np.ndarray, y: np.ndarray, ridge: float = 0.0) -> tuple[np.ndarray, float]:
    a = x.T @ x + ridge * np.eye(x.shape[1])
    coef = np.linalg.solve(a, x.T @ y)
    r = y - x @ coef
    return coef, float(r @ r)


def _fourier(t: np.ndarray, k: int) -> list[np.ndarray]:
    cols = []
    for j in range(1, k + 1):
        cols += [np.sin(2 * np.pi * j * t / SEASON), np.cos(2 * np.pi * j * t / SEASON)]
    return cols


def harmonic_model(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Trend plus K Fourier pairs (K = 1..6 by AICc), with AR(1) errors carried into the forecast."""
    n = len(y)
    t = np.arange(n, dtype=float)
    best = None
    for k in range(1, 7):
        x = np.column_stack([np.ones(n), t, *_fourier(t, k)])
        if x.shape[1] >= n - 2:
            continue
        coef, sse = _ols(x, y)
        p = x.shape[1] + 1
        aicc = n * np.log(max(sse / n, 1e-300)) + 2 * p + 2 * p * (p + 1) / (n - p - 1)
        if best is None or aicc < best[0]:
            best = (aicc, k, coef, y - x @ coef)
    _, k, coef, resid = best
    phi = float(np.clip(resid[1:] @ resid[:-1] / max(resid[:-1] @ resid[:-1], 1e-300), -0.99, 0.99))
    innov = resid[1:] - phi * resid[:-1]
    sigma2 = float(innov @ innov / max(len(innov) - 1, 1))
    tf = np.arange(n, n + h, dtype=float)
    steps = np.arange(1, h + 1)
    point = np.column_stack([np.ones(h), tf, *_fourier(tf, k)]) @ coef + resid[-1] * phi ** steps
    var = sigma2 * np.cumsum(phi ** (2 * (steps - 1)))
    return point, np.sqrt(var)


def trend_season_model(y: np.ndarray, h: int, knot_every: int = 12, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Piecewise-linear trend (a hinge every ``knot_every`` months, ridge-shrunk) plus month effects."""
    n = len(y)
    t = np.arange(n + h, dtype=float)
    knots = np.arange(knot_every, n - knot_every // 2, knot_every)
    month = np.arange(n + h) % SEASON
    cols = [np.ones(n + h), t] + [np.maximum(t - k, 0.0) for k in knots] + [(month == m).astype(float) for m in range(1, SEASON)]
    x = np.column_stack(cols)
    pen = np.ones(x.shape[1]) * ridge
    pen[:2] = 0.0
    a = x[:n].T @ x[:n] + np.diag(pen)
    coef = np.linalg.solve(a, x[:n].T @ y)
    resid = y - x[:n] @ coef
    sigma = float(np.sqrt(resid @ resid / max(n - x.shape[1], 1)))
    steps = np.arange(1, h + 1)
    return x[n:] @ coef, sigma * np.sqrt(1 + steps / n)


def multiscale_model(y: np.ndarray, h: int, levels: tuple[int, ...] = (1, 2, 3, 4, 6, 12)) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the series averaged over 1, 2, 3, 4, 6 and 12 months, spread back to months and averaged.

    Seasonal indexes are removed first and added back to the combined
    forecast, since averaging over 2 to 6 months would blur the season.
    """
    n = len(y)
    season = seasonal_indexes(y)
    y = y - season[np.arange(n) % SEASON]
    outs, ses = [], []
    for lvl in levels:
        m = n // lvl
        if m < 4:
            continue
        agg = y[n - m * lvl:].reshape(m, lvl).mean(axis=1)
        steps = -(-h // lvl)
        fit = _auto_ets(agg, seasonal_allowed=False)
        point, se = _ets_forecast(fit, steps)
        outs.append(np.repeat(point, lvl)[:h])
        ses.append(np.repeat(se, lvl)[:h])
    return np.mean(outs, axis=0) + season[(n + np.arange(h)) % SEASON], np.mean(ses, axis=0)


def random_features_model(y: np.ndarray, h: int, lags: int = 12, hidden: int = 20, ridge: float = 1.0,
                          seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Ridge regression on fixed random tanh features of the last ``lags`` values, forecast recursively."""
    n = len(y)
    mu, sd = y.mean(), y.std() or 1.0
    z = (y - mu) / sd
    rows = n - lags
    if rows < hidden // 2:
        raise ValueError("too short for the lag features")
    x = np.column_stack([z[lags - j:n - j] for j in range(1, lags + 1)])
    rng = np.random.default_rng(seed)
    w = rng.standard_normal((lags, hidden)) / np.sqrt(lags)
    b = rng.standard_normal(hidden)

    def features(v: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(v)), v, np.tanh(v @ w + b)])

    f = features(x)
    coef, sse = _ols(f, z[lags:], ridge)
    sigma = np.sqrt(sse / max(rows - 1, 1))
    hist = list(z)
    preds = []
    for _ in range(h):
        v = np.array(hist[-1:-lags - 1:-1])[None, :]
        nxt = float((features(v) @ coef)[0])
        preds.append(nxt)
        hist.append(nxt)
    steps = np.arange(1, h + 1)
    return np.array(preds) * sd + mu, sigma * sd * np.sqrt(steps)


def arima_regression_model(y: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Linear trend and month effects with ARIMA(p, d, 0) errors chosen as in ``arima_model``."""
    n = len(y)
    t = np.arange(n + h, dtype=float)
    month = np.arange(n + h) % SEASON
    x = np.column_stack([np.ones(n + h), t] + [(month == m).astype(float) for m in range(1, SEASON)])
    coef, _ = _ols(x[:n], y, ridge=1e-8)
    resid = y - x[:n] @ coef
    err, se = arima_model(resid, h)
    return x[n:] @ coef + err, se


MODELS: dict[str, Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]] = {
    "ses": ets_model("ses"),
    "holt": ets_model("holt"),
    "damped_holt": ets_model("damped_holt"),
    "holt_winters": ets_model("holt_winters"),
    "ets": ets_model("ets_auto"),
    "theta": theta_model,
    "stl": decomposed_model,
    "arima": arima_model,
    "arima_regression": arima_regression_model,
    "harmonic": harmonic_model,
    "trend_season": trend_season_model,
    "multiscale": multiscale_model,
    "random_features": random_features_model,
}

HYBRID_MEMBERS = ("arima", "ets", "stl", "theta")


# ------------------------------------------------------------------ Spark


def forecast_schema(keys: list[str], key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, key_types[k]) for k in keys]
        + [
            T.StructField("model", T.StringType()),
            T.StructField("report_date", T.DateType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("pred_lo", T.DoubleType()),
            T.StructField("pred_hi", T.DoubleType()),
        ]
    )


def _month_ends_after(last: pd.Timestamp, h: int) -> list:
    start = (last + pd.offsets.MonthBegin(1)).normalize() if last.day != 1 else last
    return [(start + pd.offsets.MonthEnd(i)).date() for i in range(1, h + 1)]


def _fit_group(keys: list[str], models: tuple[str, ...] | None, h: int, log: bool, hybrid: bool):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("report_date")
        chosen = models if models is not None else (str(pdf["model"].iloc[0]),)
        y = pdf["value"].to_numpy(dtype=float)
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        if len(y) < 4 or not np.all(np.isfinite(y)) or (log and np.any(y <= 0)):
            return pd.DataFrame(columns=[*keys, "model", "report_date", "value", "pred_lo", "pred_hi"])
        z = np.log(y) if log else y
        dates = _month_ends_after(pd.Timestamp(pdf["report_date"].iloc[-1]), h)
        out = {}
        for name in chosen:
            if name == "theta" and hybrid and np.any(y == 0):
                continue
            try:
                point, se = MODELS[name](z, h)
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                continue
            lo, hi = point - Z95 * se, point + Z95 * se
            if not (np.all(np.isfinite(point)) and np.all(np.isfinite(lo)) and np.all(np.isfinite(hi))):
                continue
            out[name] = (point, lo, hi)
        if hybrid and out:
            pts = np.mean([v[0] for v in out.values()], axis=0)
            out["hybrid"] = (pts, np.min([v[1] for v in out.values()], axis=0),
                             np.max([v[2] for v in out.values()], axis=0))
        frames = []
        back = np.exp if log else (lambda a: a)
        for name, (p, lo, hi) in out.items():
            frames.append(pd.DataFrame({
                **{k: [v] * h for k, v in key_vals.items()},
                "model": name, "report_date": dates, "value": back(p), "pred_lo": back(lo), "pred_hi": back(hi),
            }))
        if not frames:
            return pd.DataFrame(columns=[*keys, "model", "report_date", "value", "pred_lo", "pred_hi"])
        return pd.concat(frames, ignore_index=True)

    return fit


def forecast_panel(series: DataFrame, keys: list[str], models: tuple[str, ...], h: int = 12, log: bool = True,
                   hybrid: bool = False) -> DataFrame:
    """Forecasts of every series with each named model (and their hybrid when ``hybrid``).

    A series that cannot be fitted (too short, non-finite, non-positive on
    the log scale) yields no rows; a model that fails on a series is left out.
    """
    types = {f.name: f.dataType for f in series.schema.fields}
    schema = forecast_schema(keys, types)
    rows = series.select(*keys, "report_date", F.col("value").cast("double").alias("value"))
    return rows.groupBy(*keys).applyInPandas(_fit_group(keys, models, h, log, hybrid), schema)


def forecast_chosen(series: DataFrame, keys: list[str], h: int = 12, log: bool = True) -> DataFrame:
    """Forecasts of every series with the model named in its ``model`` column."""
    types = {f.name: f.dataType for f in series.schema.fields}
    rows = series.select(*keys, "model", "report_date", F.col("value").cast("double").alias("value"))
    return rows.groupBy(*keys).applyInPandas(_fit_group(keys, None, h, log, False), forecast_schema(keys, types))


def forecast_hybrid_panel(series: DataFrame, keys: list[str], h: int = 12, log: bool = True) -> DataFrame:
    """The production forecast: members ARIMA, ETS, decomposition and Theta, and their hybrid."""
    return forecast_panel(series, keys, HYBRID_MEMBERS, h, log, hybrid=True)


# ------------------------------------------------------------------ jobs

MARKET_METRICS = ("sales", "median_price", "active")


def market_series(events: DataFrame, as_of, months: int = 48, metrics: tuple[str, ...] = MARKET_METRICS) -> DataFrame:
    """Long market series ``(cbsa_code, metric, report_date, value)`` of the last ``months`` months.

    Only series with a positive value in every one of those months are kept,
    so each can be forecast on the log scale.
    """
    from casaflow.functions.dates import month_index, month_index_of, panel_months
    from casaflow.operators.panel import month_summary

    _, end = panel_months(as_of)
    first = month_index_of(end) - months + 1
    long = (
        month_summary(events, as_of)
        .where(month_index(F.col("report_date")) >= first)
        .select("cbsa_code", "report_date", *[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot(["cbsa_code", "report_date"], list(metrics), "metric", "value")
    )
    ok = long.groupBy("cbsa_code", "metric").agg(F.count_if(F.col("value") > 0).alias("_n")).where(
        F.col("_n") == months
    )
    return long.join(ok.select("cbsa_code", "metric"), ["cbsa_code", "metric"], "left_semi")


def _market_series(spark, root: str, as_of) -> DataFrame:
    from casaflow.operators.events import feed_a_events
    from casaflow.sources.tables import read_table

    return market_series(feed_a_events(read_table(spark, root, "status_events"), as_of), as_of)


SERIES_KEYS = ["cbsa_code", "metric"]


def forecast_smoothing(spark, root: str, as_of=None) -> DataFrame:
    """Exponential smoothing forecasts of each market series: simple, Holt, damped Holt, Holt-Winters, automatic."""
    from casaflow import DEFAULT_AS_OF

    s = _market_series(spark, root, as_of or DEFAULT_AS_OF)
    return forecast_panel(s, SERIES_KEYS, ("ses", "holt", "damped_holt", "holt_winters", "ets"))


def forecast_theta(spark, root: str, as_of=None) -> DataFrame:
    """Theta forecasts of each market series."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("theta",))


def forecast_arima(spark, root: str, as_of=None) -> DataFrame:
    """ARIMA forecasts of each market series (automatic order), plain and with trend and month terms."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS,
                          ("arima", "arima_regression"))


def forecast_decomposed(spark, root: str, as_of=None) -> DataFrame:
    """Seasonal-decomposition forecasts of each market series (seasonality removed, smoothed, added back)."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("stl",))


def forecast_harmonic(spark, root: str, as_of=None) -> DataFrame:
    """Fourier-term regression forecasts with autoregressive errors for each market series."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("harmonic",))


def forecast_trend_season(spark, root: str, as_of=None) -> DataFrame:
    """Piecewise-linear trend plus month-effect forecasts for each market series."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("trend_season",))


def forecast_multiscale(spark, root: str, as_of=None) -> DataFrame:
    """Forecasts combined over several temporal aggregation levels for each market series."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("multiscale",))


def forecast_random_features(spark, root: str, as_of=None) -> DataFrame:
    """Random-feature regression forecasts on lagged values for each market series."""
    from casaflow import DEFAULT_AS_OF

    return forecast_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS, ("random_features",))


def forecast_hybrid(spark, root: str, as_of=None) -> DataFrame:
    """The production forecast of each market series: ARIMA, ETS, decomposition, Theta and their hybrid."""
    from casaflow import DEFAULT_AS_OF

    return forecast_hybrid_panel(_market_series(spark, root, as_of or DEFAULT_AS_OF), SERIES_KEYS)
