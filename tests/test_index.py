"""Index fitting recovers planted weights; cluster scores and clamps follow their rules."""

import numpy as np
from pyspark.sql import functions as F

from casaflow.operators import index as ix


def test_nnls_recovers_non_negative_weights_and_zeroes_a_negative_one():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((400, 4))
    y = x @ np.array([1.5, 0.0, 0.7, -0.4]) + 0.01 * rng.standard_normal(400)
    xc, yc = x - x.mean(0), y - y.mean()
    w, _ = ix.nnls_subsets(xc.T @ xc, xc.T @ yc, yc @ yc)
    assert np.all(w >= 0) and w[3] == 0
    assert abs(w[0] - 1.5) < 0.05 and abs(w[2] - 0.7) < 0.05


def test_cluster_scores_run_from_sellers_to_buyers():
    cents = np.array([[0.1], [2.0], [-1.0], [0.5], [-3.0], [1.0], [3.0], [-0.5], [-2.0]])
    scores = ix.order_clusters(cents, "dom")
    assert scores[6] == 5.5 and scores[4] == -5.5 and sorted(scores) == sorted(ix.CLUSTER_SCORES)


def test_fit_weights_on_spark_matches_numpy(spark):
    # Made-up training rows with a target that is a known mix of the z-scores.
    rng = np.random.default_rng(1)
    rows = []
    for code in (1, 2):
        for i in range(60):
            z = rng.standard_normal(4)
            target = 0.3 + z @ np.array([0.8, 0.2, 0.0, 0.5]) * code
            rows.append((code, i, *map(float, z), float(target)))
    df = spark.createDataFrame(rows, "cbsa_code int, i int, z_dom double, z_supply double, z_ratio double, "
                                     "z_yoy double, target double")
    models = {r.cbsa_code: r for r in ix.fit_weights(df, by_market=True).collect()}
    assert abs(models[2].w_dom - 1.6) < 1e-6 and abs(models[2].intercept - 0.3) < 1e-6 and models[1].w_ratio == 0
    pooled = ix.fit_weights(df, by_market=False).collect()
    assert len(pooled) == 1 and pooled[0].cbsa_code == ix.POOLED and pooled[0].n == 120


def test_scores_are_clamped_and_missing_values_stay_missing(spark):
    df = spark.createDataFrame([(9.0,), (-7.0,), (None,), (1.234,)], "x double")
    got = [r[0] for r in df.select(ix._clamp(F.bround("x", 2), 5.5)).collect()]
    assert got == [5.5, -5.5, None, 1.23]


def test_histogram_counts_every_value_once(spark):
    df = spark.createDataFrame([(float(v),) for v in [-5, -4.9, 0, 0.1, 4.99, 5]], "index double")
    h = ix.histogram(df, "index", 50, -5.0, 5.0).collect()
    assert sum(r["count"] for r in h) == 6 and max(r.bin for r in h) == 50 and min(r.bin for r in h) == 1
