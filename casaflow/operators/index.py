"""The sellers-buyers market index: -5 is a buyers' market, +5 a sellers' market.

Four monthly factors describe a market: median days on market, months of
supply, mean sale-to-ask ratio and price change on the year. High values of
the first two favour buyers, so they enter negated. Training:

1. ``training_rows``: finite, complete factor rows in plausible ranges.
2. ``standardize``: mean, sample standard deviation and z-scores, pooled and
   per market.
3. ``pooled_clusters`` / ``market_clusters``: k-means with k = 9 on each factor and on all four,
   pooled (MLlib ``KMeans``) and per market (``applyInPandas``).
4. ``score_clusters``: clusters ordered from sellers to buyers receive the
   fixed scores 5.5, 4, 2.5, 1, 0, -1, -2.5, -4, -5.5.
5. ``blend_labels``: each row's target is a weighted mean of its five
   cluster scores (DOM, supply, ratio, YoY, all four): weights 6, 2, 1, 1, 1
   pooled and 2, 2, 1, 3, 1 per market.
6. ``fit_weights``: non-negative least squares of the target on the signed
   z-scores with a free intercept. The cross-products are aggregated by
   Spark (one small row per model), and the best feasible of the 16 factor
   subsets is solved per model in ``mapInPandas``.

Scoring standardises a market month with the market's own statistics and
applies the pooled and the market's weights; each score is rounded to two
places and clamped to +/-5.5, and their mean is rounded and clamped to +/-5.
"""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.dates import month_index, month_index_of, panel_months
from casaflow.session import checkpoint_dir

FACTORS = ["dom", "supply", "ratio", "yoy"]
# +1 when a high value favours sellers, -1 when it favours buyers.
SIGNS = {"dom": -1.0, "supply": -1.0, "ratio": 1.0, "yoy": 1.0}
# Cluster scores from the strongest sellers' market to the strongest buyers' market.
CLUSTER_SCORES = [5.5, 4.0, 2.5, 1.0, 0.0, -1.0, -2.5, -4.0, -5.5]
# Fits that label each row: one per factor and one on all four.
FITS = ["dom", "supply", "ratio", "yoy", "all"]
# Weights of the five cluster scores in the blended target.
POOLED_BLEND = {"dom": 6, "supply": 2, "ratio": 1, "yoy": 1, "all": 1}
REGIONAL_BLEND = {"dom": 2, "supply": 2, "ratio": 1, "yoy": 3, "all": 1}
POOLED = 0
"""Market code of the pooled model."""

K = 9


# ----------------------------------------------------------------- factors

def market_factors(panel: DataFrame) -> DataFrame:
    """Per market month of the metric panel: sales, pendings and the four factors."""
    return panel.where(F.col("region_type") == "market").select(
        "cbsa_code", "report_date", "sales", "pendings", F.col("median_dom").cast("double").alias("dom"),
        F.col("months_supply").alias("supply"), F.col("mean_sale_to_ask").alias("ratio"), F.col("price_yoy").alias("yoy"),
    )


def training_rows(factors: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 84) -> DataFrame:
    """Rows fit for training: of the last ``months`` panel months, all factors finite, DOM 1..365, 3+ pendings
    and sales, ratio 0.7..1.3, |YoY| <= 0.75."""
    _, end = panel_months(as_of)
    finite = None
    for f in FACTORS:
        c = F.col(f).isNotNull() & ~F.isnan(f)
        finite = c if finite is None else finite & c
    return factors.where(
        finite
        & (month_index(F.col("report_date")) > month_index_of(end) - months)
        & F.col("dom").between(1, 365)
        & (F.col("pendings") >= 3) & (F.col("sales") >= 3)
        & F.col("ratio").between(0.7, 1.3)
        & (F.abs("yoy") <= 0.75)
    )


# ----------------------------------------------------------- standardising

def largest_markets(rows: DataFrame, n: int = 100) -> DataFrame:
    """Rows of the ``n`` markets with the most sales in their latest month; the pooled model learns from these."""
    sales = rows.groupBy("cbsa_code").agg(F.max_by("sales", "report_date").alias("_sales"))
    largest = sales.orderBy(F.desc("_sales"), "cbsa_code").limit(n)
    return rows.join(F.broadcast(largest.select("cbsa_code")), "cbsa_code", "left_semi")


def factor_stats(rows: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each factor: one pooled row (code 0) over the largest markets,
    and one row per market."""
    aggs = []
    for f in FACTORS:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_samp(f).alias(f"{f}_std")]
    pooled = largest_markets(rows).agg(F.count(F.lit(1)).alias("n"), *aggs).select(F.lit(POOLED).alias("cbsa_code"), "*")
    per_market = rows.groupBy("cbsa_code").agg(F.count(F.lit(1)).alias("n"), *aggs)
    return pooled.unionByName(per_market)


def with_z(rows: DataFrame, stats: DataFrame, pooled: bool = False, keep_stats: bool = False) -> DataFrame:
    """Adds ``z_<factor>``, signed so that high means sellers, using the market's (or pooled) statistics."""
    s = stats.where(F.col("cbsa_code") == POOLED).drop("cbsa_code", "n") if pooled else stats.drop("n")
    joined = rows.crossJoin(F.broadcast(s)) if pooled else rows.join(s, "cbsa_code")
    for f in FACTORS:
        z = F.try_divide(F.col(f) - F.col(f"{f}_mean"), F.col(f"{f}_std")) * F.lit(SIGNS[f])
        joined = joined.withColumn(f"z_{f}", z)
    return joined if keep_stats else joined.drop(*[f"{f}_{m}" for f in FACTORS for m in ("mean", "std")])


# -------------------------------------------------------------- clustering

def _kmeans(x: np.ndarray, k: int, seed: int, iters: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means with k-means++ seeding; returns centroids and labels."""
    rng = np.random.default_rng(seed)
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        total = d2.sum()
        centers.append(x[rng.choice(len(x), p=d2 / total)] if total > 0 else x[rng.integers(len(x))])
    c = np.array(centers, dtype=float)
    labels = np.zeros(len(x), dtype=int)
    for _ in range(iters):
        labels = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[labels == j].mean(axis=0) if np.any(labels == j) else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return c, labels


def order_clusters(centroids: np.ndarray, fit: str) -> np.ndarray:
    """Score of each cluster: clusters ordered from sellers to buyers get ``CLUSTER_SCORES`` in turn.

    Centroids are in signed z units (high = sellers). A one-factor fit orders
    by its centroid; the four-factor fit by the mean of per-factor ranks of
    the centroids, ties broken by the DOM rank.
    """
    k = len(centroids)
    if fit != "all":
        order = np.argsort(-centroids[:, 0], kind="stable")
    else:
        ranks = np.column_stack([pd.Series(-centroids[:, j]).rank(method="average").to_numpy() for j in range(4)])
        order = np.lexsort((ranks[:, 0], ranks.mean(axis=1)))
    scores = np.empty(k)
    scores[order] = CLUSTER_SCORES[:k]
    return scores


CLUSTER_SCHEMA = ("cbsa_code int, report_date date, fit string, cluster int, cluster_score double, "
                  "c_dom double, c_supply double, c_ratio double, c_yoy double")


def _cluster_group(seed: int, k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for fit in FITS:
            cols = [f"z_{f}" for f in (FACTORS if fit == "all" else [fit])]
            x = pdf[cols].to_numpy(dtype=float)
            if len(np.unique(x, axis=0)) < k:
                continue
            centers, labels = _kmeans(x, k, seed)
            scores = order_clusters(centers, fit)
            full = np.full((k, 4), np.nan)
            if fit == "all":
                full[:] = centers
            else:
                full[:, FACTORS.index(fit)] = centers[:, 0]
            out.append(pd.DataFrame({
                "cbsa_code": pdf["cbsa_code"].to_numpy(), "report_date": pdf["report_date"].to_numpy(),
                "fit": fit, "cluster": labels, "cluster_score": scores[labels],
                **{f"c_{f}": full[labels, j] for j, f in enumerate(FACTORS)},
            }))
        if not out:
            return pd.DataFrame(columns=CLUSTER_SCHEMA_COLUMNS)
        return pd.concat(out, ignore_index=True)

    return run


CLUSTER_SCHEMA_COLUMNS = [c.split()[0] for c in CLUSTER_SCHEMA.split(", ")]


POOLED_CLUSTER_SCHEMA = ("cluster int, cbsa_code int, report_date date, member int, fit string, cluster_score double, "
                         "c_dom double, c_supply double, c_ratio double, c_yoy double")


def pooled_clusters(z_rows: DataFrame, k: int = K, seed: int = 7) -> DataFrame:
    """Pooled cluster assignments of the five fits by MLlib ``KMeans`` (distributed Lloyd iterations).

    Only the k centroids of each fit come back to the driver, to be ordered
    into scores; assignments stay distributed. A fit with fewer than ``k``
    distinct points yields no assignment.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = z_rows.select("cbsa_code", "report_date", *[f"z_{f}" for f in FACTORS]).dropna()
    out = z_rows.sparkSession.createDataFrame([], POOLED_CLUSTER_SCHEMA)
    for fit in FITS:
        cols = [f"z_{f}" for f in (FACTORS if fit == "all" else [fit])]
        if rows.select(*cols).distinct().limit(k).count() < k:
            continue
        vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(rows)
        model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=50).fit(vec)
        centers = np.array(model.clusterCenters())
        scores = order_clusters(centers, fit)
        full = np.full((k, 4), np.nan)
        if fit == "all":
            full[:] = centers
        else:
            full[:, FACTORS.index(fit)] = centers[:, 0]
        lookup = z_rows.sparkSession.createDataFrame(
            [(j, float(scores[j]), *[None if np.isnan(v) else float(v) for v in full[j]]) for j in range(k)],
            "cluster int, cluster_score double, c_dom double, c_supply double, c_ratio double, c_yoy double",
        )
        assigned = model.transform(vec).select(
            F.lit(POOLED).alias("cbsa_code"), "report_date", F.col("cbsa_code").alias("member"),
            F.lit(fit).alias("fit"), F.col("cluster").cast("int").alias("cluster"),
        ).join(F.broadcast(lookup), "cluster")
        out = out.unionByName(assigned)
    return out


def market_clusters(z_rows: DataFrame, k: int = K, seed: int = 7) -> DataFrame:
    """Per-market cluster assignments of the five fits; one ``applyInPandas`` group per market."""
    cols = ["cbsa_code", "report_date", *[f"z_{f}" for f in FACTORS]]
    return z_rows.select(*cols).dropna().groupBy("cbsa_code").applyInPandas(_cluster_group(seed, k), CLUSTER_SCHEMA)


def blend_labels(clusters: DataFrame, weights: dict[str, int], row_key: str = "cbsa_code") -> DataFrame:
    """Per market month: the weighted mean of its cluster scores over the fits present.

    ``row_key`` names the column holding the row's market (``member`` for
    pooled assignments, whose ``cbsa_code`` is the pooled code).
    """
    w = F.create_map(*[x for f, v in weights.items() for x in (F.lit(f), F.lit(float(v)))])[F.col("fit")]
    return clusters.groupBy(F.col(row_key).alias("cbsa_code"), "report_date").agg(
        (F.sum(w * F.col("cluster_score")) / F.sum(w)).alias("target")
    )


# ----------------------------------------------------------------- fitting

def nnls_subsets(xtx: np.ndarray, xty: np.ndarray, yty: float) -> tuple[np.ndarray, float]:
    """Least squares with non-negative weights: the best feasible solution over all subsets of factors.

    Inputs are centred cross-products, so the intercept is free. With four
    factors the 16 subsets are solved exactly.
    """
    p = len(xty)
    best_w, best_sse = np.zeros(p), yty
    for r in range(1, p + 1):
        for subset in itertools.combinations(range(p), r):
            idx = list(subset)
            a = xtx[np.ix_(idx, idx)]
            try:
                w = np.linalg.solve(a, xty[idx])
            except np.linalg.LinAlgError:
                continue
            if np.any(w < 0):
                continue
            full = np.zeros(p)
            full[idx] = w
            sse = yty - 2 * full @ xty + full @ xtx @ full
            if sse < best_sse - 1e-12:
                best_w, best_sse = full, sse
    return best_w, best_sse


MODEL_SCHEMA = ("cbsa_code int, n long, intercept double, w_dom double, w_supply double, w_ratio double, "
                "w_yoy double")


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for _, r in pdf.iterrows():
        n = r["n"]
        mx = np.array([r[f"s_{f}"] for f in FACTORS]) / n
        my = r["s_y"] / n
        xtx = np.array([[r[f"s_{a}_{b}"] if f"s_{a}_{b}" in r else r[f"s_{b}_{a}"] for b in FACTORS]
                        for a in FACTORS]) - n * np.outer(mx, mx)
        xty = np.array([r[f"s_{f}_y"] for f in FACTORS]) - n * mx * my
        yty = r["s_y_y"] - n * my * my
        w, _ = nnls_subsets(xtx, xty, yty)
        rows.append((int(r["cbsa_code"]), int(n), float(my - w @ mx), *map(float, w)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in MODEL_SCHEMA.split(", ")])


def fit_weights(labelled: DataFrame, by_market: bool, min_rows: int = 40) -> DataFrame:
    """Index weights per model: code 0 pooled, else one per market with at least ``min_rows`` rows.

    ``labelled`` holds ``cbsa_code, target`` and the signed ``z_<factor>``.
    Spark aggregates the cross-products (sums of products of factors and
    target), so each model is reduced to one row before any Python runs.
    """
    key = F.col("cbsa_code") if by_market else F.lit(POOLED)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("target").alias("s_y"), F.sum(F.col("target") ** 2).alias("s_y_y")]
    for i, a in enumerate(FACTORS):
        aggs.append(F.sum(f"z_{a}").alias(f"s_{a}"))
        aggs.append(F.sum(F.col(f"z_{a}") * F.col("target")).alias(f"s_{a}_y"))
        for b in FACTORS[i:]:
            aggs.append(F.sum(F.col(f"z_{a}") * F.col(f"z_{b}")).alias(f"s_{a}_{b}"))
    complete = labelled.where(F.col("target").isNotNull())
    for f in FACTORS:
        complete = complete.where(F.col(f"z_{f}").isNotNull())
    sums = complete.groupBy(key.alias("cbsa_code")).agg(*aggs)
    if by_market:
        sums = sums.where(F.col("n") >= min_rows)
    return sums.mapInPandas(lambda it: (_solve(pdf) for pdf in it), MODEL_SCHEMA)


# ----------------------------------------------------------------- scoring

def _clamp(c: Column, lim: float) -> Column:
    return F.when(c.isNotNull(), F.greatest(F.lit(-lim), F.least(F.lit(lim), c)))


def _apply(model_prefix: str) -> Column:
    total = F.col(f"{model_prefix}intercept")
    for f in FACTORS:
        total = total + F.col(f"{model_prefix}w_{f}") * F.col(f"z_{f}")
    return total


def _prefixed(models: DataFrame, prefix: str) -> DataFrame:
    return models.select(*[F.col(c).alias(prefix + c) for c in models.columns])


def score_index(factors: DataFrame, stats: DataFrame, models: DataFrame, market_level: bool = True,
                keys: list[str] | None = None) -> DataFrame:
    """Index score per market month with the market's own mean and std.

    The pooled and the market's weights each give a score, rounded to two
    places and clamped to +/-5.5; the index is their mean, rounded and
    clamped to +/-5. Rows missing either score drop out. Factor components
    (weight x z) are kept at market level.
    """
    z = with_z(factors, stats)
    pooled = F.broadcast(_prefixed(models.where(F.col("cbsa_code") == POOLED).drop("cbsa_code", "n"), "p_"))
    regional = _prefixed(models.where(F.col("cbsa_code") != POOLED).drop("n"), "r_")
    scored = (
        z.crossJoin(pooled)
        .join(regional, F.col("cbsa_code") == F.col("r_cbsa_code"))
        .withColumn("pooled_score", _clamp(F.bround(_apply("p_"), 2), 5.5))
        .withColumn("regional_score", _clamp(F.bround(_apply("r_"), 2), 5.5))
        .where(F.col("pooled_score").isNotNull() & F.col("regional_score").isNotNull())
        .withColumn("index", _clamp(F.bround((F.col("pooled_score") + F.col("regional_score")) / 2), 5.0))
    )
    comps = [(F.col(f"r_w_{f}") * F.col(f"z_{f}")).alias(f"component_{f}") for f in FACTORS] if market_level else []
    keys = keys or ["cbsa_code", "report_date"]
    return scored.select(*keys, "pooled_score", "regional_score", "index", *comps)


def score_history(rows: DataFrame, stats: DataFrame, models: DataFrame) -> DataFrame:
    """In-sample scores: pooled component on pooled statistics, regional on the market's; unclamped
    components, and a missing regional score is skipped in the mean."""
    zp = with_z(rows, stats, pooled=True).select("cbsa_code", "report_date", *[F.col(f"z_{f}") for f in FACTORS])
    zr = with_z(rows, stats).select("cbsa_code", "report_date", *[F.col(f"z_{f}").alias(f"zr_{f}") for f in FACTORS])
    pooled = F.broadcast(_prefixed(models.where(F.col("cbsa_code") == POOLED).drop("cbsa_code", "n"), "p_"))
    regional = _prefixed(models.where(F.col("cbsa_code") != POOLED).drop("n"), "r_")
    reg_score = F.col("r_intercept")
    for f in FACTORS:
        reg_score = reg_score + F.col(f"r_w_{f}") * F.col(f"zr_{f}")
    s = (
        zp.join(zr, ["cbsa_code", "report_date"]).crossJoin(pooled)
        .join(regional, F.col("cbsa_code") == F.col("r_cbsa_code"), "left")
        .withColumn("pooled_score", F.bround(_apply("p_"), 2))
        .withColumn("regional_score", F.bround(reg_score, 2))
    )
    mean = F.when(F.col("regional_score").isNull(), F.col("pooled_score")).otherwise(
        (F.col("pooled_score") + F.col("regional_score")) / 2
    )
    return s.withColumn("index", _clamp(F.bround(mean), 5.0)).select(
        "cbsa_code", "report_date", "pooled_score", "regional_score", "index"
    )


def explain(models: DataFrame, clusters: DataFrame, stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each weight's share of the model's absolute weight total, and the centroids of every fit in original
    units of its model's statistics (a one-factor fit has only that factor)."""
    total = sum(F.abs(F.col(f"w_{f}")) for f in FACTORS)
    shares = models.select(
        "cbsa_code", *[F.try_divide(F.abs(F.col(f"w_{f}")), total).alias(f"share_{f}") for f in FACTORS]
    )
    cents = clusters.select("cbsa_code", "fit", "cluster", "cluster_score",
                            *[f"c_{f}" for f in FACTORS]).distinct()
    orig = cents.join(stats.drop("n"), "cbsa_code").select(
        "cbsa_code", "fit", "cluster", "cluster_score",
        *[(F.col(f"c_{f}") * F.lit(SIGNS[f]) * F.col(f"{f}_std") + F.col(f"{f}_mean")).alias(f) for f in FACTORS],
    )
    return shares, orig


def histogram(values: DataFrame, col: str, bins: int, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width counts of ``col`` over ``bins`` bins between ``lo`` and ``hi`` (data range when unset)."""
    rng = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    if lo is not None:
        rng = rng.withColumn("lo", F.lit(float(lo)))
    if hi is not None:
        rng = rng.withColumn("hi", F.lit(float(hi)))
    v = values.where(F.col(col).isNotNull()).crossJoin(F.broadcast(rng))
    bucket = F.least(F.expr(f"width_bucket({col}, lo, hi + (hi - lo) * 1e-12 + 1e-12, {bins})"), F.lit(bins))
    return (
        v.withColumn("bin", bucket)
        .groupBy("bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("bin_start", F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins)
        .withColumn("bin_end", F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins)
        .select("bin", "bin_start", "bin_end", "count")
    )


# ---------------------------------------------------------------- pipeline

def train_index(rows: DataFrame) -> dict[str, DataFrame]:
    """Every stage of training, pooled then per market, as DataFrames."""
    stats = _stored(factor_stats(rows))
    z_pooled = with_z(largest_markets(rows), stats, pooled=True)
    z_market = with_z(rows, stats)
    pooled = _stored(pooled_clusters(z_pooled))
    market = _stored(market_clusters(z_market))
    keys = ["cbsa_code", "report_date"]
    pooled_fit = fit_weights(z_pooled.join(blend_labels(pooled, POOLED_BLEND, "member"), keys), by_market=False)
    market_fit = fit_weights(z_market.join(blend_labels(market, REGIONAL_BLEND), keys), by_market=True)
    return {
        "stats": stats, "z_pooled": z_pooled, "z_market": z_market,
        "pooled_clusters": pooled, "market_clusters": market,
        "models": _stored(pooled_fit.unionByName(market_fit)),
    }


def _stored(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared checkpoint folder: cuts the lineage of a small, reused result."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _factors(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    from casaflow.plans.market_panel import stored_panel

    return _stored(market_factors(stored_panel(spark, root, as_of)).hint("rebalance"))


def _rows(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    return training_rows(_factors(spark, root, as_of), as_of)


def index_training_rows(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Market-month factor rows that are finite, complete and plausible, ready for index fitting."""
    return _rows(spark, root, as_of)


def standardize_factors(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each training row's factors with their mean, sample standard deviation and signed z-score, on the
    statistics of its own market (scope 'market') and, for the largest markets, on the pooled ones ('pooled')."""
    rows = _rows(spark, root, as_of)
    stats = _stored(factor_stats(rows))
    pooled = with_z(largest_markets(rows), stats, pooled=True, keep_stats=True).withColumn("scope", F.lit("pooled"))
    return pooled.unionByName(with_z(rows, stats, keep_stats=True).withColumn("scope", F.lit("market")))


def cluster_market_conditions(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cluster assignments of market months, five fits each, pooled and per market."""
    t = train_index(_rows(spark, root, as_of))
    return t["pooled_clusters"].withColumn("scope", F.lit("pooled")).unionByName(
        t["market_clusters"].withColumn("member", F.col("cbsa_code")).withColumn("scope", F.lit("market"))
    )


def score_clusters(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each cluster of each fit with its centroid and its score from sellers' (5.5) to buyers' (-5.5) markets."""
    t = train_index(_rows(spark, root, as_of))
    cols = ["cbsa_code", "fit", "cluster", "cluster_score", *[f"c_{f}" for f in FACTORS]]
    return t["pooled_clusters"].select(*cols).withColumn("scope", F.lit("pooled")).unionByName(
        t["market_clusters"].select(*cols).withColumn("scope", F.lit("market"))
    ).distinct()


def fit_index_weights(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Non-negative index weights and intercept, pooled (code 0) and per market."""
    return train_index(_rows(spark, root, as_of))["models"]


def score_market_index(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Index score of every market month with factors, using the market's statistics and both models."""
    factors = _factors(spark, root, as_of)
    t = train_index(training_rows(factors, as_of))
    return score_index(factors, t["stats"], t["models"])


def score_index_history(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """In-sample index scores of the training rows."""
    rows = _rows(spark, root, as_of)
    t = train_index(rows)
    return score_history(rows, t["stats"], t["models"])


def explain_index_weights(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Weight shares of each model, with the centroids of all its cluster fits in original units."""
    t = train_index(_rows(spark, root, as_of))
    clusters = t["pooled_clusters"].drop("member").unionByName(t["market_clusters"])
    shares, cents = explain(t["models"], clusters, t["stats"])
    return shares.join(cents, "cbsa_code", "left")


def index_score_histogram(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Histograms: in-sample index scores in 50 bins over -5..5 and model weights in 40 bins."""
    rows = _rows(spark, root, as_of)
    t = train_index(rows)
    scores = histogram(score_history(rows, t["stats"], t["models"]), "index", 50, -5.0, 5.0)
    weights = t["models"].select(F.explode(F.array(*[F.col(f"w_{f}") for f in FACTORS])).alias("weight"))
    return scores.withColumn("series", F.lit("index")).unionByName(
        histogram(weights, "weight", 40).withColumn("series", F.lit("weight"))
    )


def accepted_rows(rows: DataFrame, verdicts: DataFrame, as_of: date = DEFAULT_AS_OF, min_months: int = 51
                  ) -> DataFrame:
    """Training rows of markets acceptable for ``min_months`` or more (counted inclusively), from the verdict on."""
    _, end = panel_months(as_of)
    ok = verdicts.where(F.col("acceptable")).where(
        F.floor(F.months_between(F.lit(end), F.col("effective_date"))) + 1 >= min_months
    ).select("cbsa_code", "effective_date")
    return F.broadcast(ok).join(rows, "cbsa_code").where(F.col("report_date") >= F.col("effective_date")).drop(
        "effective_date"
    )


def fit_market_index(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None,
                     min_months: int = 51) -> DataFrame:
    """After coverage checks, fit pooled then per-market index weights and save the model table.

    The model table (one row per model: code 0 pooled, else a market; a
    market whose fit fails has no row) is joined with each model's factor
    means and standard deviations and written to a fresh run folder under
    ``out`` (default: the shared checkpoint folder); the stored table is returned.
    """
    from casaflow.operators.quality import shift_review
    from casaflow.operators.series import _sales
    from casaflow.plans.refresh import _run_id

    verdicts = _stored(shift_review(_sales(spark, root, as_of))["verdicts"])
    rows = _stored(accepted_rows(_rows(spark, root, as_of), verdicts, as_of, min_months))
    t = train_index(rows)
    table = t["models"].join(t["stats"].drop("n"), "cbsa_code")
    path = f"{out or checkpoint_dir(spark)}/index_model/run_id={_run_id()}"
    table.write.parquet(path)
    return spark.read.parquet(path)
