"""ZIP forecasts and the ZIP report tables: snapshots, heat scores, labels and boundaries.

ZIP series are noisy, so price and days listed are smoothed by a trailing
three-month mean before fitting; the raw values are restored on actual
months. Each ZIP belongs to the market of the largest metro code among the
feed rows of that ZIP. Report tables compare a year ago, now (the last
actual month) and a year ahead, rank ZIPs within their market by heat, and
join the ZIP boundaries; the stored table is partitioned by market so each
market's report reads one folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.dates import add_months_py, month_index, month_index_of, panel_months
from casaflow.operators import forecast as fc
from casaflow.operators import reports as rp
from casaflow.operators.events import feed_a_events
from casaflow.operators.panel import (
    area_sales, inventory_profile, listing_sales, with_listing_geo, zip_of_listing,
)
from casaflow.session import checkpoint_dir
from casaflow.sources.tables import read_stored, read_table

KEYS = ["zip", "metric"]
SMOOTHED = ("median_price", "median_days_listed", "sale_to_ask")
RAW = ("sales", "active")
SNAPSHOT_METRICS = ("index", "median_price", "price_yoy", "median_days_listed", "months_supply")


def zip_sale_to_ask(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per ZIP and month: mean sale-to-ask ratio of sold listings (ratios kept in 0.5..2)."""
    start, end = panel_months(as_of)
    e = with_listing_geo(events, zip=zip_of_listing()).where(F.col("zip").isNotNull())
    s = listing_sales(e, ["zip"], with_ask=True).where(F.col("sale_date").between(F.lit(start), F.lit(end)))
    ratio = F.try_divide(F.col("sale_price").cast("double"), F.col("ask_price").cast("double"))
    return s.withColumn("_r", F.when(ratio.between(0.5, 2.0), ratio)).groupBy(
        "zip", F.last_day("sale_date").alias("report_date")
    ).agg(F.avg("_r").alias("sale_to_ask"))


def zip_panel(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per ZIP and month: sales, median sale price, active listings, median days listed and sale-to-ask."""
    sales = area_sales(events, "zip", zip_of_listing(), 1, as_of)
    inv = inventory_profile(events, as_of).select("zip", "report_date", "active", "median_days_listed")
    return (
        sales.join(inv, ["zip", "report_date"], "full")
        .join(zip_sale_to_ask(events, as_of), ["zip", "report_date"], "left")
        .fillna(0, ["sales", "active"])
    )


def smoothed_series(panel: DataFrame, as_of: date, months: int = 48) -> DataFrame:
    """Long ZIP series of the last ``months`` months; price and days listed as trailing 3-month means.

    A series is kept only when every month has a positive (smoothed) value.
    """
    _, end = panel_months(as_of)
    first = month_index_of(end) - months + 1
    i = month_index(F.col("report_date"))
    w3 = Window.partitionBy("zip").orderBy(i).rangeBetween(-2, 0)
    smooth = panel
    for m in SMOOTHED:
        smooth = smooth.withColumn(m, F.when(F.count(m).over(w3) == 3, F.avg(m).over(w3)))
    long = smooth.where(i >= first).select(
        "zip", "report_date", *[F.col(m).cast("double").alias(m) for m in SMOOTHED + RAW]
    ).unpivot(["zip", "report_date"], list(SMOOTHED + RAW), "metric", "value")
    ok = long.groupBy(*KEYS).agg(F.count_if(F.col("value") > 0).alias("_n")).where(F.col("_n") == months)
    return long.join(ok.select(*KEYS), KEYS, "left_semi")


def small_area_forecasts(panel: DataFrame, as_of: date, h: int = 12) -> DataFrame:
    """The smoothed actual months of each ZIP series, followed by their hybrid forecasts.

    Both are stored, because several later steps read them and would fit every model again.
    """
    from casaflow.operators.index import _stored

    series = _stored(smoothed_series(panel, as_of))
    f = _stored(fc.forecast_hybrid_panel(series, KEYS, h).where(F.col("model") == "hybrid").drop("model"))
    actual = series.join(f.select(*KEYS).distinct(), KEYS, "left_semi").select(*KEYS, "report_date", "value", F.lit(None).cast("double").alias("pred_lo"),
                        F.lit(None).cast("double").alias("pred_hi"), F.lit("actual").alias("kind"))
    return actual.unionByName(f.withColumn("kind", F.lit("forecast")))


def restore_raw(series: DataFrame, panel: DataFrame) -> DataFrame:
    """``series`` with the panel's own values in place of the smoothed ones on actual months."""
    raw = panel.select("zip", "report_date", *[F.col(m).cast("double").alias(m) for m in SMOOTHED]).unpivot(
        ["zip", "report_date"], list(SMOOTHED), "metric", "_raw"
    )
    smoothed = (F.col("kind") == "actual") & F.col("metric").isin(*SMOOTHED)
    return series.join(raw, [*KEYS, "report_date"], "left").withColumn(
        "value", F.when(smoothed, F.col("_raw")).otherwise(F.col("value"))
    ).select(*series.columns)


def with_derived(series: DataFrame) -> DataFrame:
    """Adds months supply (active over the trailing six-month mean of sales) and price change on the year.

    ZIP prices are already smoothed, so the change is the plain ratio to the
    value twelve months earlier.
    """
    i = month_index(F.col("report_date"))
    wide = series.groupBy("zip", "report_date", "kind").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("active", "sales", "median_price")]
    )
    w6 = Window.partitionBy("zip").orderBy(i).rangeBetween(-5, 0)
    w12 = Window.partitionBy("zip").orderBy(i).rangeBetween(-12, -12)
    mean6 = F.when(F.count("sales").over(w6) == 6, F.avg("sales").over(w6))
    derived = wide.select(
        "zip", "report_date", "kind",
        F.try_divide(F.col("active"), mean6).alias("months_supply"),
        (F.try_divide(F.col("median_price"), F.max("median_price").over(w12)) - 1).alias("price_yoy"),
    ).unpivot(["zip", "report_date", "kind"], ["months_supply", "price_yoy"], "metric", "value").where(
        F.col("value").isNotNull()
    )
    none = F.lit(None).cast("double")
    return series.unionByName(derived.select(*KEYS, "report_date", "value", none.alias("pred_lo"),
                                             none.alias("pred_hi"), "kind"))


def zip_index(series: DataFrame, zip_market: DataFrame, stats: DataFrame, models: DataFrame) -> DataFrame:
    """Index scores of ZIP months with their market's statistics and weights (no factor components)."""
    from casaflow.operators import index as ix

    names = {"median_days_listed": "dom", "months_supply": "supply", "sale_to_ask": "ratio", "price_yoy": "yoy"}
    wide = series.where(F.col("metric").isin(*names)).groupBy("zip", "report_date", "kind").agg(
        *[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(v) for k, v in names.items()]
    ).join(zip_market.select(F.col("zip5").alias("zip"), "cbsa_code"), "zip")
    scored = ix.score_index(wide, stats, models, market_level=False, keys=["zip", "report_date", "kind"])
    none = F.lit(None).cast("double")
    return scored.select("zip", F.lit("index").alias("metric"), "report_date", F.col("index").cast("double").alias("value"),
                         none.alias("pred_lo"), none.alias("pred_hi"), "kind")


def snapshots(series: DataFrame, last_actual: date) -> DataFrame:
    """Per ZIP and metric: values a year ago, now and a year ahead, each with its change on the year before."""
    ago, ahead = _month_end(add_months_py(last_actual.replace(day=1), -12)), _month_end(
        add_months_py(last_actual.replace(day=1), 12))
    i = month_index(F.col("report_date"))
    w12 = Window.partitionBy(*KEYS).orderBy(i).rangeBetween(-12, -12)
    s = series.where(F.col("metric").isin(*SNAPSHOT_METRICS)).withColumn(
        "change", F.col("value") - F.max("value").over(w12)
    )
    label = (
        F.when(F.col("report_date") == F.lit(ago), "year_ago")
        .when(F.col("report_date") == F.lit(last_actual), "current")
        .when(F.col("report_date") == F.lit(ahead), "forecast")
    )
    picked = s.withColumn("time_label", label).where(F.col("time_label").isNotNull())
    return picked.groupBy(*KEYS).pivot("time_label", ["year_ago", "current", "forecast"]).agg(
        F.first("value").alias("value"), F.first("change").alias("change")
    )


def _month_end(d: date) -> date:
    from casaflow.functions.dates import last_day_of

    return last_day_of(d)


def heat(snap: DataFrame, zip_market: DataFrame) -> DataFrame:
    """0..1 heat of each ZIP within its market from the current values."""
    current = snap.groupBy("zip").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("current_value"))).alias(name)
          for m, name in (("price_yoy", "price_yoy"), ("median_days_listed", "median_dom"),
                          ("months_supply", "months_supply"))]
    ).join(
        snap.where(F.col("metric") == "index").select("zip", F.col("current_value").alias("index")), "zip", "left"
    )
    with_market = current.join(zip_market.select(F.col("zip5").alias("zip"), "cbsa_code"), "zip")
    return rp.heat_scores(with_market)


def labels(snap: DataFrame) -> DataFrame:
    """Report text for each snapshot value: signed percentages, days and months with their yearly change."""
    def text(prefix: str):
        v, c = F.col(f"{prefix}_value"), F.col(f"{prefix}_change")
        return (
            F.when(F.col("metric") == "price_yoy", F.concat_ws(" ", rp.signed_text(v * 100, 0),
                                                              F.concat(F.lit("("), rp.signed_text(c * 100, 1, " pts"), F.lit(")"))))
            .when(F.col("metric") == "median_price", F.concat_ws(" ", rp.thousands_text(v),
                                                                 F.concat(F.lit("("), rp.signed_text(c / 1000, 0, "K YoY"), F.lit(")"))))
            .when(F.col("metric") == "index", F.concat_ws(" ", rp.index_label(v),
                                                          F.concat(F.lit("("), rp.signed_text(c, 0, " YoY"), F.lit(")"))))
            .when(F.col("metric") == "median_days_listed", F.concat_ws(" ", F.format_number(v, 0),
                                                                       F.concat(F.lit("("), rp.signed_text(c, 0, " Days YoY"), F.lit(")"))))
            .otherwise(F.concat_ws(" ", F.format_number(v, 1),
                                   F.concat(F.lit("("), rp.signed_text(c, 1, " Months YoY"), F.lit(")"))))
        )

    return snap.select(*KEYS, *[text(p).alias(f"{p}_label") for p in ("year_ago", "current", "forecast")])


def _tables(spark: SparkSession, root: str, as_of: date, markets: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ZIP series, their snapshots and each ZIP's market; only ZIPs of ``markets`` when given."""
    from casaflow.operators import index as ix

    events = feed_a_events(read_table(spark, root, "status_events"), as_of)
    zm = ix._stored(rp.zip_markets(read_table(spark, root, "status_events").select("zip", "cbsa_id")))
    panel = zip_panel(events, as_of)
    if markets is not None:
        zips = zm.join(markets, "cbsa_code", "left_semi").select(F.col("zip5").alias("zip"))
        panel = panel.join(zips, "zip", "left_semi")
    panel = ix._stored(panel)
    series = ix._stored(with_derived(small_area_forecasts(panel, as_of)))
    trained = ix.train_index(ix.training_rows(ix._factors(spark, root, as_of), as_of))
    series = series.unionByName(zip_index(series, zm, trained["stats"], trained["models"]))
    # Price change and index are scored on smoothed values; reports show the raw ones.
    series = restore_raw(series, panel)
    _, last_actual = panel_months(as_of)
    return {"series": series, "snapshots": snapshots(series, last_actual), "zip_market": zm}


def forecast_small_areas(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ZIP forecasts on three-month smoothed price and days listed, with raw values on actual months."""
    return _tables(spark, root, as_of)["series"]


def zip_snapshots(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per ZIP, price change, days listed and supply a year ago, now and a year ahead, with yearly changes."""
    return _tables(spark, root, as_of)["snapshots"]


def zip_heat_score(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """0..1 heat scores of each ZIP within its market."""
    from casaflow.operators.index import _stored

    t = _tables(spark, root, as_of)
    return heat(_stored(t["snapshots"]), t["zip_market"])


def label_report_values(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Report text of the ZIP snapshot values."""
    return labels(_tables(spark, root, as_of)["snapshots"])


def forecast_zip_series(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None,
                        ranks: int = 25) -> DataFrame:
    """ZIP forecasts of the best-ranked accepted markets, written as snapshot and heat tables with boundaries.

    The table is written partitioned by market (one folder per market) to a
    fresh run folder under ``out`` (default: the shared checkpoint folder).
    """
    from casaflow.operators.index import _stored
    from casaflow.operators.quality import shift_review
    from casaflow.operators.series import _sales
    from casaflow.plans.market_forecasts import market_panel, top_ranked
    from casaflow.plans.refresh import _run_id

    events = feed_a_events(read_table(spark, root, "status_events"), as_of)
    verdicts = _stored(shift_review(_sales(spark, root, as_of))["verdicts"])
    # Stored, because every later step would rank the markets of the whole feed again.
    markets = _stored(top_ranked(market_panel(events, as_of), verdicts, as_of, ranks).select("cbsa_code").distinct())
    t = _tables(spark, root, as_of, markets)
    snap = _stored(t["snapshots"])
    shapes = read_table(spark, root, "zip_shapes")
    table = (
        snap.join(labels(snap), KEYS)
        .join(heat(snap, t["zip_market"]).select("zip", "cbsa_code", "heat_yoy", "heat_dom", "heat_supply", "heat_index"), "zip")
        .join(shapes.select("zip", F.concat(F.col("city"), F.lit(", "), F.col("state"), F.lit(" "), F.col("zip"))
                            .alias("label"), "geometry"), "zip")
    )
    path = f"{out or checkpoint_dir(spark)}/zip_reports/run_id={_run_id()}"
    table.write.partitionBy("cbsa_code").parquet(path)
    return read_stored(spark, table, path)
