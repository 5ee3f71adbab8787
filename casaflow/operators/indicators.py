"""National indicator extracts reshaped into monthly and quarterly series.

The inputs are small downloaded extracts (a months-across spreadsheet, dated
readings, nested survey and forecast documents, a national inventory table).
Each reader declares its schema, parses text with ``try_`` functions so a bad
cell becomes NULL instead of failing the job, and returns long series rows
that the series transforms and forecast jobs consume.
"""

from __future__ import annotations

from functools import reduce
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators.transforms import interpolate_linear, lag_features, log_diff, split_train_test
from casaflow.sources.tables import read_stored, read_table

# The eight sentiment series of the months-across sheet, in sheet order; other rows are
# spacers and footnotes.
SENTIMENT_SERIES = (
    "Good time to buy",
    "Bad time to buy",
    "Good time to sell",
    "Bad time to sell",
    "Home prices will go up",
    "Home prices will go down",
    "Not concerned about losing job",
    "Concerned about losing job",
)

# The seven numeric columns of the national inventory extract.
INVENTORY_METRICS = (
    "active_listing_count",
    "new_listing_count",
    "pending_listing_count",
    "price_reduced_count",
    "price_increased_count",
    "median_days_on_market",
    "median_listing_price_per_square_foot",
)


def number(text: Column) -> Column:
    """Numeric text as a double; empty, 'NA' or unparsable text is NULL."""
    return F.when(F.trim(text) != "", text.try_cast("double"))


def month_end_of_code(code: Column) -> Column:
    """Last day of a yyyyMM month code; NULL unless the code is six digits."""
    return F.when(code.rlike("^[0-9]{6}$"), F.last_day(F.try_to_date(code, "yyyyMM")))


def sheet_to_series(sheet: DataFrame, names: tuple[str, ...] = SENTIMENT_SERIES) -> DataFrame:
    """Months-across sheet rows to long ``(series, report_date, value)`` rows.

    Month column ``mNNN`` is month NNN counted from January of the row's
    ``start_year``. Rows not named in ``names`` and blank cells drop out.
    """
    months = sorted(c for c in sheet.columns if c.startswith("m") and c[1:].isdigit())
    rows = sheet.withColumn("series", F.trim("row_label")).where(F.col("series").isin(*names))
    cells = rows.select(
        "series", "start_year",
        F.posexplode(F.array(*[F.col(m) for m in months])).alias("pos", "value"),
    )
    first = F.make_date(F.col("start_year"), F.lit(1), F.lit(1))
    return cells.where(F.col("value").isNotNull()).select(
        "series", F.last_day(F.add_months(first, F.col("pos"))).alias("report_date"), "value"
    )


def sentiment_sheet_series(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment sheet as one row per series and month with a value."""
    return sheet_to_series(read_table(spark, root, "sentiment_sheet"))


SENTIMENT_SHEET_SERIES_SQL = """
WITH r AS (
  SELECT trim(row_label) AS series, start_year, COLUMNS('^m[0-9]+$') FROM sentiment_sheet
  WHERE trim(row_label) IN ('Good time to buy', 'Bad time to buy', 'Good time to sell', 'Bad time to sell',
    'Home prices will go up', 'Home prices will go down', 'Not concerned about losing job',
    'Concerned about losing job')
),
u AS (UNPIVOT r ON COLUMNS('^m[0-9]+$') INTO NAME col VALUE value)
SELECT series,
  CAST(last_day(make_date(start_year, 1, 1) + to_months(CAST(substr(col, 2) AS INTEGER) - 1)) AS DATE) AS report_date,
  value
FROM u WHERE value IS NOT NULL
"""


def month_name_dates(text: Column) -> Column:
    """Month end of text like 'Jan-19' or 'jan 19' (20yy); NULL if it does not parse."""
    m = F.regexp_extract(text, r"^([A-Za-z]{3})[- ]([0-9]{2})$", 1)
    y = F.regexp_extract(text, r"^([A-Za-z]{3})[- ]([0-9]{2})$", 2)
    parsed = F.try_to_date(F.concat(F.lit("01-"), F.initcap(m), F.lit("-20"), y), "dd-MMM-yyyy")
    return F.when(m != "", F.last_day(parsed))


def sentiment_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Dated sentiment readings as a month-end series; a repeated month keeps its largest value."""
    readings = read_table(spark, root, "sentiment_readings")
    return (
        readings.select(month_name_dates(F.col("date")).alias("report_date"), "value")
        .where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(F.max("value").alias("value"))
        .where(F.col("value").isNotNull())
    )


SENTIMENT_MONTHLY_SERIES_SQL = """
WITH p AS (
  SELECT TRY_CAST(strptime('01-' || lower(regexp_extract(date, '^([A-Za-z]{3})[- ]([0-9]{2})$', 1)) || '-20'
         || regexp_extract(date, '^([A-Za-z]{3})[- ]([0-9]{2})$', 2), '%d-%b-%Y') AS DATE) AS d, value
  FROM sentiment_readings
  WHERE regexp_matches(date, '^([A-Za-z]{3})[- ]([0-9]{2})$')
)
SELECT CAST(last_day(d) AS DATE) AS report_date, max(value) AS value FROM p
WHERE d IS NOT NULL GROUP BY ALL HAVING max(value) IS NOT NULL
"""


def survey_shares(docs: DataFrame) -> DataFrame:
    """One row per survey month and question: the first two answer shares and the rest to 100."""
    q = docs.select(
        F.last_day(F.try_to_date(F.concat(F.col("date"), F.lit("-01")), "yyyy-MM-dd")).alias("report_date"),
        F.posexplode("questions").alias("pos", "q"),
    )
    s1 = F.get(F.col("q.answers"), 0)["percent"]
    s2 = F.get(F.col("q.answers"), 1)["percent"]
    return q.select(
        "report_date",
        (F.col("pos") + 1).cast("int").alias("question_no"),
        F.col("q.text").alias("question"),
        s1.alias("share_1"),
        s2.alias("share_2"),
        (F.lit(100.0) - s1 - s2).alias("other"),
    )


def survey_answer_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per survey month and question, the first two answer shares and the remainder to 100."""
    return survey_shares(read_table(spark, root, "survey_docs"))


SURVEY_ANSWER_SHARES_SQL = """
WITH q AS (
  SELECT date, unnest(questions) AS q, generate_subscripts(questions, 1) AS question_no FROM survey_docs
)
SELECT CAST(last_day(CAST(date || '-01' AS DATE)) AS DATE) AS report_date, CAST(question_no AS INTEGER) AS question_no,
  q.text AS question, q.answers[1].percent AS share_1, q.answers[2].percent AS share_2,
  100 - q.answers[1].percent - q.answers[2].percent AS other
FROM q
"""


def quarterly_points(reports: DataFrame, max_points: int = 4) -> DataFrame:
    """Quarter-end indicator values from the last report of each year with more than one report."""
    latest = (
        reports.groupBy("report_year")
        .agg(F.count_distinct("report_seq").alias("_n"), F.max_by("indicators", "report_seq").alias("indicators"))
        .where(F.col("_n") >= 2)
    )
    ind = latest.select("report_year", F.explode("indicators").alias("i"))
    pts = ind.select("report_year", F.col("i.name").alias("iname"), F.posexplode("i.points").alias("pos", "p"))
    return pts.where(F.col("pos") < max_points).select(
        "report_year",
        F.concat(F.col("iname"), F.lit(" ("), F.col("p.unit"), F.lit(")")).alias("name"),
        F.last_day(F.make_date(F.col("report_year"), (F.col("pos") + 1) * 3, F.lit(1))).alias("quarter_end"),
        F.col("p.value").alias("value"),
        F.when(F.col("p.forecast"), "forecast").otherwise("actual").alias("kind"),
    )


def quarterly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-end values of each indicator from the latest report of each year that has several."""
    return quarterly_points(read_table(spark, root, "indicator_reports"))


QUARTERLY_INDICATORS_SQL = """
WITH y AS (
  SELECT report_year, max(report_seq) AS seq FROM indicator_reports GROUP BY ALL HAVING count(DISTINCT report_seq) >= 2
),
r AS (SELECT DISTINCT r.report_year, r.indicators FROM indicator_reports r JOIN y ON r.report_year = y.report_year AND r.report_seq = y.seq),
i AS (SELECT report_year, unnest(indicators) AS i FROM r),
p AS (SELECT report_year, i.name AS iname, unnest(i.points) AS p, generate_subscripts(i.points, 1) AS pos FROM i)
SELECT report_year, iname || ' (' || p.unit || ')' AS name,
  CAST(last_day(make_date(report_year, 3 * pos, 1)) AS DATE) AS quarter_end, p.value AS value,
  CASE WHEN p.forecast THEN 'forecast' ELSE 'actual' END AS kind
FROM p WHERE pos <= 4
"""


def parse_inventory(raw: DataFrame) -> DataFrame:
    """National inventory rows with a valid month code, every metric parsed to a double."""
    return raw.select(
        "month_code",
        month_end_of_code(F.col("month_code")).alias("report_date"),
        *[number(F.col(m)).alias(m) for m in INVENTORY_METRICS],
    ).where(F.col("report_date").isNotNull())


def inventory_series(raw: DataFrame, metrics: tuple[str, ...] = INVENTORY_METRICS) -> DataFrame:
    """Long ``(metric, month_code, report_date, value)`` rows, one series per metric."""
    parsed = parse_inventory(raw)
    return parsed.unpivot(["month_code", "report_date"], list(metrics), "metric", "value").select(
        "metric", "month_code", "report_date", "value"
    )


def _pct(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part) * 100.0, F.col(whole))


def inventory_ratios(raw: DataFrame) -> DataFrame:
    p = parse_inventory(raw)
    return p.select(
        "report_date",
        _pct("pending_listing_count", "active_listing_count").alias("pct_pending"),
        _pct("price_reduced_count", "active_listing_count").alias("pct_reduced"),
        _pct("price_increased_count", "active_listing_count").alias("pct_increased"),
        _pct("new_listing_count", "active_listing_count").alias("pct_new"),
        _pct("pending_listing_count", "new_listing_count").alias("pending_to_new"),
        F.col("median_days_on_market").alias("median_dom"),
        F.col("median_listing_price_per_square_foot").alias("median_ppsf"),
    )


def national_inventory_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Pending, reduced, increased and new listings as percentages of active listings."""
    return inventory_ratios(read_table(spark, root, "national_inventory"))


_NUM = "CASE WHEN trim({c}) <> '' THEN TRY_CAST({c} AS DOUBLE) END"

INVENTORY_PARSED_CTE = "parsed AS (SELECT month_code, CAST(last_day(strptime(month_code, '%Y%m')) AS DATE) AS report_date, " + ", ".join(
    f"{_NUM.format(c=m)} AS {m}" for m in INVENTORY_METRICS
) + " FROM national_inventory WHERE regexp_matches(month_code, '^[0-9]{6}$'))"

NATIONAL_INVENTORY_RATIOS_SQL = f"""
WITH {INVENTORY_PARSED_CTE}
SELECT report_date,
  CASE WHEN active_listing_count <> 0 THEN 100 * pending_listing_count / active_listing_count END AS pct_pending,
  CASE WHEN active_listing_count <> 0 THEN 100 * price_reduced_count / active_listing_count END AS pct_reduced,
  CASE WHEN active_listing_count <> 0 THEN 100 * price_increased_count / active_listing_count END AS pct_increased,
  CASE WHEN active_listing_count <> 0 THEN 100 * new_listing_count / active_listing_count END AS pct_new,
  CASE WHEN new_listing_count <> 0 THEN 100 * pending_listing_count / new_listing_count END AS pending_to_new,
  median_days_on_market AS median_dom, median_listing_price_per_square_foot AS median_ppsf
FROM parsed
"""


def inventory_log_diff(spark: SparkSession, root: str) -> DataFrame:
    """Log differences of national active listings and the series rebuilt from them."""
    s = inventory_series(read_table(spark, root, "national_inventory"), ("active_listing_count",))
    return log_diff(s, ["metric"], "month_code").select("report_date", "value", "log_diff", "rebuilt")


INVENTORY_LOG_DIFF_SQL = f"""
WITH {INVENTORY_PARSED_CTE},
s AS (
  SELECT report_date, active_listing_count AS value, row_number() OVER (ORDER BY month_code) AS n,
    CASE WHEN active_listing_count > 0 AND lag(active_listing_count) OVER (ORDER BY month_code) > 0
         THEN ln(active_listing_count) - ln(lag(active_listing_count) OVER (ORDER BY month_code)) END AS log_diff
  FROM parsed
),
b AS (SELECT min(n) AS first_break FROM s WHERE n > 1 AND log_diff IS NULL),
f AS (SELECT value AS v0 FROM s WHERE n = 1)
SELECT s.report_date, s.value, s.log_diff,
  CASE WHEN b.first_break IS NULL OR s.n < b.first_break
       THEN f.v0 * exp(coalesce((SELECT sum(x.log_diff) FROM s x WHERE x.n > 1 AND x.n <= s.n), 0)) END AS rebuilt
FROM s, b, f
"""


def inventory_lag_features(spark: SparkSession, root: str, lags: int = 3) -> DataFrame:
    """Lags 1..3 of each national inventory metric, by month order."""
    s = inventory_series(read_table(spark, root, "national_inventory"))
    return lag_features(s, ["metric"], "month_code", lags=lags).select(
        "report_date", "metric", "value", *[f"lag_{k}" for k in range(1, lags + 1)]
    )


INVENTORY_LAG_FEATURES_SQL = f"""
WITH {INVENTORY_PARSED_CTE},
u AS (SELECT * FROM parsed UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(INVENTORY_METRICS)}))),
n AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY month_code) AS k FROM u)
SELECT a.report_date, a.metric, a.value, b1.value AS lag_1, b2.value AS lag_2, b3.value AS lag_3
FROM n a
LEFT JOIN n b1 ON b1.metric = a.metric AND b1.k = a.k - 1
LEFT JOIN n b2 ON b2.metric = a.metric AND b2.k = a.k - 2
LEFT JOIN n b3 ON b3.metric = a.metric AND b3.k = a.k - 3
"""


def interpolate_bad_months(spark: SparkSession, root: str, bad: tuple[str, ...] = ()) -> DataFrame:
    """National active listings with known-bad months blanked and all gaps filled linearly."""
    s = inventory_series(read_table(spark, root, "national_inventory"), ("active_listing_count",))
    missing = F.col("month_code").isin(*bad) if bad else F.lit(False)
    return interpolate_linear(s, ["metric"], "month_code", missing=missing).select("report_date", "value", "filled")


INTERPOLATE_BAD_MONTHS_SQL = f"""
WITH {INVENTORY_PARSED_CTE},
s AS (SELECT report_date, active_listing_count AS value, row_number() OVER (ORDER BY month_code) AS n FROM parsed),
k AS (SELECT n, value FROM s WHERE value IS NOT NULL)
SELECT s.report_date, s.value,
  CASE WHEN s.value IS NOT NULL THEN s.value
       WHEN b.n IS NOT NULL AND a.n IS NOT NULL THEN b.value + (a.value - b.value) * (s.n - b.n) / (a.n - b.n) END AS filled
FROM s
LEFT JOIN k b ON b.n = (SELECT max(n) FROM k WHERE k.n < s.n)
LEFT JOIN k a ON a.n = (SELECT min(n) FROM k WHERE k.n > s.n)
"""


def backtest_split(spark: SparkSession, root: str, train: int = 48, test: int = 12) -> DataFrame:
    """Each national inventory series: the first 48 months to train on, the next 12 held out."""
    s = inventory_series(read_table(spark, root, "national_inventory"))
    return split_train_test(s, ["metric"], "month_code", train, test).select(
        F.col("metric").alias("series"), "report_date", "value", "split"
    )


BACKTEST_SPLIT_SQL = f"""
WITH {INVENTORY_PARSED_CTE},
u AS (SELECT * FROM parsed UNPIVOT INCLUDE NULLS (value FOR series IN ({", ".join(INVENTORY_METRICS)}))),
n AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY month_code) AS k FROM u)
SELECT series, report_date, value, CASE WHEN k <= 48 THEN 'train' ELSE 'test' END AS split FROM n WHERE k <= 60
"""


def national_indicator_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the national tables, one per source with all its columns, and returns them stacked as long rows.

    Monthly tables: the sentiment sheet series, the sentiment readings, the
    survey answer shares and the inventory ratios; quarterly: the forecast
    report indicators, whose ``kind`` tells forecasts from actual values. Each
    goes to a fresh run folder under ``out`` (default: the shared checkpoint folder).
    """
    from casaflow.plans.refresh import _run_id
    from casaflow.session import checkpoint_dir

    run = f"{out or checkpoint_dir(spark)}/national_indicators/run_id={_run_id()}"

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return read_stored(spark, df, f"{run}/{name}").withColumn("source", F.lit(name))

    sheet = stored("sentiment_sheet", sentiment_sheet_series(spark, root))
    readings = stored("sentiment_readings", sentiment_monthly_series(spark, root)).withColumn("series", F.lit("sentiment"))
    shares = stored("survey_shares", survey_answer_shares(spark, root)).unpivot(
        ["source", "report_date", "question_no"], ["share_1", "share_2", "other"], "answer", "value"
    ).withColumn("series", F.format_string("survey q%d %s", "question_no", "answer"))
    ratios = national_inventory_ratios(spark, root)
    ratio_names = [c for c in ratios.columns if c != "report_date"]
    ratios = stored("inventory_ratios", ratios).unpivot(["source", "report_date"], ratio_names, "series", "value")
    quarterly = stored("quarterly_indicators", quarterly_indicators(spark, root)).withColumn(
        "series", F.format_string("%s %d", "name", "report_year")
    ).withColumnRenamed("quarter_end", "report_date")
    cols = ["source", "series", "report_date", F.col("value").cast("double").alias("value")]
    monthly = [df.select(*cols, F.lit("actual").alias("kind")) for df in (sheet, readings, shares, ratios)]
    return reduce(DataFrame.unionByName, monthly, quarterly.select(*cols, "kind"))
