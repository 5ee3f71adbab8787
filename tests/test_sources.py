"""Typed CSV reading, versioned table saves and the reporting calendar."""

from datetime import date

from pyspark.sql import types as T

from casaflow.functions.dates import month_spine, reporting_calendar
from casaflow.sources.tables import read_csv, save_table


def test_csv_is_typed_and_blank_fields_are_null(spark, tmp_path):
    p = tmp_path / "crosswalk.csv"
    # Made-up crosswalk rows, one with blank and malformed fields.
    p.write_text("cbsa_code,county_code,title\n10100,13,\"Aberdeen, SD\"\n,x,\n")
    schema = T.StructType([T.StructField("cbsa_code", T.StringType()), T.StructField("county_code", T.IntegerType()),
                           T.StructField("title", T.StringType())])
    rows = read_csv(spark, str(p), schema).collect()
    assert rows[0] == ("10100", 13, "Aberdeen, SD") and rows[1] == (None, None, None)


def test_replace_writes_a_new_version_and_keeps_the_old(spark, tmp_path):
    df = spark.range(3)
    first = save_table(df, str(tmp_path / "t"))
    second = save_table(df.union(spark.range(2)), str(tmp_path / "t"))
    assert first != second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 5


def test_month_spine_and_calendar(spark):
    spine = [r.report_date for r in month_spine(spark, date(2025, 8, 20)).collect()]
    assert spine[0] == date(2017, 1, 31) and spine[-1] == date(2025, 7, 31) and date(2024, 2, 29) in spine
    cal = reporting_calendar(date(2025, 8, 20))
    assert cal["snapshot_month_end"] == date(2025, 7, 31) and cal["snapshot_mid_month"] == date(2025, 7, 15)
    assert reporting_calendar(date(2025, 8, 10))["snapshot_month_end"] == date(2025, 6, 30)


def test_rank_within_average_ties_and_restrict(spark):
    from pyspark.sql import functions as F

    from casaflow.operators.transforms import rank_within, restrict_to

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 5.0)], "k string, v double")
    got = sorted((r.k, r.v, r.rank) for r in rank_within(df, ["k"], [F.col("v")], "average").collect())
    assert got == [("a", 1.0, 1.0), ("a", 2.0, 2.5), ("a", 2.0, 2.5), ("a", 3.0, 4.0), ("b", 5.0, 1.0)]
    kept = restrict_to(df, spark.createDataFrame([("b",)], "k string"), ["k"]).collect()
    assert [r.k for r in kept] == ["b"]
