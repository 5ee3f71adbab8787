"""Text deliveries, versions of stored tables, units in addresses and matches between the feeds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from casaflow.operators.cleaning import extract_unit_from_address
from casaflow.operators.snapshots import duplicated_listings
from casaflow.sources import delivery
from casaflow.sources.delivery import load_records
from casaflow.sources.tables import newest_version, save_table


def test_bad_records_are_kept_whole_with_a_reason(spark, tmp_path):
    # Made-up records: quotes, a line break and spaces in text, then a bad number, a short and a long record.
    (tmp_path / "a.csv").write_text(
        'id,note,price\n1,"say ""hi"", then\ngo ",5\n2,,\n3,"a,b",n/a\n4,short\n5,long,6,7\n6,"\\",7\n'
    )
    schema = spark.createDataFrame([], "id string, note string, price int").schema
    good, bad = load_records(spark, str(tmp_path / "a.csv"), schema, str(tmp_path / "out"))
    assert sorted(map(tuple, spark.read.parquet(good).collect())) == [
        ("1", 'say "hi", then\ngo ', 5), ("2", None, None), ("6", "\\", 7),
    ]
    assert sorted(map(tuple, spark.read.parquet(bad).collect())) == [
        ("3", "type", '3,"a,b",n/a'), ("4", "fields", "4,short"), ("5", "fields", "5,long,6,7"),
    ]


def test_both_tables_come_from_one_reading_of_the_files(spark, tmp_path, monkeypatch):
    # Made-up records: one without an id, a good and a bad one sent twice, and an empty line.
    file = tmp_path / "a.csv"
    file.write_text("id,price\n,5\n1,6\n1,6\n\n2,n/a\n2,n/a\n,n/a\n3\n")

    def save_then_replace_file(table, path):
        saved = save_table(table, path)
        file.write_text("id,price\n9,n/a\n")
        return saved

    monkeypatch.setattr(delivery, "save_table", save_then_replace_file)
    schema = spark.createDataFrame([], "id string, price int").schema
    good, bad = load_records(spark, str(file), schema, str(tmp_path / "out"))
    assert sorted(map(repr, map(tuple, spark.read.parquet(good).collect()))) == ["('1', 6)", "('1', 6)", "(None, 5)"]
    assert sorted(map(repr, map(tuple, spark.read.parquet(bad).collect()))) == [
        "('2', 'type', '2,n/a')", "('2', 'type', '2,n/a')", "('3', 'fields', '3')", "(None, 'type', ',n/a')",
    ]


def test_newest_version_ignores_an_unfinished_write(spark, tmp_path):
    path = str(tmp_path / "t")
    assert newest_version(spark, path) is None
    save_table(spark.range(1), path)
    second = save_table(spark.range(2), path)
    unfinished = tmp_path / "t" / "run_id=99999999999999-cut-off"
    unfinished.mkdir()
    (unfinished / "part-0.parquet").write_text("half a file")
    assert newest_version(spark, path).endswith(second.rsplit("/", 1)[1])


@pytest.mark.parametrize("address,unit,found", [
    ("Unit 4 12 United Ave, Town", None, "4"), ("12 United Ave, Town", None, None), ("12 United Ave Unit 7B, Town", "", "7b"),
    ("12 United Ave #3-A, Town", None, "3a"), ("12 United Ave # 9, Unit 5", None, "9"), ("12 United Ave #3", "PH 1", "PH 1"),
    ("12 United Ave Apt 14, Town", None, "14"), ("12 United Ave B", None, "b"), ("12 United Ave N", None, None),
    ("12 United 12", None, None), ("99 Elm St 5", None, None), ("12 United Ave Unit", None, None), (None, None, None),
])
def test_units_are_found_among_whole_words(spark, address, unit, found):
    row = spark.createDataFrame([(address, unit, "12", "United")], "address string, unit string, number string, street string")
    number, street = F.col("number"), F.col("street")
    assert row.select(extract_unit_from_address(F.col("address"), F.col("unit"), number, street, [number, street])).first()[0] == found


def test_each_key_set_matches_only_overlapping_listings(spark):
    schema = "id string, apn string, alt string, street string, first_date date, last_date date"
    day = date
    b = spark.createDataFrame([
        ("parcel", "1", None, None, day(2020, 5, 1), day(2020, 6, 1)), ("shared id", None, "2", None, day(2020, 5, 1), day(2022, 6, 1)),
        ("street", None, None, "oak", day(2020, 12, 1), day(2021, 2, 1)), ("later", "1", None, None, day(2020, 7, 1), day(2020, 8, 1)),
        ("other key", None, "1", None, day(2020, 5, 1), day(2020, 6, 1)), ("no keys", None, None, None, day(2020, 5, 1), day(2020, 6, 1)),
    ], schema)
    a = spark.createDataFrame([
        ("x", "1", None, None, day(2020, 6, 1), day(2020, 6, 9)), ("y", None, "2", None, day(2021, 1, 1), day(2021, 1, 2)),
        ("z", None, None, "oak", day(2021, 1, 1), day(2023, 1, 1)),
    ], schema)
    found = duplicated_listings(b, a, [["apn"], ["alt"], ["street"]], ["id"]).collect()
    assert sorted(r.id for r in found) == ["parcel", "shared id", "street"]


def test_no_feed_is_sent_whole_to_every_task_for_matching(spark):
    day, columns = date(2024, 5, 1), "id string, first_date date, last_date date, apn string"
    spans = spark.createDataFrame([(str(i), day, day, str(i)) for i in range(3)], columns)
    found = duplicated_listings(spans, spans.where("apn != '1'"), [["apn"]], ["id"])
    assert {row.id for row in found.collect()} == {"0", "2"}
    assert "Broadcast" not in found._jdf.queryExecution().toString()
