"""Incremental jobs: reruns after a stop give the same result as one uninterrupted run."""

import os

from pyspark.sql import functions as F

from casaflow.sources.tables import read_table
from casaflow.streaming import merge, settlement


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_resumed_after_a_stop_equals_one_run(spark, odd_root, tmp_path):
    raw = read_table(spark, odd_root, "status_events")
    one_run = merge.incremental_merge(spark, raw, str(tmp_path / "one"))
    stopped = str(tmp_path / "stopped")
    merge.incremental_merge(spark, raw.where(F.year("received_ts") < 2021), stopped)
    resumed = merge.incremental_merge(spark, raw, stopped)
    assert _rows(resumed) == _rows(one_run)
    again = merge.incremental_merge(spark, raw, stopped)
    assert _rows(again) == _rows(one_run)
    log = spark.read.parquet(os.path.join(stopped, "merge_log"))
    assert log.count() == log.select("batch").distinct().count()


def test_merge_prefers_latest_arrival_then_live_then_price(spark):
    # Made-up arrivals of one key: a late deletion, then a later re-send with a price.
    rows = [
        ("l", "p", "2024-01-05 10:00:00", "Active", 100000, "2024-01-05 12:00:00", False),
        ("l", "p", "2024-01-05 10:00:00", "Active", 120000, "2024-01-05 12:00:00", False),
        ("l", "p", "2024-01-05 11:00:00", "Active", 90000, "2024-03-01 00:00:00", True),
        ("k", "p", "2024-01-05 10:00:00", "Sale", 100000, "2024-01-06 00:00:00", False),
        ("k", "p", "2024-01-05 10:00:00", "Sale", None, "2024-01-06 00:00:00", True),
    ]
    df = spark.createDataFrame(rows, "list_id string, property_id string, event_ts string, status string, price int, "
                                     "received_ts string, deleted boolean").select(
        "list_id", "property_id", F.to_timestamp_ntz("event_ts").alias("event_ts"), "status", "price",
        F.to_timestamp_ntz("received_ts").alias("received_ts"), "deleted")
    got = merge.winners(merge.keyed_rows(df)).collect()
    by_list = {r.list_id: r for r in got}
    assert by_list["l"].deleted and not by_list["k"].deleted and by_list["k"].price == 100000
    early = merge.winners(merge.keyed_rows(df.where("received_ts < '2024-02-01'"))).collect()
    assert {r.list_id: r.price for r in early}["l"] == 120000


def test_settlement_stream_restart_writes_nothing_twice(spark, odd_root, tmp_path):
    out = str(tmp_path / "settle")
    first = _rows(settlement.late_event_settlement(spark, odd_root, out=out))
    sink_rows = spark.read.parquet(os.path.join(out, "arrivals")).count()
    second = _rows(settlement.late_event_settlement(spark, odd_root, out=out))
    assert first == second and spark.read.parquet(os.path.join(out, "arrivals")).count() == sink_rows


def test_merge_in_two_runs_within_one_period_equals_one_run(spark, odd_root, tmp_path):
    raw = read_table(spark, odd_root, "status_events").where(F.year("received_ts") >= 2024)
    one_run = merge.incremental_merge(spark, raw, str(tmp_path / "one"))
    twice = str(tmp_path / "twice")
    merge.incremental_merge(spark, raw.where(F.crc32("list_id") % 2 == 0), twice)
    assert _rows(merge.incremental_merge(spark, raw, twice)) == _rows(one_run)


def test_settlement_over_several_files_equals_one_file(spark, odd_root, tmp_path):
    table = tmp_path / "tables" / "status_events.parquet"
    read_table(spark, odd_root, "status_events").repartition(4).write.parquet(str(table))
    several = settlement.late_event_settlement(spark, str(tmp_path / "tables"), out=str(tmp_path / "several"))
    one = settlement.late_event_settlement(spark, odd_root, out=str(tmp_path / "one"))
    assert _rows(several) == _rows(one)


def test_merge_tells_batches_of_repeated_rows_apart(spark, tmp_path):
    # Two made-up deliveries of one year, each a single row sent twice.
    def sent_twice(listing):
        row = (listing, "p", "2024-01-05 10:00:00", "Active", 100000, "2024-01-05 12:00:00", False)
        return spark.createDataFrame([row, row], "list_id string, property_id string, event_ts string, status string, "
                                     "price int, received_ts string, deleted boolean").select(
            "list_id", "property_id", F.to_timestamp_ntz("event_ts").alias("event_ts"), "status", "price",
            F.to_timestamp_ntz("received_ts").alias("received_ts"), "deleted")

    out = str(tmp_path / "merged")
    merge.incremental_merge(spark, sent_twice("first"), out)
    assert {r.list_id for r in merge.incremental_merge(spark, sent_twice("second"), out).collect()} == {"first", "second"}


def test_merge_reads_its_rows_once_for_all_batches_and_once_for_each(spark, tmp_path):
    # Made-up arrivals of two years: one sent twice, one without ids and price, one whose arrival time is missing.
    rows = [
        ("a", "p", "2023-01-05 10:00:00", "Active", 100000, "2023-01-05 12:00:00", False),
        ("a", "p", "2023-01-05 10:00:00", "Active", 100000, "2023-01-05 12:00:00", False),
        (None, None, "2023-03-05 10:00:00", "Sale", None, "2023-03-06 00:00:00", False),
        ("a", "p", "2023-01-05 10:00:00", "Active", 90000, "2024-02-01 00:00:00", False),
        ("b", "p", "2024-01-05 10:00:00", "Active", 80000, None, False),
    ]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "list_id string, property_id string, event_ts string, status string, price int, received_ts string, deleted boolean"
    table = spark.createDataFrame(rows, schema).mapInPandas(counted, schema).select(
        "list_id", "property_id", F.to_timestamp_ntz("event_ts").alias("event_ts"), "status", "price",
        F.to_timestamp_ntz("received_ts").alias("received_ts"), "deleted")
    out = str(tmp_path / "merged")
    merged = merge.incremental_merge(spark, table, out)
    assert {(r.list_id, r.price) for r in merged.collect()} == {("a", 90000), (None, None)}
    assert merged.count() == 2
    # A batch is known by these figures in tables stored earlier, so they must not change.
    log = spark.read.parquet(os.path.join(out, "merge_log")).orderBy("step").select("batch", "rows", "fingerprint")
    assert _rows(log) == [(2023, 3, 844565710037722964), (2024, 1, 2203968877913113662)]
    assert read.value == 3 * len(rows)
