"""Feed checks against SQL statements of what they return."""

import os

import pytest

from casaflow.operators import monitoring
from casaflow.sources.tables import newest_version
from tests.oracle import compare, duck

CASES = [
    (monitoring.feed_arrival_report, monitoring.FEED_ARRIVAL_REPORT_SQL),
    (monitoring.reconcile_feed_sales, monitoring.RECONCILE_FEED_SALES_SQL),
    (monitoring.refresh_restatements, monitoring.REFRESH_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, odd_root, fn, sql):
    for root in (data_root, odd_root):
        got = fn(spark, root)
        assert compare(got, duck(root), sql) is None
        assert not got.isEmpty()


def test_missing_sales_are_stored_one_by_one(spark, odd_root, tmp_path):
    months = monitoring.reconcile_feed_sales(spark, odd_root, out=str(tmp_path))
    stored = spark.read.parquet(newest_version(spark, f"{tmp_path}/missing_sales"))
    counted = stored.where("sold_on <= '2025-07-31'").groupBy("feed").count().collect()
    assert dict(map(tuple, counted)) == dict(map(tuple, months.groupBy("feed").agg({"missing": "sum"}).collect()))
    assert not stored.groupBy("feed", "seller", "listing").count().where("count > 1").count()


def test_a_half_written_version_is_not_compared(spark, odd_root, tmp_path):
    """A newer version of the first refresh has a file but no mark that its write finished."""
    want = sorted(map(tuple, monitoring.refresh_restatements(spark, odd_root, refreshes=2).collect()))
    broken = tmp_path / "figures" / "2025-07-20" / "run_id=99990101000000-broken"
    os.makedirs(broken)
    (broken / "part-0.parquet").write_bytes(b"cut off")
    got = monitoring.refresh_restatements(spark, odd_root, refreshes=2, out=str(tmp_path))
    assert want and sorted(map(tuple, got.collect())) == want
