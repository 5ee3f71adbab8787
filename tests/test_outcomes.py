"""Outcomes of listings and homes against SQL statements of what they return, and small made-up histories."""

from datetime import date

import pytest

from casaflow.operators import outcomes
from tests.oracle import compare, duck

CASES = [
    (outcomes.listing_cohort_outcomes, outcomes.LISTING_COHORT_OUTCOMES_SQL),
    (outcomes.true_time_on_market, outcomes.TRUE_TIME_ON_MARKET_SQL),
    (outcomes.market_vs_nation, outcomes.MARKET_VS_NATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, odd_root, fn, sql):
    for root in (data_root, odd_root):
        got = fn(spark, root)
        assert compare(got, duck(root), sql) is None
        assert got.count() > 50


def test_every_new_listing_has_one_outcome(spark, odd_root):
    got = outcomes.listing_cohort_outcomes(spark, odd_root)
    assert got.where("sold + delisted + still_open <> listings OR sold_30 > sold_90 OR sold_180 > sold").isEmpty()


def test_campaigns_run_through_withdrawals(spark):
    """Made-up homes: one relisted soon after a withdrawal, one after a long pause, one sold twice."""
    rows = [
        (home, date.fromisoformat(day), *(status == s for s in ("active", "pending", "sale", "delisted")), 1)
        for home, day, status in [
            ("soon", "2024-01-01", "active"), ("soon", "2024-02-01", "delisted"), ("soon", "2024-03-01", "active"),
            ("soon", "2024-03-10", "active"), ("soon", "2024-04-01", "sale"),
            ("late", "2024-01-01", "active"), ("late", "2024-02-01", "delisted"), ("late", "2024-06-01", "active"),
            ("twice", "2024-01-01", "active"), ("twice", "2024-01-20", "sale"), ("twice", "2024-01-25", "active"),
        ]
    ]
    days = spark.createDataFrame(
        rows, "property_id string, day date, active boolean, pending boolean, sale boolean, delisted boolean, cbsa_code int"
    )
    got = sorted((r.property_id, str(r.start), str(r.first_start), str(r.sold_on)) for r in outcomes.campaigns(days).collect())
    assert got == [
        ("late", "2024-01-01", "2024-01-01", "None"), ("late", "2024-06-01", "2024-06-01", "None"),
        ("soon", "2024-01-01", "2024-01-01", "2024-04-01"), ("soon", "2024-03-01", "2024-01-01", "2024-04-01"),
        ("twice", "2024-01-01", "2024-01-01", "2024-01-20"), ("twice", "2024-01-25", "2024-01-25", "None"),
    ]
