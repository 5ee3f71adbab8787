"""The segment price outlook: actual months against SQL, forecasts against made-up series with a known course."""

import math
from datetime import date

import pytest

from casaflow.functions.dates import month_index_of
from casaflow.operators import outlook
from tests.oracle import compare, duck

LAST = month_index_of(date(2025, 7, 1))


def course(i: int) -> float:
    """0.4 % growth a month, dearer summers."""
    return 300_000 * math.exp(0.004 * (i - LAST) + 0.05 * math.cos(math.pi * (i % 12) / 6))


def test_actual_months_match_sql(spark, data_root, odd_root):
    for root in (data_root, odd_root):
        got = outlook.segment_price_outlook(spark, root)
        assert compare(got.where("kind = 'actual'"), duck(root), outlook.SEGMENT_PRICE_ACTUALS_SQL) is None
        ahead = got.where("kind = 'forecast'")
        assert ahead.count() == 12 * got.select("cbsa_code").distinct().count()


def test_forecasts_carry_trend_and_seasons_on(spark):
    """One made-up segment with enough sales, one with a thin month, and a market without sales."""
    rows = [
        (1, segment, date(i // 12, i % 12 + 1, 1), 4 if segment == "mfb_2_br" and i == LAST - 47 else 5, course(i))
        for segment in ("sfr_3_br", "mfb_2_br") for i in range(LAST - 47, LAST + 1)
    ]
    monthly = spark.createDataFrame(rows, "cbsa_code int, segment string, report_date date, sales long, median_price double")
    markets = spark.createDataFrame([(1,), (2,)], "cbsa_code int")
    got = {(r.cbsa_code, r.report_date): r for r in outlook.price_outlook(monthly, markets).collect()}
    assert len(got) == 2 * 84
    for (market, day), row in got.items():
        i = month_index_of(day)
        if market == 2 or i < LAST - 45:
            assert row.sfr_3_br is None
        else:
            assert row.sfr_3_br == pytest.approx(sum(course(i - k) for k in range(3)) / 3)
        assert row.kind == ("actual" if i <= LAST else "forecast")
        assert (row.mfb_2_br is not None) == (market == 1 and LAST - 45 <= i <= LAST)
