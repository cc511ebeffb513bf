"""Weekly bars, arrival lag and month-end reserves against plain SQL."""

from __future__ import annotations

from ratewise.plans import quotes, series, ticks
from tests.conftest import assert_same_rows


def test_quote_weekly_bars(spark, sf001):
    assert_same_rows(quotes.quote_weekly_bars(spark, sf001), quotes.QUOTE_WEEKLY_BARS_SQL, sf001)


def test_reserves_monthly_change(spark, sf001):
    assert_same_rows(series.reserves_monthly_change(spark, sf001), series.RESERVES_MONTHLY_CHANGE_SQL, sf001)


def test_tick_arrival_lag_exact_parts(spark, sf001):
    got = ticks.tick_arrival_lag_report(spark, sf001)
    assert_same_rows(got.drop("p95_lag_seconds"), ticks.TICK_ARRIVAL_LAG_REPORT_EXACT_SQL, sf001)
    bad = got.where("p95_lag_seconds > max_lag_seconds").count()
    assert bad == 0
