"""Monthly rate and risk index jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from ratewise.plans import rates, risk
from tests.conftest import assert_same_rows

CASES = [
    ("stage_monthly_rates", rates.stage_monthly_rates, rates.STAGE_MONTHLY_RATES_SQL),
    ("inflation_rolling_12m", rates.inflation_rolling_12m, rates.INFLATION_ROLLING_12M_SQL),
    ("rolling_compound_calendar_12m", rates.rolling_compound_calendar_12m, rates.ROLLING_COMPOUND_CALENDAR_12M_SQL),
    ("cumulative_rate_index", rates.cumulative_rate_index, rates.CUMULATIVE_RATE_INDEX_SQL),
    ("missing_months_report", rates.missing_months_report, rates.MISSING_MONTHS_REPORT_SQL),
    ("stage_risk_index", risk.stage_risk_index, risk.STAGE_RISK_INDEX_SQL),
    ("risk_index_streak_variation", risk.risk_index_streak_variation, risk.RISK_INDEX_STREAK_VARIATION_SQL),
    ("streak_ids", risk.streak_ids, risk.STREAK_IDS_SQL),
    ("streak_values", risk.streak_values, risk.STREAK_VALUES_SQL),
    ("latest_overall", risk.latest_overall, risk.LATEST_OVERALL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_risk_streaks_split_large_series_match_sql(spark, sf001):
    # A small bound sends the long issuer series to (day, position) buckets.
    assert_same_rows(risk.risk_index_streak_variation(spark, sf001, target_rows=500), risk.RISK_INDEX_STREAK_VARIATION_SQL, sf001)
    assert_same_rows(risk.streak_ids(spark, sf001, target_rows=500), risk.STREAK_IDS_SQL, sf001)


def test_rate_windows_split_large_series_match_sql(spark, sf001):
    # A small bound sends every regional series to (day, position) buckets.
    assert_same_rows(rates.inflation_rolling_12m(spark, sf001, target_rows=20), rates.INFLATION_ROLLING_12M_SQL, sf001)
    assert_same_rows(rates.cumulative_rate_index(spark, sf001, target_rows=20), rates.CUMULATIVE_RATE_INDEX_SQL, sf001)
