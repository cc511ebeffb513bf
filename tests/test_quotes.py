"""Daily quote jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from ratewise.plans import quotes
from tests.conftest import assert_same_rows

CASES = [
    ("stage_quotes", quotes.stage_quotes, quotes.STAGE_QUOTES_SQL),
    ("quote_streak_variation", quotes.quote_streak_variation, quotes.QUOTE_STREAK_VARIATION_SQL),
    ("blocked_quote_streak_variation", quotes.blocked_quote_streak_variation, quotes.QUOTE_STREAK_VARIATION_SQL),
    ("quote_change_log", quotes.quote_change_log, quotes.QUOTE_CHANGE_LOG_SQL),
    ("largest_moves_top_k", quotes.largest_moves_top_k, quotes.LARGEST_MOVES_TOP_K_SQL),
    ("exchange_rate_gap", quotes.exchange_rate_gap, quotes.EXCHANGE_RATE_GAP_SQL),
    ("latest_per_series", quotes.latest_per_series, quotes.LATEST_PER_SERIES_SQL),
    ("quote_side_by_side", quotes.quote_side_by_side, quotes.QUOTE_SIDE_BY_SIDE_SQL),
    ("all_types_gap", quotes.all_types_gap, quotes.ALL_TYPES_GAP_SQL),
    ("history_duplicate_report", quotes.history_duplicate_report, quotes.HISTORY_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
