"""Catalog and paged-series jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from ratewise.plans import series
from tests.conftest import assert_same_rows

CASES = [
    ("series_pages_flatten", series.series_pages_flatten, series.SERIES_PAGES_FLATTEN_SQL),
    ("stage_series_observations", series.stage_series_observations, series.STAGE_SERIES_OBSERVATIONS_SQL),
    ("series_streak_variation", series.series_streak_variation, series.SERIES_STREAK_VARIATION_SQL),
    ("catalog_search", series.catalog_search, series.CATALOG_SEARCH_SQL),
    ("catalog_match_counts", series.catalog_match_counts, series.CATALOG_MATCH_COUNTS_SQL),
    ("series_last_date", series.series_last_date, series.SERIES_LAST_DATE_SQL),
    ("resolve_series", series.resolve_series, series.RESOLVE_SERIES_SQL),
    ("duplicate_description_groups", series.duplicate_description_groups, series.DUPLICATE_DESCRIPTION_GROUPS_SQL),
    ("spliced_series_history", series.spliced_series_history, series.SPLICED_SERIES_HISTORY_SQL),
    ("page_revisions_report", series.page_revisions_report, series.PAGE_REVISIONS_REPORT_SQL),
    ("page_completeness_check", series.page_completeness_check, series.PAGE_COMPLETENESS_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)

