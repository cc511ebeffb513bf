"""Tick jobs against plain-SQL statements, approximate statistics within their bounds."""

from __future__ import annotations

import math

import pytest

from ratewise.plans import ticks
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    ("snapshot_local_date", ticks.snapshot_local_date, ticks.SNAPSHOT_LOCAL_DATE_SQL),
    ("tick_validation_quarantine", ticks.tick_validation_quarantine, ticks.TICK_VALIDATION_QUARANTINE_SQL),
    ("quote_daily_bars", ticks.quote_daily_bars, ticks.QUOTE_DAILY_BARS_SQL),
    ("tick_streak_variation", ticks.tick_streak_variation, ticks.TICK_STREAK_VARIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_distinct_types_within_five_percent(spark, sf001):
    sql = f"SELECT fecha, count(*) AS ticks, count(DISTINCT casa) AS exact FROM ({ticks._READABLE_TICKS_SQL}) GROUP BY fecha"
    _, rows = duckdb_rows(sql, sf001)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = ticks.approx_distinct_types_per_day(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.fecha]
        assert r.ticks == n
        assert abs(r.approx_types - d) <= 0.05 * d


def test_median_rank_within_bound(spark, sf001):
    sql = f"SELECT casa, fecha, list(venta ORDER BY venta) FROM ({ticks._READABLE_TICKS_SQL}) WHERE venta IS NOT NULL GROUP BY 1, 2"
    _, rows = duckdb_rows(sql, sf001)
    values = {(r[0], r[1]): r[2] for r in rows}
    got = ticks.approx_tick_price_median(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[(r.casa, r.fecha)]
        n = len(vs)
        assert r.n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.median]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_tick_streaks_with_fine_buckets_match_sql(spark, sf001):
    # Tiny buckets force many bucket edges per quote type.
    fine = ticks.tick_streak_variation(spark, sf001, target_rows=20)
    assert_same_rows(fine, ticks.TICK_STREAK_VARIATION_SQL, sf001)


def test_tick_streaks_mixing_plain_and_bucketed_series_match_sql(spark, sf001):
    # A bound between the quote types' tick counts sends some types to buckets and keeps others plain.
    mixed = ticks.tick_streak_variation(spark, sf001, target_rows=1500)
    assert_same_rows(mixed, ticks.TICK_STREAK_VARIATION_SQL, sf001)


def test_validated_ticks_are_written_apart(spark, sf001):
    import os
    import tempfile

    from ratewise.sinks.tables import read_current
    from ratewise.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="validated-")
    raw = read_table(spark, sf001, "quote_ticks")
    counts = {r.reason: r.ticks for r in ticks.write_validated_ticks(raw, os.path.join(root, "ok"), os.path.join(root, "bad")).collect()}
    expected = {r.reason: r.n for r in ticks.tick_validation_quarantine(spark, sf001).groupBy("reason").count().withColumnRenamed("count", "n").collect()}
    usable = counts.pop("usable")
    assert counts == expected
    assert usable + sum(expected.values()) == raw.count()
    assert read_current(spark, os.path.join(root, "ok")).count() == usable
