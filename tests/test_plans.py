"""Plan shape: shuffles, joins, Python evaluation and pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ratewise.operators.overlay import last_wins
from ratewise.operators.streaks import streak_variation
from ratewise.operators.ticks import arrival_place, daily_bars, readable, with_instant
from ratewise.plans import board, quotes, rates, risk, series, ticks
from ratewise.sources.json_records import read_live_quote_payloads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


@pytest.fixture()
def no_aqe(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize(
    "job",
    [risk.risk_index_streak_variation, risk.streak_ids, rates.inflation_rolling_12m],
    ids=lambda f: f.__name__,
)
def test_series_jobs_without_dedup_shuffle_once_without_joins(no_aqe, sf001, job):
    plan = _plan(job(no_aqe, sf001))
    assert _exchanges(plan) == 1, plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        quotes.quote_streak_variation,
        quotes.quote_change_log,
        quotes.latest_per_series,
        quotes.ewma_quote_smoothing,
        rates.rolling_compound_calendar_12m,
        rates.rate_forecast,
    ],
    ids=lambda f: f.__name__,
)
def test_deduplicated_series_jobs_combine_before_the_shuffle(no_aqe, sf001, job):
    # One shuffle by (key, day) after a map-side combine, one by key over the
    # deduplicated rows; no join.
    plan = _plan(job(no_aqe, sf001))
    assert _exchanges(plan) == 2, plan
    assert "Join" not in plan
    assert re.search(r"(Hash|Sort|ObjectHash)Aggregate\(keys?=\[[^\]]*\], functions=\[partial_", plan), plan


def test_paged_series_shuffle_narrow_pages_and_then_observations(no_aqe, sf001):
    # Fetch times by page to find superseded fetches, which a broadcast drops, then observations by series.
    plan = _plan(series.series_streak_variation(no_aqe, sf001))
    assert _exchanges(plan) == 2, plan
    assert re.findall(r"(\w+Join)\b", plan) == ["BroadcastHashJoin"], plan
    assert re.search(r"Aggregate\(keys?=\[[^\]]*\], functions=\[partial_", plan), plan
    for line in plan.splitlines():
        assert "Aggregate" not in line or "results" not in line, plan


JOBS = [
    quotes.quote_streak_variation,
    quotes.all_types_gap,
    quotes.approx_variation_quantiles,
    rates.rolling_compound_calendar_12m,
    risk.streak_values,
    series.resolve_series,
    series.spliced_series_history,
    board.latest_value_board,
    board.board_as_of_history,
    ticks.quote_daily_bars,
    ticks.tick_streak_variation,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(no_aqe, sf001, job):
    plan = _plan(job(no_aqe, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_reach_the_scan(no_aqe, sf001):
    plan = _plan(quotes.exchange_rate_gap(no_aqe, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(casa, \[blue,oficial\]\)", plan)
    plan = _plan(risk.latest_overall(no_aqe, sf001))
    assert "EqualTo(serie,riesgo_pais)" in plan


def test_streaks_ignore_input_partitioning(spark):
    import random

    rnd = random.Random(3)
    rows = [(k % 5, i, rnd.choice([None, 1.0, 1.0, 2.0, 0.0])) for k in range(5) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, i long, v double")
    one = streak_variation(df.coalesce(1), "v", ["i"], ["k"], output="x")
    many = streak_variation(df.repartition(13, F.rand(7)), "v", ["i"], ["k"], output="x")
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def _made_up_ticks(spark):
    return spark.range(3).selectExpr(
        "id AS tick_id", "'blue' AS casa", "1.0D AS compra", "2.0D AS venta", "concat('2024-03-04T13:00:0', id, 'Z') AS fechaActualizacion"
    )


def test_instants_are_parsed_once_however_often_they_are_used(spark):
    bars = daily_bars(readable(with_instant(_made_up_ticks(spark))))
    assert bars._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_the_current_quote_is_found_without_sorting_ticks(no_aqe):
    placed = readable(with_instant(_made_up_ticks(no_aqe))).withColumn("_place", arrival_place())
    current = last_wins(placed, ["casa"], ["_place"], ["tick_id", "instant", "compra", "venta"])
    assert "Sort" not in _plan(current)
    assert [r.tick_id for r in current.collect()] == [2]


def test_payloads_are_parsed_once(spark, tmp_path):
    (tmp_path / "quotes.json").write_text('[{"casa": "blue", "venta": 2.0}]')  # made up for the test
    quotes_read = read_live_quote_payloads(spark, str(tmp_path / "quotes.json"))
    assert quotes_read._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r.tick_id, r.casa) for r in quotes_read.collect()] == [(0, "blue")]
