"""Streaming jobs over a few landed tick files, checked against direct computations.

All ticks here are made up for the tests, with odd rows: a NULL type, an
unreadable instant, a NULL price, a late tick and a repeated price.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ratewise.sinks import tables
from ratewise.streaming import pages as page_jobs
from ratewise.streaming import ticks as tick_jobs
from ratewise.sources.json_records import PAGE_SCHEMA
from ratewise.streaming.runner import TICK_SCHEMA, run_until_caught_up

UTC = dt.timezone.utc

BATCHES = [
    [
        (1, "oficial", 98.0, 100.0, "2024-03-04T13:00:00Z"),
        (2, "blue", 120.0, 125.0, "2024-03-04T13:05:00.250Z"),
        (3, "oficial", 98.0, 100.0, "2024-03-04T14:00:00Z"),
        (4, None, 1.0, 2.0, "2024-03-04T14:10:00Z"),
    ],
    [
        (5, "oficial", 99.0, 101.0, "2024-03-05T02:30:00Z"),  # still 2024-03-04 at -03:00
        (6, "blue", 121.0, None, "2024-03-05T13:00:00Z"),
        (7, "oficial", 97.0, 99.0, "N/A"),
    ],
    [
        (8, "oficial", 95.0, 97.0, "2024-03-04T09:00:00-03:00"),  # late: the earliest instant of its day
        (9, "blue", 122.0, 126.0, "2024-03-05T15:00:00Z"),
        (10, "oficial", 99.0, 101.0, "2024-03-05T16:00:00Z"),
    ],
]


def _land(spark, landing: str, which=range(len(BATCHES))) -> None:
    for i in which:
        data = [(t, c, b, s, f, "USD", dt.datetime(2024, 3, 6, tzinfo=UTC)) for t, c, b, s, f in BATCHES[i]]
        _land_file(spark, landing, i, data, TICK_SCHEMA)


# Page id, series, hour of the fetch, and its values by day; None stands for a page without results.
FETCHES = [
    [(1, 7, 1, {"2024-01-02": 1.0, "2024-01-03": 2.0}), (2, 8, 1, {"2024-01-02": 5.0})],
    [(3, 7, 2, None), (4, 9, 2, {})],
    [(5, 7, 3, {"2024-01-02": 1.5})],
]


def _land_pages(spark, landing: str, which=range(len(FETCHES))) -> None:
    for i in which:
        data = [
            (page, series, 0, dt.datetime(2024, 3, 6, hour, tzinfo=UTC), None if found is None else [(series, list(found.items()))])
            for page, series, hour, found in FETCHES[i]
        ]
        _land_file(spark, landing, i, [dict(zip(PAGE_FIELDS, row)) for row in data], PAGE_SCHEMA)


PAGE_FIELDS = ("page_id", "idVariable", "page_offset", "fetched_at", "results")


def _land_file(spark, landing: str, i: int, data: list, schema) -> None:
    os.makedirs(landing, exist_ok=True)
    staging = f"{landing}-staging-{i}"
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(staging)
    (name,) = [n for n in os.listdir(staging) if n.endswith(".parquet")]
    target = os.path.join(landing, f"slice-{i}.parquet")
    os.replace(os.path.join(staging, name), target)
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _landed(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    _land(spark, landing)
    return root, landing


def test_overlay_keeps_largest_tick_per_type_and_day(spark):
    root, landing = _landed(spark)
    run_until_caught_up(
        tick_jobs.overlay_stream(spark, landing, f"{root}/t", f"{root}/aside", f"{root}/cp")
    )
    got = {(r.casa, str(r.fecha)): (r.tick_id, r.venta) for r in tick_jobs.read_overlay(spark, f"{root}/t").collect()}
    assert got == {
        ("oficial", "2024-03-04"): (8, 97.0),
        ("blue", "2024-03-04"): (2, 125.0),
        ("oficial", "2024-03-05"): (10, 101.0),
        ("blue", "2024-03-05"): (9, 126.0),
    }


def test_latest_ignores_late_ticks(spark):
    root, landing = _landed(spark)
    run_until_caught_up(tick_jobs.latest_stream(spark, landing, f"{root}/t", f"{root}/cp"))
    got = {r.casa: r.tick_id for r in tick_jobs.read_current(spark, f"{root}/t").collect()}
    assert got == {"oficial": 10, "blue": 9}


def test_daily_bars_revise_for_late_ticks(spark):
    root, landing = _landed(spark)
    run_until_caught_up(tick_jobs.daily_bars_stream(spark, landing, f"{root}/t", f"{root}/cp"))
    got = {(r.casa, str(r.fecha)): (r.open, r.high, r.low, r.close, r.ticks) for r in tick_jobs.read_bars(spark, f"{root}/t").collect()}
    assert got == {
        ("oficial", "2024-03-04"): (97.0, 101.0, 97.0, 101.0, 4),
        ("blue", "2024-03-04"): (125.0, 125.0, 125.0, 125.0, 1),
        ("oficial", "2024-03-05"): (101.0, 101.0, 101.0, 101.0, 1),
        ("blue", "2024-03-05"): (126.0, 126.0, 126.0, 126.0, 1),
    }


def test_change_events_in_tick_order(spark):
    root, landing = _landed(spark)
    run_until_caught_up(
        tick_jobs.change_events_stream(spark, landing, f"{root}/ev", f"{root}/state", f"{root}/cp")
    )
    got = sorted((r.tick_id, r.casa, r.venta, r.previous_venta) for r in tick_jobs.read_events(spark, f"{root}/ev").collect())
    assert got == [
        (1, "oficial", 100.0, None),
        (2, "blue", 125.0, None),
        (5, "oficial", 101.0, 100.0),
        (7, "oficial", 99.0, 101.0),
        (8, "oficial", 97.0, 99.0),
        (9, "blue", 126.0, 125.0),
        (10, "oficial", 101.0, 97.0),
    ]


def test_change_events_resume_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    _land(spark, landing, which=[0, 1])
    args = (spark, landing, f"{root}/ev", f"{root}/state", f"{root}/cp")
    run_until_caught_up(tick_jobs.change_events_stream(*args))
    _land(spark, landing, which=[2])
    run_until_caught_up(tick_jobs.change_events_stream(*args))
    got = sorted(r.tick_id for r in tick_jobs.read_events(spark, f"{root}/ev").collect())
    assert got == [1, 2, 5, 7, 8, 9, 10]


def _page_observations(spark, path):
    return sorted((r.idVariable, r.fecha, r.valor) for r in page_jobs.stored_observations(spark, path).collect())


def test_a_page_without_results_fails_reads_until_it_is_fetched_again(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    args = (spark, f"{root}/landing", f"{root}/t", f"{root}/cp")
    _land_pages(spark, f"{root}/landing", which=[0, 1])
    run_until_caught_up(page_jobs.page_ingest_stream(*args))
    with pytest.raises(Exception, match="page without results"):
        _page_observations(spark, f"{root}/t")
    _land_pages(spark, f"{root}/landing", which=[2])
    run_until_caught_up(page_jobs.page_ingest_stream(*args))
    assert _page_observations(spark, f"{root}/t") == [(7, "2024-01-02", 1.5), (8, "2024-01-02", 5.0)]


@pytest.mark.parametrize("job", ["overlay", "bars", "quotes", "pages", "revisions"])
def test_a_stop_before_publishing_changes_nothing(spark, monkeypatch, job):
    def start(root):
        landing, table, checkpoint = f"{root}/landing", f"{root}/t", f"{root}/cp"
        return {
            "overlay": lambda: tick_jobs.overlay_stream(spark, landing, table, f"{root}/aside", checkpoint),
            "bars": lambda: tick_jobs.daily_bars_stream(spark, landing, table, checkpoint),
            "quotes": lambda: tick_jobs.upsert_snapshots_stream(spark, landing, table, f"{root}/aside", checkpoint),
            "pages": lambda: page_jobs.page_ingest_stream(spark, landing, table, checkpoint),
            "revisions": lambda: page_jobs.revision_merge_stream(spark, landing, table, checkpoint),
        }[job]()

    read = {
        "overlay": tick_jobs.read_overlay,
        "bars": tick_jobs.read_bars,
        "quotes": tick_jobs.read_raw_quotes,
        "pages": page_jobs.stored_observations,
        "revisions": page_jobs.read_revised,
    }[job]
    rows = lambda root: sorted(map(repr, read(spark, f"{root}/t").collect()))
    land = _land_pages if job in ("pages", "revisions") else _land
    whole, stopped = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    land(spark, f"{whole}/landing")
    run_until_caught_up(start(whole))

    land(spark, f"{stopped}/landing", which=[0])
    run_until_caught_up(start(stopped))
    before = rows(stopped)
    land(spark, f"{stopped}/landing", which=[1, 2])
    with monkeypatch.context() as patched:

        def stop(*_):
            raise RuntimeError("stopped")

        patched.setattr(tables, "_publish", stop)
        with pytest.raises(Exception, match="stopped"):
            run_until_caught_up(start(stopped))
    assert rows(stopped) == before
    run_until_caught_up(start(stopped))
    assert rows(stopped) == rows(whole)


def test_a_batch_of_snapshots_stores_one_record_per_type_and_day(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    _land(spark, f"{root}/landing", which=[0])
    run_until_caught_up(tick_jobs.upsert_snapshots_stream(spark, f"{root}/landing", f"{root}/t", f"{root}/aside", f"{root}/cp"))
    stored = spark.read.parquet(f"{root}/t/version=0").select("casa", "fecha", "venta").collect()
    assert sorted(map(repr, map(tuple, stored))) == [
        "('blue', '2024-03-04', 125.0)",
        "('oficial', '2024-03-04', 100.0)",
        "(None, '2024-03-04', 2.0)",
    ]
