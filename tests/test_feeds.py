"""Payloads, vintages, as-of gaps, real prices and changing tables, on hand-written rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ratewise.plans import board, ingest, rates, series, ticks
from ratewise.sinks.tables import ChangingTable
from ratewise.sources.json_records import PAGE_SCHEMA, read_catalog_document, read_quote_history_payloads
from ratewise.streaming import ticks as tick_jobs
from ratewise.streaming.runner import TICK_SCHEMA, run_until_caught_up
from tests.conftest import assert_same_rows
from tests.test_streaming import _land, _land_file

CASES = [
    ("gap", ticks.intraday_gap_as_of, ticks.INTRADAY_GAP_AS_OF_SQL),
    ("gap in buckets", lambda s, d: ticks.intraday_gap_as_of(s, d, target_rows=5000), ticks.INTRADAY_GAP_AS_OF_SQL),
    ("vintages", series.observation_vintages, series.OBSERVATION_VINTAGES_SQL),
    ("real prices", rates.real_price_history, rates.REAL_PRICE_HISTORY_SQL),
    ("panel", board.monthly_indicator_panel, board.MONTHLY_INDICATOR_PANEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


GOOD = [{"casa": "blue", "venta": 10, "fecha": "2024-01-02"}]
BAD = {
    "error answer": '{"error": "rate limit"}',
    "single object": json.dumps(GOOD[0]),
    "empty file": "",
    "text after the array": json.dumps(GOOD) + " <html>",
    "two arrays": json.dumps(GOOD) * 2,
    "no record": '[{"casa": "blue"}, null]',
    "cut short": json.dumps(GOOD)[:-3],
    "null": "null",
}


@pytest.mark.parametrize("text", BAD.values(), ids=BAD)
def test_a_malformed_payload_fails(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(json.dumps(GOOD))
    (tmp_path / "b.json").write_text(text)
    with pytest.raises(Exception, match="(?i)payload|malformed"):
        read_quote_history_payloads(spark, str(tmp_path)).collect()


def test_empty_arrays_and_white_space_are_fine(spark, tmp_path):
    (tmp_path / "a.json").write_text(" \n[]\n")
    (tmp_path / "b c.json").write_text("\t" + json.dumps(GOOD) + "\n")
    assert [(r.seq, r.venta) for r in read_quote_history_payloads(spark, str(tmp_path)).collect()] == [(1 << 32, 10.0)]


def test_payloads_give_one_table_however_they_are_cut(spark, tmp_path):
    history = [("blue", 10, "2024-01-02"), ("blue", 11, "2024-01-02"), ("blue", 12, "2024-01-03"), ("blue", None, "2024-01-03")]
    live = [("blue", 20, "2024-01-05T02:30:00Z"), ("blue", 21, "2024-01-04T18:00:00Z"), ("blue", 22, "N/A")]
    tables = []
    for size in (1, 3, 9):
        root = tmp_path / str(size)
        for feed, rows, day in (("history", history, "fecha"), ("live", live, "fechaActualizacion")):
            (root / feed).mkdir(parents=True)
            for i in range(0, len(rows), size):
                records = [{"casa": c, "venta": v, day: d} for c, v, d in rows[i : i + size]]
                (root / feed / f"{i:03}.json").write_text(json.dumps(records))
        table = ingest.payload_quote_ingest(spark, f"{root}/history", f"{root}/live")
        tables.append(sorted((r.fecha, r.venta) for r in table.collect()))
    assert tables == [[("2024-01-02", 11.0), ("2024-01-03", None), ("2024-01-04", 21.0)]] * 3


def test_a_catalog_answer_without_results_fails(spark, tmp_path):
    (tmp_path / "catalog.json").write_text('{"status": 500}')
    with pytest.raises(Exception, match="without results"):
        read_catalog_document(spark, str(tmp_path / "catalog.json")).collect()


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("target_rows", [2, 3, 100])
def test_the_official_price_in_force(spark, tmp_path, target_rows):
    rows = [
        (1, "blue", 90.0, "2024-03-04T12:00:00Z"),  # before any official price
        (2, "oficial", 100.0, "2024-03-04T13:00:00Z"),
        (3, "blue", 110.0, "2024-03-04T13:00:00Z"),  # at the same instant
        (4, "blue", 120.0, "2024-03-07T13:00:00Z"),  # days later
        (5, "oficial", 80.0, "2024-03-04T13:00:00Z"),  # as late as tick 2, and counts for it
        (6, "oficial", None, "2024-03-08T13:00:00Z"),
        (7, "Oficial", 120.0, "2024-03-08T10:00:01-03:00"),  # a missing price is kept
        (8, "oficial", 60.0, "2024-03-06T00:00:00Z"),  # arrives late
        (9, "blue", 120.0, "N/A"),
        (10, None, 120.0, "2024-03-08T13:00:00Z"),
    ]
    _write(spark, tmp_path, "quote_ticks", rows, "tick_id long, casa string, venta double, fechaActualizacion string")
    found = {r.tick_id: (r.dolar_oficial, r.brecha_pct) for r in ticks.intraday_gap_as_of(spark, str(tmp_path), target_rows).collect()}
    assert found == {1: (None, None), 3: (80.0, 37.5), 4: (60.0, 100.0), 7: (None, None)}


FETCHES = [  # hour, page id and observations; None stands for a failed fetch
    (1, 1, [("a", 1.0), ("b", 2.0), ("b", 3.0), ("c", None)]),
    (2, 2, None),
    (3, 3, [("a", 1.0), ("c", None)]),
    (4, 4, [("a", 5.0), ("b", 3.0), (None, 9.0)]),
    (4, 5, [("a", 5.0), ("b", 3.0), ("c", 7.0)]),
]


def _land_fetches(spark, folder):
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    rows = [(page, 7, 0, at(hour), None if found is None else [(7, found)]) for hour, page, found in FETCHES]
    _write(spark, folder, "series_pages", rows, PAGE_SCHEMA)


def test_vintages_tell_what_was_known_when(spark, tmp_path):
    _land_fetches(spark, tmp_path)
    versions = series.observation_vintages(spark, str(tmp_path)).collect()
    found = sorted((r.fecha, r.page_id, r.valor, r.known_from.hour, r.known_to and r.known_to.hour) for r in versions)
    assert found == [
        ("a", 1, 1.0, 1, 4),
        ("a", 4, 5.0, 4, None),
        ("b", 1, 3.0, 1, 3),
        ("b", 4, 3.0, 4, None),
        ("c", 1, None, 1, 4),
        ("c", 5, 7.0, 4, None),
    ]


def test_revisions_take_the_last_element_of_a_repeated_date(spark, tmp_path):
    _land_fetches(spark, tmp_path)
    report = series.page_revisions_report(spark, str(tmp_path)).collect()
    assert sorted((r.fecha, r.old_valor, r.new_valor) for r in report) == [("a", 1.0, 5.0), ("c", None, 7.0)]


def test_prices_in_money_of_the_latest_month(spark, tmp_path):
    months = [
        (0, "ipc_nacional", "2024-01-31", 50.0),
        (1, "ipc_nacional", "2024-02-29", 99.0),
        (2, "ipc_nacional", "2024-02-29", 10.0),  # delivered again
        (3, "ipc_nacional", "2024-04-30", 100.0),  # March is missing
        (4, "ipc_region_1", "2024-05-31", 900.0),
    ]
    _write(spark, tmp_path, "monthly_rates", months, "pos long, serie string, fecha string, valor double")
    days = ["2023-12-29", "2024-01-02", "2024-02-01", "2024-03-01", "2024-04-30", "2025-01-01"]
    rows = [(i, "blue", 1.0, 10.0, day) for i, day in enumerate(days)] + [(9, "blue", 1.0, None, "2024-01-03")]
    _write(spark, tmp_path, "quote_history", rows, "seq long, casa string, compra double, venta double, fecha string")
    found = {str(r.fecha): r.precio_real for r in rates.real_price_history(spark, str(tmp_path)).collect()}
    expected = dict(zip(days, [None, 22.0, 20.0, 20.0, 10.0, 10.0])) | {"2024-01-03": None}
    assert {d: v and round(v, 9) for d, v in found.items()} == expected
    spark.createDataFrame([(5, "ipc_nacional", "2024-01-15", -100.0)], "pos long, serie string, fecha string, valor double").write.mode("append").parquet(f"{tmp_path}/monthly_rates.parquet")
    with pytest.raises(Exception, match="rate of -100"):
        rates.real_price_history(spark, str(tmp_path)).collect()
    rolled = {str(r.fecha): r.compounded_12m_pct for r in rates.rolling_compound_calendar_12m(spark, str(tmp_path)).collect()}
    assert rolled["2024-01-15"] == rolled["2024-02-29"] == -100.0


def test_small_changes_merge_and_old_files_go(spark, tmp_path):
    from ratewise.operators.overlay import last_wins

    path = str(tmp_path / "t")
    newest = lambda rows: last_wins(rows, ["key"], ["at"], ["at", "value"])
    table = ChangingTable(spark, path, "key long, at long, value string", newest, cluster="key", merge_after=3)
    stored = lambda: sorted(name for name in os.listdir(path) if name.startswith("version="))
    for batch in range(8):
        table.apply(spark.createDataFrame([(0, batch, f"v{batch}"), (batch, batch, "own")][: 1 + batch % 2], "key long, at long, value string"))
        rows = {r.key: r.value for r in table.read().collect()}
        assert rows == {0: f"v{batch}"} | {b: "own" for b in range(1, batch + 1, 2)}
    # The first merge's inputs went at the second one; its own are kept for readers.
    assert not {"version=0", "version=1", "version=2", "version=3"} & set(stored()) and "version=4" in stored()
    table.apply(spark.createDataFrame([(0, 2, "v2")], "key long, at long, value string"))  # replayed
    assert {r.key: r.value for r in table.read().collect()} == rows


def test_the_variation_mart_follows_late_and_replayed_snapshots(spark, tmp_path):
    history = [(0, "oficial", 1.0, 90.0, "2024-03-01"), (1, "oficial", 1.0, 90.0, "2024-03-06"), (2, "mep", 1.0, 5.0, "2024-03-01"), (3, None, 1.0, 5.0, "2024-03-01")]
    table = spark.createDataFrame(history, "seq long, casa string, compra double, venta double, fecha string")
    quotes, mart = f"{tmp_path}/quotes", f"{tmp_path}/mart"
    tick_jobs.seed_quote_table(table, quotes)
    tick_jobs.seed_variation_mart(spark, quotes, mart)
    read = lambda: sorted((r.tipo_dolar, r.fecha.day, r.precio_venta, r[3]) for r in tick_jobs.read_variation_mart(spark, mart).collect())
    assert read() == [("mep", 1, 5.0, None), ("oficial", 1, 90.0, None), ("oficial", 6, 90.0, None)]
    _land(spark, f"{tmp_path}/landing")
    for checkpoint in ("a", "b"):  # the second run replays every batch
        args = (spark, f"{tmp_path}/landing", quotes, mart, f"{tmp_path}/aside-{checkpoint}", f"{tmp_path}/{checkpoint}")
        run_until_caught_up(tick_jobs.variation_mart_stream(*args))
        assert read() == [
            ("blue", 4, 125.0, None),
            ("blue", 5, 126.0, 0.8),
            ("mep", 1, 5.0, None),
            ("oficial", 1, 90.0, None),
            ("oficial", 4, 97.0, 7.78),
            ("oficial", 5, 101.0, 4.12),
            ("oficial", 6, 90.0, -10.89),
        ]


def test_a_snapshot_rewrites_the_variation_mart_from_its_day_on_only(spark, tmp_path):
    from ratewise.plans.marts import quote_variation
    from ratewise.plans.staging import stage_quotes

    # One series for each day and price that a snapshot may bring, so that one batch tries them all.
    prices = [None, 5.0, 5.0, None, None, 6.0, None, 6.0, 7.0, 7.0, None, 5.0]
    changes = [(f"{day} {price}", day, price) for day in range(1, 15) for price in (None, 5.0, 6.0)]
    history = [(i, casa, 1.0, p, f"2024-03-{i + 1:02}") for casa, _, _ in changes for i, p in enumerate(prices)]
    quotes, mart, landing = f"{tmp_path}/quotes", f"{tmp_path}/mart", f"{tmp_path}/landing"
    tick_jobs.seed_quote_table(spark.createDataFrame(history, "seq long, casa string, compra double, venta double, fecha string"), quotes)
    tick_jobs.seed_variation_mart(spark, quotes, mart)
    at = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    for batch, later in enumerate((0, 2)):
        data = [(100 * batch + i, casa, 1.0, price, f"2024-03-{day + later:02}T15:00:00Z", "USD", at) for i, (casa, day, price) in enumerate(changes)]
        _land_file(spark, landing, batch, data, TICK_SCHEMA)
    run_until_caught_up(tick_jobs.variation_mart_stream(spark, landing, quotes, mart, f"{tmp_path}/aside", f"{tmp_path}/checkpoint"))
    expected = quote_variation(stage_quotes(tick_jobs.raw_quotes_table(spark, quotes).read(), position=None))
    assert sorted(map(repr, tick_jobs.read_variation_mart(spark, mart).collect())) == sorted(map(repr, expected.collect()))
    written = spark.read.parquet(f"{mart}/version=2").groupBy("tipo_dolar").agg({"fecha": "min"}).collect()
    assert {(casa, first.day) for casa, first in written} == {(casa, day + 2) for casa, day, _ in changes}


def test_the_variation_mart_skips_stored_days_before_a_batch(spark, tmp_path, monkeypatch):
    from ratewise.plans.marts import quote_variation
    from ratewise.plans.staging import stage_quotes

    days = [dt.date(1900, 1, 1) + dt.timedelta(days=i) for i in range(45_000)]
    history = [(i, "blue", 1.0, float(i // 3), str(day)) for i, day in enumerate(days)]
    history += [(-1, None, 1.0, 2.0, "2023-01-01"), (-2, "blue", 1.0, 2.0, None), (-3, "blue", 1.0, 3.0, "+12000-01-01")]
    quotes, mart, landing = f"{tmp_path}/quotes", f"{tmp_path}/mart", f"{tmp_path}/landing"
    tick_jobs.seed_quote_table(spark.createDataFrame(history, "seq long, casa string, compra double, venta double, fecha string"), quotes)
    tick_jobs.seed_variation_mart(spark, quotes, mart)
    at = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    for batch, instant in enumerate(("2023-03-04T15:00:00Z", "N/A")):  # the second batch has no day at all
        _land_file(spark, landing, batch, [(batch, "blue", 1.0, 7.0, instant, "USD", at)], TICK_SCHEMA)
    scanned, read = [], ChangingTable.read

    def counted(table, within=None):
        if within is not None:
            rows = within(table.rows())
            scan = rows._jdf.queryExecution().executedPlan().toString()
            scanned.append("GreaterThanOrEqual(fecha,2023-03-04)" in scan)
        return read(table, within)

    monkeypatch.setattr(ChangingTable, "read", counted)
    run_until_caught_up(tick_jobs.variation_mart_stream(spark, landing, quotes, mart, f"{tmp_path}/aside", f"{tmp_path}/checkpoint"))
    assert scanned == [True, False]
    expected = quote_variation(stage_quotes(tick_jobs.raw_quotes_table(spark, quotes).read(), position=None))
    found = tick_jobs.read_variation_mart(spark, mart)
    assert found.count() == 45_001 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_pages_stay_where_they_are_while_superseded_ones_are_dropped(spark, tmp_path):
    from ratewise.plans.staging import flatten_pages

    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 7, 0, at(1), None), (2, 7, 0, at(2), [(7, [("a", 1.0)])]), (3, 7, 0, at(2), [(7, [("a", 2.0)])]), (4, 8, 0, at(1), [(8, [("b", 3.0)])])]
    _write(spark, tmp_path, "series_pages", rows, PAGE_SCHEMA)
    flat = flatten_pages(spark.read.parquet(f"{tmp_path}/series_pages.parquet"))
    # The first fetch of series 7 failed, which no longer matters.
    assert sorted((r.idVariable, r.fecha, r.valor) for r in flat.collect()) == [(7, "a", 2.0), (8, "b", 3.0)]
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and not [line for line in plan.splitlines() if "Aggregate" in line and "results" in line]
    executed = flat._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in executed and "SortMergeJoin" not in executed
