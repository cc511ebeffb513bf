"""Ingest jobs, the table sink and the refresh."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratewise.plans import ingest, refresh
from ratewise.sinks.tables import EmptyInputError, read_current, replace_table
from tests.conftest import assert_same_rows

CASES = [
    ("quote_ingest", ingest.quote_ingest, ingest.QUOTE_INGEST_SQL),
    ("snapshot_override_diff", ingest.snapshot_override_diff, ingest.SNAPSHOT_OVERRIDE_DIFF_SQL),
    ("monthly_rates_ingest", ingest.monthly_rates_ingest, ingest.MONTHLY_RATES_INGEST_SQL),
    ("risk_index_ingest", ingest.risk_index_ingest, ingest.RISK_INDEX_INGEST_SQL),
    ("catalog_series_ingest", ingest.catalog_series_ingest, ingest.CATALOG_SERIES_INGEST_SQL),
    ("replace_table_audit", ingest.replace_table_audit, ingest.REPLACE_TABLE_AUDIT_SQL),
    ("full_refresh", refresh.full_refresh, refresh.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_replace_refuses_empty_and_keeps_old_version(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    assert replace_table(spark.range(5), path) == 5
    with pytest.raises(EmptyInputError):
        replace_table(spark.range(0), path)
    assert read_current(spark, path).count() == 5
    assert replace_table(spark.range(3), path) == 3
    assert read_current(spark, path).count() == 3


def test_uncommitted_version_is_never_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    replace_table(spark.range(4), path)
    # A folder left by a stopped write: data files but no commit marker.
    spark.range(100).write.parquet(os.path.join(path, "version=7"))
    os.remove(os.path.join(path, "version=7", "_SUCCESS"))
    assert read_current(spark, path).count() == 4
    assert replace_table(spark.range(2), path) == 2
    assert read_current(spark, path).count() == 2


def test_replace_table_audit_reports_stored_count(spark, sf001):
    first = ingest.replace_table_audit(spark, sf001).collect()
    second = ingest.replace_table_audit(spark, sf001).collect()
    assert first == second and first[0].table_name == "stg_risk_index" and first[0].row_count > 0


def test_refresh_restart_gives_the_uninterrupted_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-")
    clean = {r.table_name: r.row_count for r in refresh.refresh(spark, sf001, os.path.join(root, "a")).collect()}
    assert list(clean) == list(refresh.JOB_ORDER)
    stopped = os.path.join(root, "b")
    refresh.refresh(spark, sf001, stopped, jobs=refresh.JOB_ORDER[:6])
    again = {r.table_name: r.row_count for r in refresh.refresh(spark, sf001, stopped).collect()}
    assert again == clean
    assert clean["latest_value_board"] <= 15


def test_ingest_reports_input_sizes(spark, sf001):
    from ratewise.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="ingest-")
    history = read_table(spark, sf001, "quote_history")
    ticks = read_table(spark, sf001, "quote_ticks")
    report = ingest.ingest_quotes(history, ticks, os.path.join(root, "t"), os.path.join(root, "q"))
    assert report["history_records"] == history.count()
    assert report["ticks"] == ticks.count()
    assert report["rows"] == read_current(spark, os.path.join(root, "t")).count()


def test_ingest_refuses_two_empty_inputs(spark, sf001):
    from ratewise.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="ingest-")
    history = read_table(spark, sf001, "quote_history").limit(0)
    ticks = read_table(spark, sf001, "quote_ticks").limit(0)
    with pytest.raises(EmptyInputError):
        ingest.ingest_quotes(history, ticks, os.path.join(root, "t"), os.path.join(root, "q"))


def test_catalog_ingest_without_rows_and_with_a_number_as_target(spark, tmp_path):
    from ratewise.plans.ingest import CATALOG_SERIES_SCHEMA, ingest_catalog_series
    from ratewise.sinks.tables import read_current
    from ratewise.sources.json_records import PAGE_SCHEMA

    # Made-up catalog of one series with one observation.
    catalog = spark.createDataFrame([(7, "Reservas", "x", 0)], "idVariable long, descripcion string, categoria string, catalog_pos long")
    pages = spark.createDataFrame([(1, 7, 0, None, [(7, [("2024-01-02", 5.0)])])], PAGE_SCHEMA)
    for text, rows in (("nothing like it", []), ("reservas", [(7, "2024-01-02", 5.0, "2024")])):
        targets = spark.createDataFrame([("2024", text)], "target string, search_text string")
        path = str(tmp_path / text.replace(" ", "-"))
        report = ingest_catalog_series(targets, catalog, pages, path).collect()
        assert [(r.target, r.row_count) for r in report] == [("2024", len(rows))]
        assert [tuple(r) for r in read_current(spark, path, CATALOG_SERIES_SCHEMA).collect()] == rows


def test_quote_payloads_without_positions_keep_their_order(spark, tmp_path):
    import json

    from ratewise.plans.staging import stage_quotes
    from ratewise.sources.json_records import read_live_quote_payloads, read_quote_history_payloads

    # Made-up payloads: a day delivered twice in one array, then again in a later one.
    record = lambda price, day: {"casa": "blue", "compra": 1, "venta": price, "fecha": day}
    (tmp_path / "a.json").write_text(json.dumps([record(10, "2024-01-02"), record(11.5, "2024-01-02"), record(20, "2024-01-03")]))
    (tmp_path / "b.json").write_text(json.dumps([record(21, "2024-01-03")]))
    staged = stage_quotes(read_quote_history_payloads(spark, str(tmp_path / "*.json"))).collect()
    assert sorted((str(r.fecha), r.precio_venta) for r in staged) == [("2024-01-02", 11.5), ("2024-01-03", 21.0)]
    (tmp_path / "live").mkdir()
    live = [{"casa": c, "venta": 5, "fechaActualizacion": "2024-01-02T15:00:00.000Z", "nombre": "?"} for c in ("blue", "oficial")]
    (tmp_path / "live" / "now.json").write_text(json.dumps(live))
    ticks = read_live_quote_payloads(spark, str(tmp_path / "live")).collect()
    assert [(r.tick_id, r.casa, r.venta) for r in ticks] == [(0, "blue", 5.0), (1, "oficial", 5.0)]
