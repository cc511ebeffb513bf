"""Operators on small hand-built tables, including odd rows (NULLs, zeros, repeats, gaps).

Every row in this module (quotes, catalog descriptions, rates) is made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from ratewise.functions import local_date, parse_instant
from ratewise.operators import catalog as cat
from ratewise.operators.compare import spread
from ratewise.operators.compounding import rolling_compound
from ratewise.operators.overlay import overlay
from ratewise.operators.smoothing import ewma
from ratewise.operators.streaks import mark_streaks, streak_variation


def _round_half_away(x: float, digits: int = 2) -> float:
    scaled = x * 10**digits
    return math.copysign(math.floor(abs(scaled) + 0.5), scaled) / 10**digits + 0.0


def streak_model(values):
    """Plain-Python statement of streaks: ids, previous streak value and variation."""
    ids, sid = [], 0
    for i, v in enumerate(values):
        prev = values[i - 1] if i else None
        if i == 0 or prev is None or (v is not None and v != prev):
            sid += 1
        ids.append(sid)
    minimum = {}
    for v, s in zip(values, ids):
        if v is not None:
            minimum[s] = min(minimum.get(s, v), v)
    out = []
    for v, s in zip(values, ids):
        base = minimum.get(s - 1) if s > 1 else None
        var = None if v is None or base is None or base == 0 else _round_half_away((v - base) / base * 100)
        out.append((s, base, var))
    return out


def _sequences():
    alphabet = [None, 0.0, 1.0, 2.0]
    for n in range(1, 7):
        yield from itertools.product(alphabet, repeat=n)


@pytest.fixture(scope="module")
def all_sequences(spark):
    rows = []
    for k, seq in enumerate(_sequences()):
        for i, v in enumerate(seq):
            # Dates with gaps: calendar gaps never break a streak.
            rows.append((k, dt.date(2024, 1, 1) + dt.timedelta(days=3 * i + (i % 2)), i, v))
    return spark.createDataFrame(rows, "k long, fecha date, i long, v double")


@pytest.mark.parametrize("block", [None, 1, 2, 3], ids=["plain", "block1", "block2", "block3"])
def test_streaks_match_model_on_every_short_sequence(spark, all_sequences, block):
    blk = None if block is None else F.floor(F.col("i") / block)
    got = mark_streaks(all_sequences, "v", ["fecha"], ["k"], block=blk)
    got = streak_variation(all_sequences, "v", ["fecha"], ["k"], output="var", block=blk).join(
        got.select("k", "i", "streak_id", "previous_value"), ["k", "i"]
    )
    rows = {(r.k, r.i): (r.streak_id, r.previous_value, r.var) for r in got.collect()}
    for k, seq in enumerate(_sequences()):
        for i, expected in enumerate(streak_model(list(seq))):
            assert rows[(k, i)] == expected, (seq, i, rows[(k, i)], expected)


WORKED = {
    "flat runs": ([100, 100, 110, 110, 110, 100], [1, 1, 2, 2, 2, 3], [None, None, 10.0, 10.0, 10.0, -9.09]),
    "one row": ([100], [1], [None]),
    "zero base": ([5, 0, 0, 4], [1, 2, 2, 3], [None, -100.0, -100.0, None]),
    "negative base": ([-10, -5], [1, 2], [None, -50.0]),
    "integers": ([1500, 1500, 1450], [1, 1, 2], [None, None, -3.33]),
    "tiny move": ([100000, 99999], [1, 2], [None, 0.0]),
    "one null": ([100, 110, None, 121], [1, 2, 2, 3], [None, 10.0, None, 10.0]),
    "null between equals": ([121, None, 121], [1, 1, 2], [None, None, 0.0]),
    "two nulls": ([110, 121, None, None, 130], [1, 2, 2, 3, 4], [None, 10.0, None, None, None]),
    "leading null": ([None, 100, 110], [1, 2, 3], [None, None, 10.0]),
}


def test_worked_streak_cases(spark):
    rows = []
    for name, (values, _, _) in WORKED.items():
        for i, v in enumerate(values):
            rows.append((name, dt.date(2024, 3, 1) + dt.timedelta(days=2 * i), None if v is None else float(v)))
    df = spark.createDataFrame(rows, "key string, fecha date, v double")
    marked = mark_streaks(df, "v", ["fecha"], ["key"])
    varied = streak_variation(df, "v", ["fecha"], ["key"], output="var")
    ids = {}
    for r in marked.orderBy("key", "fecha").collect():
        ids.setdefault(r.key, []).append(r.streak_id)
    vars_ = {}
    for r in varied.orderBy("key", "fecha").collect():
        vars_.setdefault(r.key, []).append(r.var)
    for name, (_, want_ids, want_vars) in WORKED.items():
        assert ids[name] == want_ids, name
        assert vars_[name] == want_vars, name


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_date_ignores_session_zone(spark, zone):
    cases = [
        ("2024-03-05T02:59:59.000Z", dt.date(2024, 3, 4)),
        ("2024-03-05T03:00:00.000Z", dt.date(2024, 3, 5)),
        ("2024-01-01T01:30:00.000Z", dt.date(2023, 12, 31)),
        ("2024-03-04T23:30:00-03:00", dt.date(2024, 3, 4)),
        ("2008-01-15T02:30:00.000Z", dt.date(2008, 1, 14)),
        # Unreadable: no zone, impossible day, hour 24, not a date.
        ("2024-03-04T23:30:00", None),
        ("2025-02-30T10:00:00Z", None),
        ("2024-03-04T24:00:00Z", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
        got = [r.d for r in df.select(local_date(parse_instant("s")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [d for _, d in cases]


def test_overlay_cases(spark):
    # (case, layer, position, venta)
    history = [("history only", 1, 100.0), ("snapshot wins", 2, 105.0), ("repeat in history", 3, 101.0),
               ("repeat in history", 4, 99.0), ("repeat in snapshot", 5, 100.0), ("null overwrites", 6, 100.0)]
    snapshot = [("snapshot only", 10, 120.0), ("snapshot wins", 11, 110.0), ("repeat in snapshot", 12, 112.0),
                ("repeat in snapshot", 13, 111.0), ("null overwrites", 14, None)]
    h = spark.createDataFrame(history, "casa string, pos long, venta double")
    s = spark.createDataFrame(snapshot, "casa string, pos long, venta double")
    got = {r.casa: r.venta for r in overlay([h, s], ["casa"], "pos", ["venta"]).collect()}
    assert got == {
        "history only": 100.0,
        "snapshot only": 120.0,
        "snapshot wins": 110.0,
        "repeat in history": 99.0,
        "repeat in snapshot": 111.0,
        "null overwrites": None,
    }


def test_series_resolution_cases(spark):
    catalog = spark.createDataFrame(
        [(7, "Foreign Reserves (old)", 0), (9, "FOREIGN RESERVES", 1), (1, "Foreign reserves, provisional", 2),
         (4, "Foreign reserves, draft", 3), (5, "Monetary base", 4), (6, "Policy rate A", 5), (8, "Policy rate B", 6),
         (10, None, 7)],
        "idVariable long, descripcion string, catalog_pos long",
    )
    observations = spark.createDataFrame(
        [(7, "2019-12-31", 1.0), (9, "2024-03-01", 2.0), (1, "2024-03-01", None), (1, "2002-12-31", 3.0)],
        "idVariable long, fecha string, valor double",
    )
    targets = spark.createDataFrame(
        [("reserves", "foreign reserves"), ("base", "monetary"), ("rate", "policy rate"), ("exports", "exports"), ("pct", "%")],
        "target string, search_text string",
    )
    for limit in (100_000, 0):  # broadcast search, then the fragment equi-join
        matches = cat.search_catalog(targets, catalog, max_broadcast_rows=limit)
        got = {r.target: (r.status, r.idVariable, r.candidates) for r in cat.resolve(targets, matches, cat.series_stats(observations)).collect()}
        assert got == {
            "reserves": ("resolved", 9, 4),
            "base": ("resolved", 5, 1),
            "rate": ("no_data", None, 2),
            "exports": ("no_match", None, 0),
            "pct": ("no_match", None, 0),
        }, limit


def test_fragment_search_equals_broadcast_search(spark, sf001):
    from ratewise.sources.tables import read_table

    targets = read_table(spark, sf001, "search_targets")
    catalog = read_table(spark, sf001, "series_catalog")
    a = sorted(map(tuple, cat.search_catalog(targets, catalog).select("target", "idVariable").collect()))
    b = sorted(map(tuple, cat.search_catalog(targets, catalog, max_broadcast_rows=0).select("target", "idVariable").collect()))
    assert a == b and a


def test_rolling_compound_cases(spark):
    months = [dt.date(2014, m, 28) for m in range(1, 13)] + [dt.date(2015, 1, 31)]
    rows = [(i, "s", d, 1.0) for i, d in enumerate(months)]
    rows += [(13, "s", dt.date(2015, 2, 28), 10.0), (14, "s", dt.date(2015, 4, 30), -0.5)]
    df = spark.createDataFrame(rows, "pos long, serie string, fecha date, r double")
    got = {r.fecha: r.c for r in rolling_compound(df, "r", ["fecha", "pos"], ["serie"], output="c").collect()}
    assert got[dt.date(2014, 1, 28)] == 1.0
    assert got[dt.date(2014, 2, 28)] == 2.01
    assert got[dt.date(2014, 12, 28)] == 12.68
    assert got[dt.date(2015, 1, 31)] == 12.68
    assert got[dt.date(2015, 2, 28)] == 22.72
    assert got[dt.date(2015, 4, 30)] == 20.9


def test_rate_of_minus_100_fails(spark):
    df = spark.createDataFrame([(0, "s", dt.date(2020, 1, 31), -100.0)], "pos long, serie string, fecha date, r double")
    with pytest.raises(Exception):
        rolling_compound(df, "r", ["fecha", "pos"], ["serie"]).collect()


def test_spread_cases(spark):
    rows = [
        (1, "oficial", 800.0), (1, "blue", 1000.0),
        (2, "oficial", 900.0), (2, "blue", 880.0),
        (3, "oficial", 0.0), (3, "blue", 1000.0),
        (4, "oficial", 800.0), (4, "blue", None),
        (5, "oficial", 800.0),
        (6, "blue", 1000.0),
    ]
    df = spark.createDataFrame(rows, "d long, t string, v double")
    got = {r.d: r.gap for r in spread(df, "t", "oficial", "blue", "v", "d", "o", "b", "gap").collect()}
    assert got == {1: 25.0, 2: -2.22, 3: None, 4: None}


def test_ewma_matches_recurrence(spark):
    import random

    rnd = random.Random(7)
    rows, expected = [], {}
    for k, n in enumerate([1, 5, 400, 2600]):
        s = None
        for i in range(n):
            v = None if rnd.random() < 0.1 else round(rnd.uniform(50, 150), 2)
            if v is not None:
                s = v if s is None else 0.2 * v + 0.8 * s
            rows.append((k, i, v))
            expected[(k, i)] = s
    df = spark.createDataFrame(rows, "k long, i long, v double")
    got = {(r.k, r.i): r.s for r in ewma(df, "v", ["i"], ["k"], alpha=0.2, output="s").collect()}
    for key, want in expected.items():
        have = got[key]
        assert (want is None and have is None) or abs(have - want) <= 1e-9 * max(1.0, abs(want)), (key, have, want)


def _board(spark, quote_rows, reserves_rows):
    from ratewise.operators.board import indicator_board
    from ratewise.plans.board import headline_series

    risk = spark.createDataFrame(
        [(1, "riesgo_pais", dt.date(2024, 3, 1), 1500, None)],
        "pos long, serie string, fecha date, riesgo_pais long, variacion_desde_ultimo_cambio_pct double",
    )
    inflation = spark.createDataFrame(
        [(1, "ipc_nacional", dt.date(2024, 2, 29), 2.5, 250.0)],
        "pos long, serie string, fecha date, inflacion_mensual_pct double, inflacion_acumulada_12m_pct double",
    )
    reserves = spark.createDataFrame(
        reserves_rows, "idVariable long, page_offset long, item long, fecha date, valor double, variacion_desde_ultimo_cambio_pct double"
    )
    quotes = spark.createDataFrame(
        quote_rows, "fecha date, tipo_dolar string, precio_venta double, variacion_desde_ultimo_cambio_pct double"
    )
    rows = indicator_board(headline_series(risk, inflation, reserves, quotes)).collect()
    return {r.indicador: (r.fecha, r.valor) for r in rows}


def test_board_cases(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    all_types = [(d1, t, 100.0, None) for t in ("oficial", "blue", "contadoconliqui", "bolsa", "mayorista")]
    reserves = [(1, 0, 0, d1, 27000.0, None), (1, 0, 1, d2, 27100.0, 0.37)]
    board = _board(spark, all_types, reserves)
    assert len(board) == 15
    # A quote that never changed keeps its variation row, with a NULL value.
    assert board["dolar_oficial_variacion_pct"] == (d1, None)
    # Each series has its own newest date.
    assert board["reservas_millones_usd"] == (d2, 27100.0)
    assert board["riesgo_pais"] == (d1, 1500.0)

    no_bolsa = [r for r in all_types if r[1] != "bolsa"]
    assert len(_board(spark, no_bolsa, reserves)) == 13
    assert len(_board(spark, all_types, [])) == 13
    extra = all_types + [(d1, "tarjeta", 200.0, None)]
    assert len(_board(spark, extra, reserves)) == 15

    # The newest price is NULL: no fallback to an older price.
    null_newest = all_types + [(d2, "oficial", None, None)]
    assert _board(spark, null_newest, reserves)["dolar_oficial_precio"] == (d2, None)


def test_blocked_streaks_match_model_on_long_random_sequences(spark):
    import random

    rnd = random.Random(11)
    rows, seqs = [], []
    for k in range(60):
        n = rnd.randint(1, 60)
        seq = [rnd.choice([None, 0.0, 1.0, 1.0, 2.0, 3.0]) for _ in range(n)]
        # Random bucket edges that only ever move forward.
        edges, b = [], 0
        for _ in range(n):
            b += rnd.random() < 0.3
            edges.append(b)
        seqs.append(seq)
        rows += [(k, i, v, e) for i, (v, e) in enumerate(zip(seq, edges))]
    df = spark.createDataFrame(rows, "k long, i long, v double, b long")
    got = mark_streaks(df, "v", ["i"], ["k"], block=F.col("b"))
    got = streak_variation(df, "v", ["i"], ["k"], output="var", block=F.col("b")).join(
        got.select("k", "i", "streak_id", "previous_value"), ["k", "i"]
    )
    have = {(r.k, r.i): (r.streak_id, r.previous_value, r.var) for r in got.collect()}
    for k, seq in enumerate(seqs):
        for i, expected in enumerate(streak_model(seq)):
            assert have[(k, i)] == expected, (k, i)


def test_day_buckets_split_a_flood_of_repeated_days(spark):
    import random

    from ratewise.operators.streaks import mark_sized_streaks

    rnd = random.Random(5)
    rows, seq = [], []
    pos = 0
    for day in range(6):
        # Made-up feed: day 2 is delivered 300 times over.
        for _ in range(300 if day == 2 else 3):
            v = rnd.choice([None, 1.0, 1.0, 2.0, 0.0])
            rows.append(("s", dt.date(2024, 1, 1) + dt.timedelta(days=day), pos, v))
            seq.append(v)
            pos += 1
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "serie string, fecha date, pos long, v double")
    got = mark_sized_streaks(df, "v", ["fecha", "pos"], ["serie"], target_rows=40)
    have = {r.pos: (r.streak_id, r.previous_value) for r in got.collect()}
    for p, (sid, base, _) in enumerate(streak_model(seq)):
        assert have[p] == (sid, base), p


def test_bucketed_compounding_equals_plain_on_a_flooded_day(spark):
    import random

    from ratewise.operators.compounding import (
        cumulative_index,
        cumulative_index_by_day,
        rolling_compound,
        rolling_compound_by_day,
    )

    rnd = random.Random(9)
    rows, pos = [], 0
    for m in range(1, 13):
        # Made-up rates: the fifth month is delivered 200 times over.
        for _ in range(200 if m == 5 else 2):
            rows.append(("s", dt.date(2020, m, 28), pos, round(rnd.uniform(-1.0, 3.0), 1)))
            pos += 1
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "serie string, fecha date, pos long, r double")

    def table(out, col):
        return {r.pos: getattr(r, col) for r in out.collect()}

    plain = table(rolling_compound(df, "r", ["fecha", "pos"], ["serie"], output="c", digits=None), "c")
    split = table(rolling_compound_by_day(df, "r", ["serie"], "fecha", "pos", output="c", digits=None, target_rows=30), "c")
    assert plain.keys() == split.keys()
    assert all(abs(plain[p] - split[p]) <= 1e-9 * max(1.0, abs(plain[p])) for p in plain)

    plain = table(cumulative_index(df, "r", ["fecha", "pos"], ["serie"]), "indice")
    split = table(cumulative_index_by_day(df, "r", ["serie"], "fecha", "pos", target_rows=30), "indice")
    assert plain.keys() == split.keys()
    assert all(abs(plain[p] - split[p]) <= 1e-9 * abs(plain[p]) for p in plain)


def test_buckets_lose_no_row_and_stay_even(spark):
    from ratewise.operators.buckets import ordered_buckets
    from ratewise.operators.compounding import cumulative_index_by_day
    from ratewise.operators.streaks import mark_sized_streaks

    # Made-up feed: a third without a key, some without a day, one far-off day and one far-off position.
    day = dt.date(2024, 1, 1)
    rows = [(None if i % 3 == 0 else "s", None if i % 50 == 0 else day, i, float(i % 4)) for i in range(3000)]
    rows += [("s", dt.date(9999, 1, 1), 3000, 1.0), ("s", day, 10**12, 1.0)]
    df = spark.createDataFrame(rows, "serie string, fecha date, pos long, v double")
    plain, cut = (
        {r.pos: (r.serie, r.fecha, r.streak_id, r.previous_value) for r in mark_sized_streaks(df, "v", ["fecha", "pos"], ["serie"], n).collect()}
        for n in (10_000, 200)
    )
    assert plain == cut and len(cut) == len(rows)
    assert cumulative_index_by_day(df, "v", ["serie"], "fecha", "pos", target_rows=200).count() == len(rows)
    sizes = [r["count"] for r in ordered_buckets(df, ["serie"], ["fecha", "pos"], 200).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 400


def test_each_task_orders_one_bucket_of_a_long_series(spark):
    from pyspark.sql import Window

    from ratewise.operators.buckets import ordered_buckets

    df = spark.range(20_000).select(F.lit("s").alias("serie"), F.col("id").alias("pos"))
    cut = ordered_buckets(df, ["serie"], ["pos"], 1000)
    numbered = cut.withColumn("n", F.row_number().over(Window.partitionBy("serie", "_bucket").orderBy("pos")))
    per_task = numbered.where("n = 1").groupBy(F.spark_partition_id().alias("task")).agg(F.count("n").alias("buckets"))
    assert {r.buckets for r in per_task.collect()} == {1}


def test_long_series_are_corrected_without_moving_their_rows_again(spark):
    from ratewise.operators.streaks import mark_streaks

    values = [None, 5.0, 5.0, None, None, 6.0, None, 6.0, 7.0, 7.0, None, 5.0]
    rows = [(s, i, v) for s in ("a", "b", None) for i, v in enumerate(values)] + [("short", 1, 5.0)]
    df = spark.createDataFrame(rows, "s string, i int, v double")
    cut = mark_streaks(df, "v", ["i"], ["s"], block=F.floor(F.col("i") / 2))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    whole = mark_streaks(df, "v", ["i"], ["s"]).select(*cut.columns)
    assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.collect()))


def test_sizes_of_series_can_come_from_rows_that_are_cheaper_to_count(spark):
    from ratewise.operators.buckets import ordered_buckets

    costly = spark.range(10).where(F.raise_error(F.lit("counted")).cast("boolean"))
    assert ordered_buckets(costly, ["id"], ["id"], 5, sized_by=spark.range(10)) is None
