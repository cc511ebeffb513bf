"""Forecast, fit and approximate quantiles against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from ratewise.plans import quotes, rates, series
from tests.conftest import assert_same_rows, duckdb_rows


def test_reserves_gap_alignment_matches_sql(spark, sf001):
    assert_same_rows(series.reserves_gap_alignment(spark, sf001), series.RESERVES_GAP_ALIGNMENT_SQL, sf001)


def test_gap_reserves_fit_matches_sql(spark, sf001):
    assert_same_rows(series.gap_reserves_fit(spark, sf001), series.GAP_RESERVES_FIT_SQL, sf001, float_tol=1e-6)


def test_gap_fit_matches_numpy(spark, sf001):
    pairs = series.reserves_gap_alignment(spark, sf001).dropna().toPandas()
    got = series.gap_reserves_fit(spark, sf001).first()
    assert got.n == len(pairs)
    if len(pairs) >= 2 and pairs.reservas.var() > 0:
        slope, intercept = np.polyfit(pairs.reservas, pairs.brecha_cambiaria_pct, 1)
        r = np.corrcoef(pairs.reservas, pairs.brecha_cambiaria_pct)[0, 1]
        assert math.isclose(got.slope, slope, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(got.intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got.r2, r * r, rel_tol=1e-6, abs_tol=1e-12)


def test_rate_forecast_matches_numpy(spark, sf001):
    staged = rates.staged_rates(spark, sf001).toPandas()
    staged["month"] = pd.to_datetime(staged.fecha).dt.to_period("M")
    monthly = staged.sort_values("pos").groupby(["serie", "month"]).last().reset_index().sort_values(["serie", "month"])
    got = {r.serie: r for r in rates.rate_forecast(spark, sf001).collect()}
    assert set(got) == set(monthly.serie)
    for serie, g in monthly.groupby("serie"):
        r = g["inflacion_mensual_pct"].to_numpy()
        m = g["month"].to_numpy()
        pairs = [(r[i - 1], r[i]) for i in range(1, len(r)) if (m[i] - m[i - 1]).n == 1]
        row = got[serie]
        assert row.n_pairs == len(pairs)
        xs = np.array([p[0] for p in pairs])
        if len(pairs) >= 3 and xs.var() > 0:
            b, a = np.polyfit(xs, [p[1] for p in pairs], 1)
            assert row.method == "ar1"
            assert math.isclose(row.forecast_pct, a + b * r[-1], rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert row.method == "mean12"
            assert math.isclose(row.forecast_pct, r[-12:].mean(), rel_tol=1e-9)
        assert row.forecast_fecha == (g["month"].iloc[-1] + 1).to_timestamp(how="end").date()


def test_quantiles_within_rank_bound(spark, sf001):
    sql = f"""SELECT tipo_dolar, list(variacion_desde_ultimo_cambio_pct ORDER BY variacion_desde_ultimo_cambio_pct)
              FROM ({quotes.QUOTE_CHANGE_LOG_SQL}) WHERE variacion_desde_ultimo_cambio_pct IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(sql, sf001)
    values = dict(rows)
    got = quotes.approx_variation_quantiles(spark, sf001).collect()
    assert {r.tipo_dolar for r in got} == set(values)
    for r in got:
        vs = values[r.tipo_dolar]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.tipo_dolar, q)


def test_a_constant_side_has_no_correlation(spark):
    from ratewise.operators.models import linear_fit

    fit = lambda pairs: linear_fit(spark.createDataFrame(pairs, "x double, y double"), "x", "y").first()
    assert tuple(fit([(5.0, 1.0), (5.0, 2.0)])) == (2, None, None, None)
    level = fit([(1.0, 3.0), (2.0, 3.0)])
    assert (level.n, level.slope, level.intercept, level.r2) == (2, 0.0, 3.0, None)


def test_a_jump_after_flat_days_is_unusual(spark):
    import datetime as dt

    from ratewise.plans.board import _scored_moves

    # Made-up prices: forty flat days, then one jump.
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "blue", 100.0 if i < 40 else 180.0) for i in range(42)]
    df = spark.createDataFrame(days, "fecha date, casa string, venta double")
    flagged = _scored_moves(df, "quotes", "casa", "venta", ["fecha"], 20, 4.0).where("is_anomaly").collect()
    assert [(r.fecha, round(r.move_pct)) for r in flagged] == [(dt.date(2024, 2, 10), 80)]
