"""Board jobs against plain-SQL statements, and the anomaly scores against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ratewise.plans import board, quotes
from tests.conftest import assert_same_rows

CASES = [
    ("latest_value_board", board.latest_value_board, board.LATEST_VALUE_BOARD_SQL),
    ("board_as_of_history", board.board_as_of_history, board.BOARD_AS_OF_HISTORY_SQL),
    ("series_freshness", board.series_freshness, board.SERIES_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_board_has_at_most_fifteen_rows(spark, sf001):
    rows = board.latest_value_board(spark, sf001).collect()
    assert 0 < len(rows) <= 15
    assert len({r.indicador for r in rows}) == len(rows)


def test_anomaly_scores_match_pandas(spark, sf001):
    got = board.indicator_anomaly_flags(spark, sf001).where("feed = 'quotes'").toPandas()
    staged = quotes.staged_quotes(spark, sf001).toPandas().sort_values(["tipo_dolar", "fecha"])
    expected = []
    for tipo, g in staged.groupby("tipo_dolar"):
        v = g["precio_venta"].to_numpy(dtype=float)
        prev = np.concatenate([[np.nan], v[:-1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            move = np.where(prev == 0, np.nan, (v - prev) / prev * 100)
        s = pd.Series(move)
        past = s.shift(1).rolling(20, min_periods=1)
        expected.append(
            pd.DataFrame(
                {
                    "series": tipo,
                    "fecha": g["fecha"].to_numpy(),
                    "exp_move": move,
                    "mean": past.mean().to_numpy(),
                    "std": past.std().to_numpy(),
                }
            )
        )
    exp = pd.concat(expected)
    exp["fecha"] = pd.to_datetime(exp["fecha"])
    got["fecha"] = pd.to_datetime(got["fecha"])
    m = exp.merge(got, on=["series", "fecha"])
    assert len(m) == len(exp) == len(got)
    assert np.allclose(m["exp_move"], m["move_pct"].astype(float), equal_nan=True)
    both = m["mean"].notna() & m["baseline_mean"].notna()
    assert np.allclose(m.loc[both, "mean"], m.loc[both, "baseline_mean"].astype(float), rtol=1e-9, atol=1e-9)
    both = m["std"].notna() & m["baseline_std"].notna()
    assert np.allclose(m.loc[both, "std"], m.loc[both, "baseline_std"].astype(float), rtol=1e-9, atol=1e-9)
