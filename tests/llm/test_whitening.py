"""Whitening against a full eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from ratewise.llm.whitening import WhiteningSettings, fit_whitening, leading_eigenvectors, whiten


@pytest.mark.parametrize("spread", ["flat", "steep", "few", "none"])
def test_eigenvectors_of_any_spectrum(spread):
    rng = np.random.default_rng(1)
    scale = {"flat": np.ones(120), "steep": np.logspace(3, -3, 120), "few": np.repeat([5.0, 0.0], [4, 116]), "none": np.zeros(120)}[spread]
    data = rng.standard_normal((4000, 120)) * scale
    covariance = data.T @ data / len(data)
    values, vectors = leading_eigenvectors(lambda block: covariance @ block, 120, WhiteningSettings())
    expected, exact = np.linalg.eigh(covariance)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-9, atol=1e-9 * max(1, expected[-1]))
    if spread in ("flat", "steep"):
        assert np.allclose(np.abs(vectors), np.abs(exact[:, ::-1][:, :16]), atol=1e-7)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(1, 9, 20) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), "x") for i in range(300)]
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [1], "x"), (2003, [None] * 20, "x"), (None, vectors[3].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, whitened string")
    model = fit_whitening(table, settings=WhiteningSettings(components=5))
    assert model.rows == 400 and model.sums == [int(s) for s in vectors.sum(axis=0)] and model.identity_error < 1e-9
    found = {r.vec_id: r.whitened for r in whiten(table, model).collect()}
    assert all(found[i] is None for i in range(2000, 2004))
    assert np.allclose(found[None], found[3], atol=1e-12) and np.allclose(found[1000], found[7], atol=1e-12)
    white = np.array([found[i] for i in range(400)])
    assert np.allclose(white.T @ white / 400, np.eye(5), atol=1e-9)
    centred = vectors - vectors.mean(axis=0)
    values, exact = np.linalg.eigh(centred.T @ centred / 400)
    assert np.allclose(np.abs(white), np.abs(centred @ exact[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])), atol=1e-7)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())


def test_vectors_without_spread_or_without_rows(spark):
    table = spark.createDataFrame([(1, [0.5, float("nan")]), (2, [0.5, 1.0]), (3, [0.5, 1.0])], "vec_id long, embedding array<double>")
    model = fit_whitening(table)
    assert model.rows == 1 and [r.whitened for r in whiten(table, model).orderBy("vec_id").collect()] == [None, [], []]
    assert fit_whitening(table.where("vec_id = 1")) is None
    assert whiten(table, None).where("whitened is not null").count() == 0
