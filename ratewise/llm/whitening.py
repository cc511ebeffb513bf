"""Whitening of embeddings: uncorrelated directions of unit variance.

The covariance is never formed.  Its largest eigenvectors come from a block of
directions that is improved in rounds: a Chebyshev polynomial of the
covariance damps all smaller eigenvalues, QR makes the block orthonormal again,
and Rayleigh-Ritz reads eigenvectors off it, until their residuals certify
them.  Each product of the covariance with the block is one pass over the
vectors, centred first and summed by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import shared_dir


@dataclass(frozen=True)
class WhiteningSettings:
    """``components`` to find, in a block of ``block_factor`` times as many directions.

    ``degree`` bounds the polynomial of a round, ``tolerance`` the residual of
    every eigenvector relative to the largest eigenvalue.
    """

    components: int = 16
    block_factor: int = 3
    degree: int = 10
    probe_steps: int = 10
    tolerance: float = 1e-12
    max_rounds: int = 100
    seed: int = 5


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learnt from ``rows`` distinct vectors, components by falling variance."""

    rows: int
    sums: list  # per dimension; whole numbers for whole-number vectors
    directions: np.ndarray  # dimensions x components, unit length
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float  # largest entry by which the whitened covariance misses the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.sums, self.rows)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """True for a vector that isn't NULL or empty and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _centred(vectors: np.ndarray, sums: list, rows: int) -> np.ndarray:
    # The whole part of a mean leaves whole numbers exact; only the rest rounds.
    whole = [round(s / rows) if isinstance(s, float) else s // rows for s in sums]
    rest = [(s - w * rows) / rows for s, w in zip(sums, whole)]
    return (vectors - np.array(whole, dtype=vectors.dtype)).astype(np.float64) - np.array(rest)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance_product(fitted: DataFrame, sums: list, rows: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of ``fitted`` with a block, in one pass."""

    def times(block: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                if batch.num_rows:
                    centred = _centred(_matrix(batch.column(0)), sums, rows)
                    total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["entry", "value"])

        summed = fitted.mapInArrow(part, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
        found = summed.toPandas()  # one row per entry of the block
        out = np.zeros(block.size)
        out[found["entry"]] = found["value"]
        return out.reshape(block.shape) / rows

    return times


def _floor_of_spectrum(times: Callable, dims: int, steps: int, rng: np.random.Generator) -> float:
    """A lower bound near the smallest eigenvalue, by a few Lanczos steps."""
    start = rng.standard_normal(dims)
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, dims)):
        following = times(basis[-1][:, None])[:, 0]
        diagonal.append(following @ basis[-1])
        held = np.stack(basis)
        for _ in range(2):
            following = following - held.T @ (held @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(following / beside[-1])
    inner = beside[: len(diagonal) - 1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_eigenvectors(times: Callable, dims: int, settings: WhiteningSettings) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors of the symmetric matrix behind ``times``.

    The matrix may have no negative eigenvalue.
    """
    rng = np.random.default_rng(settings.seed)
    wanted = min(dims, settings.components)
    width = min(dims, settings.block_factor * settings.components)
    low = _floor_of_spectrum(times, dims, settings.probe_steps, rng) if width < dims else 0.0
    block = np.linalg.qr(rng.standard_normal((dims, width)))[0]
    for _ in range(settings.max_rounds):
        moved = times(block)
        values, turn = np.linalg.eigh(block.T @ moved)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        largest = values[0]
        residual = np.linalg.norm(moved - block * values, axis=0)[:wanted].max()
        if width == dims or residual <= settings.tolerance * largest:
            return values[:wanted], block[:, :wanted]
        # Map what is to be damped, from the lowest eigenvalue to the block's last, to [-1, 1].
        high = max(values[-1], 1e-14 * largest)
        low = low if low < high else 0.0
        centre, half = (high + low) / 2, (high - low) / 2
        # The largest eigenvalue grows fastest; stop before it drowns the others.
        growth = np.arccosh(max((largest - centre) / half, 1 + 1e-9))
        room = np.log(1e12 * largest / max(residual, 1e-12 * largest))
        before, now = block, (moved - centre * block) / half
        for _ in range(int(np.clip(room / growth, 2, settings.degree)) - 1):
            before, now = now, 2 * (times(now) - centre * now) / half - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise RuntimeError(f"eigenvectors not certified after {settings.max_rounds} rounds")


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", settings: WhiteningSettings = WhiteningSettings()) -> Whitening | None:
    """Learn the main directions of the distinct vectors, each of which counts once.

    Vectors that are NULL, empty or hold a NULL or non-finite number take no
    part, nor do vectors of another length than the commonest.  Directions
    without variance are left out, so equal vectors give none.  ``None`` where
    no vector is left.
    """
    shared_dir(vectors.sparkSession)  # the distinct vectors are kept there
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind = "array<bigint>" if kind in ("tinyint", "smallint", "int", "bigint") else "array<double>"
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast(kind).alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return None
    dims = length["n"]
    fitted = rows.where(F.size("vector") == dims).distinct().checkpoint()
    count = fitted.count()
    per_dimension = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"))
    sums = [r["sum"] for r in per_dimension.orderBy("at").collect()]  # one row per dimension

    times = _covariance_product(fitted, sums, count)
    values, directions = leading_eigenvectors(times, dims, settings)
    real = values > 1e-12 * max(values[0], np.finfo(float).tiny)
    values, directions = values[real], directions[:, real]
    if not len(values):
        return Whitening(count, sums, directions, values, values, 0.0)

    # One more pass, over the whitened vectors themselves, measures the result and the total variance.
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, spread = np.zeros((len(values), len(values))), 0.0
        for batch in batches:
            if batch.num_rows:
                centred = _centred(_matrix(batch.column(0)), sums, count)
                white = centred @ directions / np.sqrt(values)
                total += white.T @ white
                spread += np.einsum("ij,ij->", centred, centred)
        sent = np.append(total.ravel(), spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sent.size, dtype=np.int32)), pa.array(sent)], ["entry", "value"])

    measured = fitted.mapInArrow(measure, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    entries = measured.toPandas().sort_values("entry")["value"].to_numpy() / count
    error = np.abs(entries[:-1].reshape(len(values), -1) - np.eye(len(values))).max()
    return Whitening(count, sums, directions, values, values / entries[-1], float(error))


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's place along every component in standard deviations.

    NULL for vectors that ``fit_whitening`` passes over; all rows and columns
    are kept, though a column named ``whitened`` is replaced.
    """
    if model is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>"))
    dims = len(model.sums)
    whole = all(isinstance(s, int) for s in model.sums)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        good = column.notna()
        if not good.any():
            return pd.Series([None] * len(column), dtype=object)
        white = iter(model.project(np.stack(column[good]).astype(np.int64 if whole else np.float64)))
        return pd.Series([next(white) if held else None for held in good], dtype=object)

    fits = usable(F.col(vector_col)) & (F.size(vector_col) == dims)
    return vectors.withColumn("whitened", project(F.when(fits, F.col(vector_col))))
