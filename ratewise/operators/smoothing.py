"""Exponential smoothing as window sums, without a row-by-row recurrence.

The recurrence ``s = alpha * v + (1 - alpha) * s_prev`` (seeded by the first
non-NULL value, NULLs leaving ``s`` unchanged) unrolls into
``s_n = sum_j c_j * r**(n - j)`` over the non-NULL values up to ``n``, with
``r = 1 - alpha``, ``c_1 = v_1`` and ``c_j = alpha * v_j``.  The factors
``r**-j`` overflow on long series, so the ordinals are cut into blocks of
``B`` values with ``r**B`` near 1e-100: inside a block the sum is rebased on
the block's first ordinal, and a block adds the previous block's final
value scaled by ``r**(n - base + 1)``.  Older blocks weigh less than
``r**B`` relative to it and do not change a double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _block_size(r: float) -> int:
    return max(1, int(100.0 / -math.log10(r)))


def ewma(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    alpha: float = 0.2,
    output: str = "smoothed",
) -> DataFrame:
    """Add ``output``: the exponentially smoothed ``value`` of each series, unrounded."""
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    series = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    if alpha == 1.0:
        return df.withColumn(output, F.last(v, ignorenulls=True).over(running))

    r = 1.0 - alpha
    size = _block_size(r)
    n = F.col("_n")
    counted = df.withColumn("_n", F.count(v).over(running))
    blocked = (
        counted.withColumn("_blk", F.when(n >= 1, F.floor((n - 1) / F.lit(size))))
        .withColumn("_off", n - (F.col("_blk") * size + 1))
        .withColumn("_c", F.when(v.isNotNull(), F.when(n == 1, v).otherwise(F.lit(alpha) * v)))
    )
    # Same partitioning on keys; only the sort order changes.
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn(
        "_local",
        F.pow(F.lit(r), F.col("_off")) * F.sum(F.col("_c") * F.pow(F.lit(r), -F.col("_off"))).over(in_block),
    )
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    block_end = v.isNotNull() & (n >= size) & (n % size == 0)
    carried = local.withColumn("_carry", F.last(F.when(block_end, F.col("_local")), ignorenulls=True).over(before))
    at_values = F.when(
        v.isNotNull(),
        F.col("_local") + F.coalesce(F.pow(F.lit(r), F.col("_off") + 1) * F.col("_carry"), F.lit(0.0)),
    )
    return (
        carried.withColumn("_s", at_values)
        .withColumn(output, F.last("_s", ignorenulls=True).over(running))
        .drop("_n", "_blk", "_off", "_c", "_local", "_carry", "_s")
    )
