"""Latest values: newest row per series, and the first rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The newest row of each series by ``order`` (the last in order wins ties).

    A grouped ``max_by`` over a struct: it combines map-side, so a series of
    any length is reduced before the shuffle, and an absent series gives no
    row.  A NULL value on the newest row is kept.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    if keys:
        grouped = df.groupBy(*keys).agg(picked)
    else:
        # A global aggregate yields one row even for no input; drop it then.
        grouped = df.agg(picked).where(F.col("_row").isNotNull())
    return grouped.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def top_k(df: DataFrame, rank_order: Sequence, keys: Sequence[str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``rank_order``, numbered from 1.

    A ``row_number`` filter is planned as a group limit applied before and
    after the shuffle, so at most ``k`` rows per group per task move.
    """
    w = Window.partitionBy(*keys).orderBy(*rank_order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
