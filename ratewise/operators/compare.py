"""Comparisons between series that share a date axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import pct_change
from ratewise.operators.joins import join_small


def spread(
    df: DataFrame,
    series: str,
    base: str,
    other: str,
    value: str,
    on: str,
    base_name: str,
    other_name: str,
    output: str,
) -> DataFrame:
    """Percent premium of series ``other`` over ``base`` on each ``on`` value both have.

    A conditional aggregate on ``on`` tells a missing row from a NULL value
    (which a pivot cannot), needs one shuffle, and combines map-side.
    Expects at most one row per series and ``on`` value.
    """
    s = F.col(series)
    both = (
        df.where(s.isin(base, other))
        .groupBy(on)
        .agg(
            F.max((s == base).cast("int")).alias("_has_base"),
            F.max((s == other).cast("int")).alias("_has_other"),
            F.max(F.when(s == base, F.col(value))).alias(base_name),
            F.max(F.when(s == other, F.col(value))).alias(other_name),
        )
        .where((F.col("_has_base") == 1) & (F.col("_has_other") == 1))
    )
    return both.select(on, base_name, other_name, pct_change(F.col(other_name), F.col(base_name)).alias(output))


def side_by_side(df: DataFrame, series: str, names: Sequence[str], value: str, on: str) -> DataFrame:
    """One row per ``on`` value, one column per named series (NULL where absent)."""
    return df.where(F.col(series).isin(*names)).groupBy(on).pivot(series, list(names)).agg(F.max(value))


def premium_over_base(df: DataFrame, series: str, base: str, value: str, on: str, base_name: str, output: str) -> DataFrame:
    """Every other series' value against the base series on the same ``on`` value.

    The base side holds one row per ``on`` value, a size bounded by the
    calendar; it is broadcast after a count, else joined by shuffle.
    """
    base_rows = df.where(F.col(series) == base).select(on, F.col(value).alias(base_name))
    others = df.where(F.col(series) != base)
    joined = join_small(others, base_rows, on)
    return joined.withColumn(output, pct_change(F.col(value), F.col(base_name)))
