"""As-of matching: for every row, what held at its place in an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.buckets import BUCKET, ordered_buckets


def value_in_force(
    df: DataFrame, source: Column, value: str, at: str, ties: Sequence[str], output: str, target_rows: int = 2_000_000
) -> DataFrame:
    """Add ``output``: the ``value`` of the newest row where ``source`` holds, among those with ``at`` not after a row's own.

    Of several source rows at one ``at`` the last by ``ties`` counts.  A NULL
    value is kept as it is; without such a row the output is NULL.  No task
    holds more than about ``target_rows`` rows: beyond that the order is cut
    into even buckets, and each starts with what was in force before it.
    """
    marked = df.withColumn("_follows", ~source)  # at the same moment, sources come first
    order = [at, "_follows", *ties]
    cut = ordered_buckets(marked, [], order, target_rows)
    rows = marked.withColumn(BUCKET, F.lit(0)) if cut is None else cut
    held = F.when(~F.col("_follows"), F.struct(F.col(value).alias("value")))  # a struct keeps a NULL value
    so_far = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("_held", F.last(held, ignorenulls=True).over(so_far))
    if cut is not None:
        place = F.when(~F.col("_follows"), F.struct(*order))
        last = rows.groupBy(BUCKET).agg(F.max_by(held, place).alias("_last"))
        earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        before = last.select(BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
        # One row per bucket of a million rows or so.
        inside = inside.join(F.broadcast(before), BUCKET).withColumn("_held", F.coalesce("_held", "_before"))
    return inside.select(*df.columns, F.col("_held.value").alias(output))
