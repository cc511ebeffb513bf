"""Streaks: runs of equal consecutive values, and the move since the last change.

A series is the rows sharing the ``keys`` columns, read in ``order``.  A row
starts a new streak when it is the first row, when the previous value is
NULL, or when its value differs from the previous one; so a NULL that
follows a value stays in that value's streak, and any row after a NULL starts
a new one.  Streaks are numbered from 1.  A streak's value is the minimum
non-NULL value of its rows, and every row of a streak is compared with the
previous streak's value.

Because a streak is a value repeated, optionally followed by one NULL, the
previous streak's value seen from a streak start is the previous row's value,
or, when that is NULL, the value two rows back.  Carrying that value forward
with ``last(..., ignorenulls)`` gives every row its base without the
self-join on ``streak_id - 1``: one shuffle and one sort per series.

Long series can be split into ``block`` buckets (any column that grows with
``order``, such as a day): each bucket is ordered on its own, the two rows
before it are copied in, and small per-bucket summaries carry streak counts
and bases across buckets.  No single task then holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import pct_change
from ratewise.operators.buckets import BUCKET, ordered_buckets
from ratewise.operators.joins import join_small

START = "_streak_start"
BASE = "_streak_base"


def _window(keys: Sequence[str], order: Sequence[str]):
    w = Window.orderBy(*order)
    return Window.partitionBy(*keys).orderBy(*order) if keys else w


def _start_flag(v: Column, prev1: Column) -> Column:
    # A NULL value after a non-NULL one compares as NULL: not a start.
    return F.when(prev1.isNull(), F.lit(True)).otherwise(F.coalesce(v != prev1, F.lit(False)))


def _base_struct(start: Column, prev1: Column, prev2: Column) -> Column:
    # Wrapped in a struct so that a genuine NULL base is carried, not skipped.
    return F.when(start, F.struct(F.coalesce(prev1, prev2).alias("b")))


def mark_streaks(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``streak_id`` (bigint), ``streak_start`` (boolean) and ``previous_value``.

    ``previous_value`` is the value of the previous streak (NULL in the first
    streak).  Pass ``block`` to split long series into independently sorted
    buckets; the result is the same.
    """
    if block is not None:
        return _mark_streaks_blocked(df, value, list(order), list(keys), block)
    w = _window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    lagged = df.withColumn("_prev1", F.lag(v, 1).over(w)).withColumn("_prev2", F.lag(v, 2).over(w))
    prev1, prev2 = F.col("_prev1"), F.col("_prev2")
    marked = lagged.withColumn(START, _start_flag(v, prev1)).withColumn(
        BASE, _base_struct(F.col(START), prev1, prev2)
    )
    return (
        marked.withColumn("streak_id", F.sum(F.col(START).cast("long")).over(running))
        .withColumn("previous_value", F.last(BASE, ignorenulls=True).over(running)["b"])
        .withColumnRenamed(START, "streak_start")
        .drop(BASE, "_prev1", "_prev2")
    )


def _zero_of(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.simpleString()
    return F.lit("").cast(kind) if kind == "string" else F.lit(0).cast(kind)


def _mark_streaks_blocked(
    df: DataFrame, value: str, order: list[str], keys: list[str], block: Column
) -> DataFrame:
    from ratewise.session import shared_dir

    shared_dir(df.sparkSession)  # the checkpoint below needs the shared folder
    # Non-NULL stand-ins for the keys (plus NULL flags), so the joins below
    # are plain equi-joins.
    surrogate = []
    rows = df
    for i, k in enumerate(keys):
        rows = rows.withColumn(f"_k{i}", F.coalesce(F.col(k), _zero_of(df, k))).withColumn(f"_n{i}", F.col(k).isNull())
        surrogate += [f"_k{i}", f"_n{i}"]
    part = surrogate + ["_blk"]
    rows = rows.withColumn("_blk", block)

    # 1. One ordered pass per bucket, as if each bucket were a series of its
    #    own.  Only its first row (a start here) and the base of a start on
    #    its second row after a NULL can depend on earlier buckets; they are
    #    tagged so that step 3 can correct them.
    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    lagged = (
        rows.withColumn("_prev1", F.lag(v, 1).over(w))
        .withColumn("_prev2", F.lag(v, 2).over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_more1", F.lead(F.lit(1), 1).over(w).isNotNull())
        .withColumn("_more2", F.lead(F.lit(1), 2).over(w).isNotNull())
    )
    rn, prev1 = F.col("_rn"), F.col("_prev1")
    kind = F.when(rn == 1, F.lit(1)).when((rn == 2) & prev1.isNull(), F.lit(2)).otherwise(F.lit(0))
    local = (
        lagged.withColumn(START, _start_flag(v, prev1))
        .withColumn(BASE, F.when(F.col(START), F.struct(F.coalesce(prev1, F.col("_prev2")).alias("b"), kind.alias("kind"))))
        .withColumn("_local_id", F.sum(F.col(START).cast("long")).over(running))
        .withColumn("_local_base", F.last(BASE, ignorenulls=True).over(running))
        .drop("_prev1", "_prev2")
        .checkpoint(eager=True)
    )

    # 2. Bucket summaries: size, first, last and second-to-last value, local
    #    start count and last local start, all found on a bucket's edge rows.
    def only(cond: Column, col: Column) -> Column:
        return F.first(F.when(cond, F.struct(col.alias("x"))), ignorenulls=True)["x"]

    is_last = ~F.col("_more1")
    summary = local.where((F.col("_rn") == 1) | ~F.col("_more2")).groupBy(*part).agg(
        F.max("_rn").alias("_n"),
        only(F.col("_rn") == 1, v).alias("_first_v"),
        F.first(F.when(is_last, F.struct(v.alias("x"))), ignorenulls=True).alias("_last"),
        only(F.col("_more1") & ~F.col("_more2"), v).alias("_second_last_v"),
        only(is_last, F.col("_local_id")).alias("_starts"),
        only(is_last, F.col("_local_base")).alias("_last_base"),
    )
    series_w = _window(surrogate, ["_blk"])
    h1 = F.lag("_last", 1).over(series_w)
    h2 = F.when(F.lag("_n", 1).over(series_w) >= 2, F.lag("_second_last_v", 1).over(series_w)).otherwise(
        F.lag("_last", 2).over(series_w)["x"]
    )
    summary = summary.withColumn("_h1", h1["x"]).withColumn("_h2", h2).withColumn(
        "_true_start1",
        h1.isNull() | F.col("_h1").isNull() | F.coalesce(F.col("_first_v") != F.col("_h1"), F.lit(False)),
    )
    lb = F.col("_last_base")
    fixed_last = (
        F.when(lb["kind"] == 1, F.when(F.col("_true_start1"), F.struct(F.coalesce("_h1", "_h2").alias("b"))))
        .when(lb["kind"] == 2, F.struct(F.col("_h1").alias("b")))
        .otherwise(F.struct(lb["b"].alias("b")))
    )
    before = series_w.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_starts_fixed", F.col("_starts") - F.when(F.col("_true_start1"), 0).otherwise(1))
        .withColumn("_fixed_last", fixed_last)
        .select(
            *part,
            "_h1",
            "_h2",
            "_true_start1",
            F.coalesce(F.sum("_starts_fixed").over(before), F.lit(0)).alias("_starts_before"),
            F.last("_fixed_last", ignorenulls=True).over(before).alias("_base_before"),
            h1.isNotNull().alias("_follows"),
        )
        .where("_follows")
        .drop("_follows")
        .checkpoint(eager=True)
    )

    # 3. Correct each row with its bucket's summary, which the first bucket of
    #    a series does not need.
    joined = join_small(local, summary, part, "left")
    first_row = F.col("_rn") == 1
    ts1 = F.coalesce("_true_start1", F.lit(True))
    base = F.col("_local_base")
    previous = (
        F.when(base["kind"] == 1, F.when(ts1, F.coalesce("_h1", "_h2")).otherwise(F.col("_base_before")["b"]))
        .when(base["kind"] == 2, F.col("_h1"))
        .otherwise(base["b"])
    )
    return joined.select(
        *df.columns,
        (F.coalesce("_starts_before", F.lit(0)) + F.col("_local_id") - F.when(ts1, 0).otherwise(1)).alias("streak_id"),
        F.when(first_row, ts1).otherwise(F.col(START)).alias("streak_start"),
        previous.alias("previous_value"),
    )


def streak_variation(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    output: str = "variacion_desde_ultimo_cambio_pct",
    digits: int = 2,
    block: Column | None = None,
) -> DataFrame:
    """Add ``output``: percent move of each row's value since its previous streak.

    NULL throughout the first streak, when the value or the base is NULL and
    when the base is 0.  One output row per input row.
    """
    marked = mark_streaks(df, value, order, keys, block)
    return marked.withColumn(output, pct_change(F.col(value), F.col("previous_value"), digits)).drop(
        "streak_start", "previous_value", "streak_id"
    )


def change_log(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    previous: str = "precio_anterior",
    output: str = "variacion_desde_ultimo_cambio_pct",
    digits: int = 2,
    block: Column | None = None,
) -> DataFrame:
    """Only the rows that start a streak other than the first, with the previous streak's value."""
    marked = mark_streaks(df, value, order, keys, block)
    return (
        marked.where(F.col("streak_start") & (F.col("streak_id") > 1))
        .withColumn(previous, F.col("previous_value"))
        .withColumn(output, pct_change(F.col(value), F.col("previous_value"), digits))
        .drop("streak_start", "previous_value", "streak_id")
    )


def mark_sized_streaks(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str],
    target_rows: int = 2_000_000,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """``mark_streaks``, with the series cut into ordered buckets if one of them has over ``target_rows`` rows.

    The rows are the same either way; no task then holds a whole long series.
    ``sized_by`` may name rows that are cheaper to count (see ``ordered_buckets``).
    """
    cut = ordered_buckets(df, keys, order, target_rows, sized_by)
    if cut is None:
        return mark_streaks(df, value, order, keys)
    return mark_streaks(cut, value, order, keys, block=F.col(BUCKET)).drop(BUCKET)
