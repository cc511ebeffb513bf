"""Compounding of periodic rates: rolling, calendar-window and cumulative."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import round_half_away
from ratewise.operators.buckets import BUCKET, ordered_buckets


def _window(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def checked_rate(rate: str) -> Column:
    """The rate in percent; a rate of -100 or less fails the job.

    The check is part of the value itself, so no plan can prune it away.
    """
    r = F.col(rate)
    return F.when(r <= -100, F.raise_error(F.concat(F.lit("rate of -100% or less: "), r.cast("string")))).otherwise(r)


def growth_factor(rate: Column) -> Column:
    return F.lit(1.0) + rate / F.lit(100.0)


def rolling_compound(
    df: DataFrame,
    rate: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    periods: int = 12,
    output: str = "inflacion_acumulada_12m_pct",
    digits: int | None = 2,
) -> DataFrame:
    """``(prod(1 + r/100) - 1) * 100`` over each row and the ``periods - 1`` rows before it.

    The frame counts rows, not months: a missing month reaches one row
    further back, and the first rows use shorter frames.  Filter the result
    afterwards to trim the display range; frames still use earlier rows.
    """
    frame = _window(keys, order).rowsBetween(-(periods - 1), Window.currentRow)
    product = F.product(growth_factor(checked_rate(rate))).over(frame)
    value = (product - F.lit(1.0)) * F.lit(100.0)
    return df.withColumn(output, value if digits is None else round_half_away(value, digits))


def month_number(date: str) -> Column:
    """Months since year 0, so that calendar months can be framed by range."""
    d = F.col(date)
    return F.year(d) * 12 + F.month(d) - 1


def calendar_compound(
    df: DataFrame,
    rate: str,
    date: str,
    keys: Sequence[str] = (),
    months: int = 12,
    digits: int = 2,
) -> DataFrame:
    """Compound over the ``months`` calendar months ending at each row's month.

    Expects at most one row per series and month.  Missing months shrink the
    frame (``months_used``) instead of reaching further back.  Every month
    gives a row, whatever its rate.
    """
    frame = _window(keys, [month_number(date)]).rangeBetween(-(months - 1), Window.currentRow)
    product = F.product(growth_factor(F.col(rate))).over(frame)
    return df.withColumn("months_used", F.count(F.lit(1)).over(frame)).withColumn(
        "compounded_12m_pct", round_half_away((product - F.lit(1.0)) * F.lit(100.0), digits)
    )


def cumulative_index(
    df: DataFrame,
    rate: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    base: float = 100.0,
    output: str = "indice",
) -> DataFrame:
    """Chain rates into an index: ``base * prod(1 + r/100)`` over all rows so far."""
    frame = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output, F.lit(base) * F.product(growth_factor(checked_rate(rate))).over(frame))


def rolling_compound_by_day(
    df: DataFrame,
    rate: str,
    keys: Sequence[str],
    date: str,
    position: str,
    periods: int = 12,
    output: str = "inflacion_acumulada_12m_pct",
    digits: int | None = 2,
    target_rows: int = 2_000_000,
) -> DataFrame:
    """``rolling_compound`` over ``(date, position)`` order, splitting series above ``target_rows``.

    The series are cut into ordered buckets; the ``periods - 1`` rows before each bucket are copied in front of it (found
    among the last rows of earlier buckets, moved with a group limit), so
    each bucket's window frames are complete and no task holds the series.
    """
    order = [date, position]
    large = ordered_buckets(df, keys, order, target_rows)
    if large is None:
        return rolling_compound(df, rate, order, keys, periods, output, digits)
    h = periods - 1
    part = list(keys) + [BUCKET]
    entry = F.struct(*[F.col(c) for c in order], F.col(rate).alias("_r"))
    newest_first = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tails = large.select(*part, *order, rate).withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= h)
    seq = Window.partitionBy(*keys).orderBy(BUCKET, *order)
    prev_blk = F.lag(BUCKET).over(seq)
    halo = (
        tails.select(
            *part,
            (prev_blk.isNull() | (prev_blk != F.col(BUCKET))).alias("_first"),
            F.collect_list(entry).over(seq.rowsBetween(-h, -1)).alias("_before"),
        )
        .where("_first")
        .select(*part, F.explode("_before").alias("_h"))
        .select(*part, *[F.col(f"_h.{c}").alias(c) for c in order], F.col("_h._r").alias(rate))
        .withColumn("_copy", F.lit(True))
    )
    merged = large.withColumn("_copy", F.lit(False)).unionByName(halo, allowMissingColumns=True)
    frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(-h, Window.currentRow)
    product = F.product(growth_factor(checked_rate(rate))).over(frame)
    value = (product - F.lit(1.0)) * F.lit(100.0)
    return (
        merged.withColumn(output, value if digits is None else round_half_away(value, digits))
        .where(~F.col("_copy"))
        .select(*df.columns, output)
    )


def cumulative_index_by_day(
    df: DataFrame,
    rate: str,
    keys: Sequence[str],
    date: str,
    position: str,
    base: float = 100.0,
    output: str = "indice",
    target_rows: int = 2_000_000,
) -> DataFrame:
    """``cumulative_index`` over ``(date, position)`` order, splitting series above ``target_rows``.

    Products are associative: each bucket gets its
    running product and its total; the totals of earlier buckets, scanned
    per series, scale each bucket.  The bucket pass is checkpointed to the
    shared folder so that it is not computed twice.
    """
    order = [date, position]
    large = ordered_buckets(df, keys, order, target_rows)
    if large is None:
        return cumulative_index(df, rate, order, keys, base, output)
    part = list(keys) + [BUCKET]
    within = Window.partitionBy(*part).orderBy(*order)
    local = large.withColumn(
        "_local", F.product(growth_factor(checked_rate(rate))).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_last", F.lead(F.lit(1)).over(within).isNull()).checkpoint(eager=True)
    totals = local.where("_last").select(*part, F.col("_local").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    scale = totals.select(*[F.col(c).alias(f"_of_{c}") for c in part], F.coalesce(F.product("_total").over(before), F.lit(1.0)).alias("_scale"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part))
    return local.join(scale, same).select(*df.columns, (F.lit(base) * F.col("_scale") * F.col("_local")).alias(output))


def later_growth(months: DataFrame, rate: str, month: str, output: str = "growth") -> DataFrame:
    """For every calendar month (see ``month_number``) since the first one given, the growth of all later months.

    Takes one rate per month and returns ``month, growth``, a row per calendar
    month up to the last one given.  A missing month adds no growth.
    """
    newest_first = Window.orderBy(F.desc(month))
    factor = growth_factor(checked_rate(rate))
    rows = months.select(
        F.col(month),
        factor.alias("_own"),
        F.coalesce(F.product(factor).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("_later"),
        F.coalesce(F.lead(month).over(newest_first) + 1, F.col(month)).alias("_since"),
    )
    filled = rows.select(F.col(month).alias("_given"), "_own", "_later", F.explode(F.sequence("_since", month)).alias(month))
    return filled.select(month, F.when(F.col(month) == F.col("_given"), F.col("_later")).otherwise(F.col("_later") * F.col("_own")).alias(output))
