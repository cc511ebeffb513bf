"""Intraday quote ticks: instants, business dates, validation and daily bars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import local_date, parse_instant

# Reasons a tick cannot be used, in the order they are checked.
QUARANTINE_REASONS = ("missing_instant", "bad_instant", "missing_type", "negative_price")


def with_instant(ticks: DataFrame) -> DataFrame:
    """Add ``instant`` (UTC, NULL when unreadable) and ``fecha`` (date at -03:00).

    The instant is exploded from an array of one, since Spark would otherwise
    parse the text again in every filter on it.
    """
    parsed = ticks.select("*", F.explode(F.array(parse_instant("fechaActualizacion"))).alias("instant"))
    return parsed.withColumn("fecha", local_date(F.col("instant")))


def quarantine_reason(ticks_with_instant: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, NULL for a usable tick. NULL prices pass."""
    reason = (
        F.when(F.col("fechaActualizacion").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("instant").isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(F.col("casa").isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when((F.col("compra") < 0) | (F.col("venta") < 0), F.lit(QUARANTINE_REASONS[3]))
    )
    return ticks_with_instant.withColumn("reason", reason)


def readable(ticks_with_instant: DataFrame) -> DataFrame:
    """Ticks with a quote type and a readable instant."""
    return ticks_with_instant.where(F.col("casa").isNotNull() & F.col("instant").isNotNull())


def arrival_place() -> Column:
    """``instant``, then ``tick_id``, as one number to order by, since with a struct Spark sorts all ticks first."""
    micros, tick_id = (c.cast("decimal(19,0)") for c in (F.unix_micros("instant"), F.coalesce("tick_id", F.lit(-1))))
    return (micros * F.lit(Decimal(10**19)) + tick_id).cast("decimal(38,0)")


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count of ``venta`` per ``(casa, fecha)``.

    Expects readable ticks; NULL prices are left out.  Open and close follow
    ``(instant, tick_id)``, so late arrivals land in their own place.  Every
    statistic combines map-side, so a busy quote type is reduced before the
    shuffle.
    """
    order = arrival_place()
    return (
        ticks.where(F.col("venta").isNotNull())
        .groupBy("casa", "fecha")
        .agg(
            F.min_by("venta", order).alias("open"),
            F.max("venta").alias("high"),
            F.min("venta").alias("low"),
            F.max_by("venta", order).alias("close"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )
