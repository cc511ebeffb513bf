"""Intraday tick jobs: business dates, validation, bars, approximate statistics and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import pct_change
from ratewise.operators.as_of import value_in_force
from ratewise.operators.streaks import mark_sized_streaks
from ratewise.operators.ticks import daily_bars, quarantine_reason, readable, with_instant
from ratewise.sinks.tables import read_current, replace_table
from ratewise.plans.ingest import keep_report
from ratewise.plans.statements import MOVE_SQL, STREAKS_SQL
from ratewise.session import store_dir
from ratewise.sources.tables import read_table


def dated_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_instant(read_table(spark, base_dir, "quote_ticks"))


def snapshot_local_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intraday quote with its UTC instant and its business date at -03:00."""
    return dated_ticks(spark, base_dir).select("tick_id", "casa", "instant", "fecha")


_READABLE = r"""regexp_matches(fechaActualizacion,
  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')"""

# DuckDB parses the instant with its own ISO reader once the shape is checked;
# impossible calendar dates fail to cast and read as NULL.
_INSTANT_SQL = f"CASE WHEN {_READABLE} THEN try_cast(fechaActualizacion AS TIMESTAMPTZ) END"

SNAPSHOT_LOCAL_DATE_SQL = f"""
SELECT tick_id, casa, instant,
       CAST(timezone('UTC', instant) - INTERVAL 3 HOUR AS DATE) AS fecha
FROM (SELECT *, {_INSTANT_SQL} AS instant FROM quote_ticks)
"""


def tick_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday quotes that cannot be used, each with the first failed check.

    Usable and rejected ticks are stored apart, as ``usable_ticks`` and
    ``rejected_ticks``, and the count per reason as ``rejected_ticks_report``.
    """
    usable, rejected = f"{store_dir(spark)}/usable_ticks", f"{store_dir(spark)}/rejected_ticks"
    keep_report(write_validated_ticks(read_table(spark, base_dir, "quote_ticks"), usable, rejected), rejected)
    return read_current(spark, rejected).select("tick_id", "reason")


TICK_VALIDATION_QUARANTINE_SQL = f"""
SELECT tick_id, reason FROM (
  SELECT tick_id, CASE WHEN fechaActualizacion IS NULL THEN 'missing_instant'
                       WHEN instant IS NULL THEN 'bad_instant'
                       WHEN casa IS NULL THEN 'missing_type'
                       WHEN compra < 0 OR venta < 0 THEN 'negative_price' END AS reason
  FROM (SELECT *, {_INSTANT_SQL} AS instant FROM quote_ticks))
WHERE reason IS NOT NULL
"""


def write_validated_ticks(ticks: DataFrame, usable_path: str, quarantine_path: str) -> DataFrame:
    """Write usable ticks and quarantined ticks (with their reason) apart.

    Returns the count per reason read back from the quarantine table, plus
    the count of usable ticks under reason ``usable``.
    """
    checked = quarantine_reason(with_instant(ticks))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    spark = ticks.sparkSession
    n_good = replace_table(good, usable_path, allow_empty=True)
    replace_table(bad, quarantine_path, allow_empty=True)
    counts = read_current(spark, quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("ticks"))
    return counts.unionByName(spark.createDataFrame([("usable", n_good)], "reason string, ticks long"))


def _readable_ticks(spark, base_dir):
    return readable(dated_ticks(spark, base_dir))


def quote_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low and close of the sell price per quote type and business date."""
    return daily_bars(_readable_ticks(spark, base_dir)).select("casa", "fecha", "open", "high", "low", "close", "ticks")


_READABLE_TICKS_SQL = f"""
SELECT *, CAST(timezone('UTC', instant) - INTERVAL 3 HOUR AS DATE) AS fecha FROM (
  SELECT *, {_INSTANT_SQL} AS instant FROM quote_ticks) WHERE casa IS NOT NULL AND instant IS NOT NULL
"""

QUOTE_DAILY_BARS_SQL = f"""
SELECT casa, fecha, arg_min(venta, (instant, tick_id)) AS open, max(venta) AS high, min(venta) AS low,
       arg_max(venta, (instant, tick_id)) AS close, count(*) AS ticks
FROM ({_READABLE_TICKS_SQL}) WHERE venta IS NOT NULL GROUP BY casa, fecha
"""


def approx_distinct_types_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Readable ticks per business day and an estimate of the distinct quote types among them.

    HyperLogLog++ sketches merge map-side; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return (
        _readable_ticks(spark, base_dir)
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("ticks"), F.approx_count_distinct("casa", rsd).cast("double").alias("approx_types"))
    )


def approx_tick_price_median(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median intraday sell price per quote type and business day."""
    priced = _readable_ticks(spark, base_dir).where(F.col("venta").isNotNull())
    return priced.groupBy("casa", "fecha").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("venta", 0.5, accuracy).alias("median")
    )


def tick_streak_variation(spark: SparkSession, base_dir: str, target_rows: int = 2_000_000) -> DataFrame:
    """Per readable tick, the sell-price move since the quote type's price last changed.

    A quote type may hold a large share of all ticks.  If one has more than
    ``target_rows``, ticks are ordered in evenly sized buckets.  The raw feed
    gives the sizes, since counting readable ticks would parse every instant.
    """
    ticks = _readable_ticks(spark, base_dir).select("tick_id", "casa", "instant", "venta")
    marked = mark_sized_streaks(ticks, "venta", ["instant", "tick_id"], ["casa"], target_rows, read_table(spark, base_dir, "quote_ticks"))
    out = marked.withColumn("variation_pct", pct_change(F.col("venta"), F.col("previous_value")))
    return out.select("tick_id", "casa", "instant", "venta", "variation_pct")


TICK_STREAK_VARIATION_SQL = f"""
SELECT tick_id, casa, instant, venta, {MOVE_SQL.format(value="venta")} AS variation_pct
FROM ({STREAKS_SQL.format(rows=_READABLE_TICKS_SQL, value="venta", series="casa", order="instant, tick_id")})
"""


def intraday_gap_as_of(spark: SparkSession, base_dir: str, target_rows: int = 2_000_000) -> DataFrame:
    """Percent premium of every live quote over the official sell price in force at its instant.

    The official price is that of the latest official tick at or before the
    quote's own instant, whatever its day and however late it arrived.
    """
    ticks = _readable_ticks(spark, base_dir).select("tick_id", "casa", "instant", "venta")
    official = F.col("casa") == "oficial"
    priced = value_in_force(ticks, official, "venta", at="instant", ties=["tick_id"], output="dolar_oficial", target_rows=target_rows)
    return priced.where(~official).withColumn("brecha_pct", pct_change(F.col("venta"), F.col("dolar_oficial")))


INTRADAY_GAP_AS_OF_SQL = f"""
WITH t AS ({_READABLE_TICKS_SQL}),
o AS (SELECT instant, arg_max_null(venta, tick_id) AS dolar_oficial FROM t WHERE casa = 'oficial' GROUP BY instant)
SELECT t.tick_id, t.casa, t.instant, t.venta, o.dolar_oficial,
       round((t.venta - o.dolar_oficial) / nullif(o.dolar_oficial, 0) * 100 * 100) / 100 + 0.0 AS brecha_pct
FROM t ASOF LEFT JOIN o ON t.instant >= o.instant WHERE t.casa <> 'oficial'
"""


def tick_arrival_lag_report(spark: SparkSession, base_dir: str, late_seconds: int = 3600) -> DataFrame:
    """How late intraday quotes arrive, per quote type and business day.

    The lag of a readable tick is ``received_at`` minus its instant, in
    seconds.  Per ``(casa, fecha)``: ticks, late ticks (lag above
    ``late_seconds``), the largest lag and an approximate 95th percentile;
    the figures size the lateness a streaming job must accept.
    """
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("instant"))
    ticks = _readable_ticks(spark, base_dir).withColumn("lag_seconds", lag / F.lit(1_000_000.0))
    return ticks.groupBy("casa", "fecha").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("lag_seconds") > late_seconds, F.lit(1))).alias("late_ticks"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.percentile_approx("lag_seconds", 0.95, 10_000).alias("p95_lag_seconds"),
    )


TICK_ARRIVAL_LAG_REPORT_EXACT_SQL = f"""
SELECT casa, fecha, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(instant) > CAST(3600 AS BIGINT) * 1000000) AS late_ticks,
       max((epoch_us(received_at) - epoch_us(instant)) / 1000000.0) AS max_lag_seconds
FROM ({_READABLE_TICKS_SQL}) GROUP BY 1, 2
"""
