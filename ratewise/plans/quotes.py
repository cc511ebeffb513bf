"""Daily quote jobs: staging, streak variation, gaps, comparisons and reports.

Every function named after a query takes ``(spark, base_dir)``, reads the
landed tables under ``base_dir`` and returns the result DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(for DuckDB), and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.compare import premium_over_base, side_by_side
from ratewise.operators.latest import latest, top_k
from ratewise.operators.smoothing import ewma
from ratewise.operators.streaks import change_log
from ratewise.plans import marts
from ratewise.plans.statements import MOVE_SQL, STREAKS_SQL
from ratewise.plans.staging import stage_quotes as _stage_quotes
from ratewise.sources.tables import read_table

NAMED_TYPES = ("oficial", "blue", "contadoconliqui", "bolsa", "mayorista")


def staged_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_quotes(read_table(spark, base_dir, "quote_history"))


def stage_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw quote history typed and renamed, one record per quote type and day (largest seq wins)."""
    return staged_quotes(spark, base_dir)


STAGE_QUOTES_SQL = """
SELECT CAST(fecha AS DATE) AS fecha, casa AS tipo_dolar,
       CAST(compra AS DOUBLE) AS precio_compra, CAST(venta AS DOUBLE) AS precio_venta
FROM (SELECT *, row_number() OVER (PARTITION BY casa, fecha ORDER BY seq DESC) AS rn
      FROM quote_history WHERE casa IS NOT NULL AND fecha IS NOT NULL)
WHERE rn = 1
"""


def quote_streak_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: per quote type and day, the sell-price move since the price last changed."""
    return marts.quote_variation(staged_quotes(spark, base_dir))


def blocked_quote_streak_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same move with every series cut at year ends, for histories too long for one task."""
    return marts.quote_variation(staged_quotes(spark, base_dir), block=F.year("fecha"))


_QUOTE_STREAKS_SQL = STREAKS_SQL.format(rows=STAGE_QUOTES_SQL, value="precio_venta", series="tipo_dolar", order="fecha")
_MOVE = f"{MOVE_SQL.format(value='precio_venta')} AS variacion_desde_ultimo_cambio_pct"

QUOTE_STREAK_VARIATION_SQL = f"SELECT fecha, tipo_dolar, precio_venta, {_MOVE} FROM ({_QUOTE_STREAKS_SQL})"


def _change_log(staged: DataFrame) -> DataFrame:
    return change_log(
        staged.select("fecha", "tipo_dolar", "precio_venta"),
        value="precio_venta",
        order=["fecha"],
        keys=["tipo_dolar"],
    ).select("tipo_dolar", "fecha", "precio_venta", "precio_anterior", marts.VARIATION)


def quote_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the days on which a quote type's sell price changed, with the price it left."""
    return _change_log(staged_quotes(spark, base_dir))


QUOTE_CHANGE_LOG_SQL = f"""
SELECT tipo_dolar, fecha, precio_venta, replaced.value AS precio_anterior, {_MOVE}
FROM ({_QUOTE_STREAKS_SQL}) WHERE opening IS NOT NULL AND streak_id > 1
"""


def largest_moves_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest sell-price changes of every quote type, by absolute percent move."""
    moves = _change_log(staged_quotes(spark, base_dir)).where(F.col(marts.VARIATION).isNotNull())
    ranked = top_k(
        moves,
        [F.abs(F.col(marts.VARIATION)).desc(), F.col("fecha").desc()],
        keys=["tipo_dolar"],
        k=k,
    )
    return ranked.select("tipo_dolar", "rank", "fecha", "precio_venta", marts.VARIATION)


LARGEST_MOVES_TOP_K_SQL = f"""
WITH moves AS ({QUOTE_CHANGE_LOG_SQL}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tipo_dolar
          ORDER BY abs(variacion_desde_ultimo_cambio_pct) DESC, fecha DESC) AS INTEGER) AS rank
  FROM moves WHERE variacion_desde_ultimo_cambio_pct IS NOT NULL
)
SELECT tipo_dolar, rank, fecha, precio_venta, variacion_desde_ultimo_cambio_pct FROM ranked WHERE rank <= 5
"""


def approx_variation_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price changes per quote type.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, so millions of series cost one small shuffle; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    moves = _change_log(staged_quotes(spark, base_dir)).where(F.col(marts.VARIATION).isNotNull())
    q = F.percentile_approx(marts.VARIATION, [0.5, 0.9, 0.99], accuracy)
    return (
        moves.groupBy("tipo_dolar")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("tipo_dolar", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def exchange_rate_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily percent premium of the informal sell price over the official one."""
    return marts.exchange_rate_gap(staged_quotes(spark, base_dir))


EXCHANGE_RATE_GAP_SQL = f"""
WITH s AS ({STAGE_QUOTES_SQL})
SELECT o.fecha, o.precio_venta AS dolar_oficial, b.precio_venta AS dolar_blue,
       round((b.precio_venta - o.precio_venta) / nullif(o.precio_venta, 0) * 100 * 100) / 100 + 0.0
         AS brecha_cambiaria_pct
FROM s o JOIN s b ON o.fecha = b.fecha
WHERE o.tipo_dolar = 'oficial' AND b.tipo_dolar = 'blue'
"""


def latest_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest staged quote of every quote type (a NULL price on that day is kept)."""
    staged = staged_quotes(spark, base_dir)
    return latest(staged, order=["fecha"], keys=["tipo_dolar"], columns=["fecha", "precio_venta"])


LATEST_PER_SERIES_SQL = f"""
WITH s AS ({STAGE_QUOTES_SQL})
SELECT tipo_dolar, fecha, precio_venta FROM (
  SELECT *, row_number() OVER (PARTITION BY tipo_dolar ORDER BY fecha DESC) AS rn FROM s) WHERE rn = 1
"""


def quote_side_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sell prices of the five named quote types side by side, one row per day."""
    return side_by_side(staged_quotes(spark, base_dir), "tipo_dolar", NAMED_TYPES, "precio_venta", "fecha")


QUOTE_SIDE_BY_SIDE_SQL = f"""
WITH s AS ({STAGE_QUOTES_SQL})
SELECT fecha,
  max(CASE WHEN tipo_dolar = 'oficial' THEN precio_venta END) AS oficial,
  max(CASE WHEN tipo_dolar = 'blue' THEN precio_venta END) AS blue,
  max(CASE WHEN tipo_dolar = 'contadoconliqui' THEN precio_venta END) AS contadoconliqui,
  max(CASE WHEN tipo_dolar = 'bolsa' THEN precio_venta END) AS bolsa,
  max(CASE WHEN tipo_dolar = 'mayorista' THEN precio_venta END) AS mayorista
FROM s WHERE tipo_dolar IN ('oficial', 'blue', 'contadoconliqui', 'bolsa', 'mayorista')
GROUP BY fecha
"""


def all_types_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium of every quote type's sell price over the official one, on shared days."""
    staged = staged_quotes(spark, base_dir)
    out = premium_over_base(
        staged, "tipo_dolar", "oficial", "precio_venta", "fecha", base_name="dolar_oficial", output="brecha_pct"
    )
    return out.select("tipo_dolar", "fecha", "precio_venta", "dolar_oficial", "brecha_pct")


ALL_TYPES_GAP_SQL = f"""
WITH s AS ({STAGE_QUOTES_SQL})
SELECT x.tipo_dolar, x.fecha, x.precio_venta, o.precio_venta AS dolar_oficial,
       round((x.precio_venta - o.precio_venta) / nullif(o.precio_venta, 0) * 100 * 100) / 100 + 0.0 AS brecha_pct
FROM s x JOIN s o ON x.fecha = o.fecha AND o.tipo_dolar = 'oficial'
WHERE x.tipo_dolar <> 'oficial'
"""


def ewma_quote_smoothing(spark: SparkSession, base_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed sell price per quote type, in date order."""
    staged = staged_quotes(spark, base_dir).select("tipo_dolar", "fecha", "precio_venta")
    return ewma(staged, "precio_venta", order=["fecha"], keys=["tipo_dolar"], alpha=alpha, output="smoothed")


def history_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote history keys delivered more than once: how many, whether they disagree, which one is kept."""
    raw = read_table(spark, base_dir, "quote_history").where(
        F.col("casa").isNotNull() & F.col("fecha").isNotNull()
    )
    prices = F.struct("compra", "venta")
    return (
        raw.groupBy("casa", "fecha")
        .agg(
            F.count(F.lit(1)).alias("records"),
            (~F.min(prices).eqNullSafe(F.max(prices))).alias("conflicting"),
            F.max("seq").alias("kept_seq"),
        )
        .where(F.col("records") >= 2)
    )


HISTORY_DUPLICATE_REPORT_SQL = """
SELECT casa, fecha, count(*) AS records,
       count(DISTINCT (compra, venta)) > 1 AS conflicting, max(seq) AS kept_seq
FROM quote_history WHERE casa IS NOT NULL AND fecha IS NOT NULL
GROUP BY casa, fecha HAVING count(*) >= 2
"""


def quote_weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly open, high, low and close of the daily sell price per quote type.

    Weeks start on Monday.  Days with a NULL price are left out; ``days`` is
    the number of priced days in the week.  Open and close are the first and
    last priced days.
    """
    staged = staged_quotes(spark, base_dir).where(F.col("precio_venta").isNotNull())
    return (
        staged.withColumn("semana", F.date_trunc("week", "fecha").cast("date"))
        .groupBy("tipo_dolar", "semana")
        .agg(
            F.min_by("precio_venta", "fecha").alias("open"),
            F.max("precio_venta").alias("high"),
            F.min("precio_venta").alias("low"),
            F.max_by("precio_venta", "fecha").alias("close"),
            F.count(F.lit(1)).alias("days"),
        )
    )


QUOTE_WEEKLY_BARS_SQL = f"""
SELECT tipo_dolar, CAST(date_trunc('week', fecha) AS DATE) AS semana,
       arg_min(precio_venta, fecha) AS open, max(precio_venta) AS high, min(precio_venta) AS low,
       arg_max(precio_venta, fecha) AS close, count(*) AS days
FROM ({STAGE_QUOTES_SQL}) WHERE precio_venta IS NOT NULL GROUP BY 1, 2
"""
