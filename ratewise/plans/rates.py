"""Monthly rate jobs: staging, compounding, index chaining, gaps and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators.compounding import calendar_compound, checked_rate, cumulative_index_by_day, later_growth, month_number
from ratewise.operators.models import ar1_forecast
from ratewise.operators.overlay import last_wins
from ratewise.plans import marts
from ratewise.plans.quotes import STAGE_QUOTES_SQL, staged_quotes
from ratewise.plans.staging import stage_monthly_rates as _stage_rates
from ratewise.sources.tables import read_table


HEADLINE_INFLATION = "ipc_nacional"


def staged_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_rates(read_table(spark, base_dir, "monthly_rates"))


def stage_monthly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rates typed; rows with NULL date or value dropped, repeated months kept."""
    return staged_rates(spark, base_dir)


STAGE_MONTHLY_RATES_SQL = """
SELECT pos, serie, CAST(fecha AS DATE) AS fecha, CAST(valor AS DOUBLE) AS inflacion_mensual_pct
FROM monthly_rates WHERE fecha IS NOT NULL AND valor IS NOT NULL
"""


def inflation_rolling_12m(spark: SparkSession, base_dir: str, target_rows: int = 2_000_000) -> DataFrame:
    """Trailing twelve-row compounded inflation per series, shown from 2015 on."""
    return marts.inflation_rolling(staged_rates(spark, base_dir), target_rows=target_rows)


INFLATION_ROLLING_12M_SQL = f"""
WITH s AS ({STAGE_MONTHLY_RATES_SQL}),
w AS (
  SELECT *, exp(sum(ln(1 + inflacion_mensual_pct / 100)) OVER (PARTITION BY serie ORDER BY fecha, pos
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS f
  FROM s
)
SELECT pos, serie, fecha, inflacion_mensual_pct,
       round((f - 1) * 100 * 100) / 100 + 0.0 AS inflacion_acumulada_12m_pct
FROM w WHERE fecha >= DATE '2015-01-01'
"""


def _one_per_month(staged: DataFrame) -> DataFrame:
    """One rate per series and month, the largest ``pos`` winning (combined map-side)."""
    months = staged.withColumn("_month", F.trunc("fecha", "month"))
    return last_wins(months, ["serie", "_month"], ["pos"], ["fecha", "inflacion_mensual_pct"])


def rolling_compound_calendar_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compounded rate over the twelve calendar months ending at each month (missing months shrink it)."""
    monthly = _one_per_month(staged_rates(spark, base_dir))
    out = calendar_compound(monthly, "inflacion_mensual_pct", "fecha", keys=["serie"])
    return out.select("serie", "fecha", "months_used", "compounded_12m_pct")


ROLLING_COMPOUND_CALENDAR_12M_SQL = f"""
WITH s AS ({STAGE_MONTHLY_RATES_SQL}),
m AS (
  SELECT serie, fecha, inflacion_mensual_pct AS r,
         year(fecha) * 12 + month(fecha) - 1 AS mn
  FROM (SELECT *, row_number() OVER (PARTITION BY serie, date_trunc('month', fecha) ORDER BY pos DESC) AS rn FROM s)
  WHERE rn = 1
)
SELECT a.serie, a.fecha, count(*) AS months_used,
       round((exp(sum(ln(1 + b.r / 100))) - 1) * 100 * 100) / 100 + 0.0 AS compounded_12m_pct
FROM m a JOIN m b ON a.serie = b.serie AND b.mn BETWEEN a.mn - 11 AND a.mn
GROUP BY a.serie, a.fecha
"""


def cumulative_rate_index(spark: SparkSession, base_dir: str, target_rows: int = 2_000_000) -> DataFrame:
    """Each monthly rate series chained into an index based at 100 before its first month."""
    staged = staged_rates(spark, base_dir)
    out = cumulative_index_by_day(staged, "inflacion_mensual_pct", ["serie"], "fecha", "pos", target_rows=target_rows)
    return out.select("pos", "serie", "fecha", "indice")


CUMULATIVE_RATE_INDEX_SQL = f"""
WITH s AS ({STAGE_MONTHLY_RATES_SQL})
SELECT pos, serie, fecha,
       100 * exp(sum(ln(1 + inflacion_mensual_pct / 100)) OVER (PARTITION BY serie ORDER BY fecha, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS indice
FROM s
"""


def missing_months_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months missing inside each rate series (between its first and last month).

    One ordered pass per series over its distinct months finds each gap to
    the next present month; only the missing months are generated.
    """
    # Distinct months first (combined map-side), so repeated rows never reach the window.
    months = staged_rates(spark, base_dir).select("serie", F.trunc("fecha", "month").alias("_m")).distinct()
    w = Window.partitionBy("serie").orderBy("_m")
    gaps = months.withColumn("_next", F.lead("_m").over(w)).where(F.col("_next") > F.add_months("_m", 1))
    missing = gaps.select(
        "serie",
        F.explode(F.sequence(F.add_months("_m", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    )
    return missing.select("serie", F.last_day("_m").alias("fecha"))


MISSING_MONTHS_REPORT_SQL = f"""
WITH s AS ({STAGE_MONTHLY_RATES_SQL}),
b AS (SELECT serie, min(date_trunc('month', fecha)) AS lo, max(date_trunc('month', fecha)) AS hi FROM s GROUP BY serie),
allm AS (SELECT serie, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM b)
SELECT a.serie, CAST(last_day(a.m) AS DATE) AS fecha FROM allm a
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.serie = a.serie AND date_trunc('month', s.fecha) = a.m)
"""


def rate_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's rate of every monthly rate series from its own history.

    Each series keeps one rate per month (the latest delivered).  A first-order
    autoregression ``r_t = a + b * r_(t-1)`` is fitted per series over pairs of
    consecutive calendar months with ordinary least squares (grouped
    ``regr_*`` aggregates); the forecast is ``a + b * r_last`` for the month
    after the last one.  With fewer than three pairs, or a constant history,
    the forecast is the mean of the last twelve rates.
    """
    monthly = _one_per_month(staged_rates(spark, base_dir)).select("serie", "fecha", F.col("inflacion_mensual_pct").alias("r"))
    return ar1_forecast(monthly, key="serie", date="fecha", value="r")


def real_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sell price of every quote type in money of the latest month with an inflation rate.

    A price grows by the rates of all months after its own.  NULL where the
    quote is older than the first rate.
    """
    national = _one_per_month(staged_rates(spark, base_dir).where(F.col("serie") == HEADLINE_INFLATION))
    rates = national.select(month_number("fecha").alias("_month"), "inflacion_mensual_pct")
    # Looking at every rate here stops the job for one that no price can grow by.
    latest = rates.agg(F.max("_month").alias("month"), F.min(checked_rate("inflacion_mensual_pct"))).first()["month"]
    quotes = staged_quotes(spark, base_dir).select("tipo_dolar", "fecha", "precio_venta")
    month = F.least(month_number("fecha"), F.lit(latest).cast("int")) if latest is not None else F.lit(None).cast("int")
    # One row per calendar month.
    growth = F.broadcast(later_growth(rates, "inflacion_mensual_pct", "_month"))
    return quotes.withColumn("_month", month).join(growth, "_month", "left").select(
        "tipo_dolar", "fecha", "precio_venta", (F.col("precio_venta") * F.col("growth")).alias("precio_real")
    )


REAL_PRICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT date_trunc('month', fecha) AS m, 1 + arg_max(inflacion_mensual_pct, pos) / 100 AS g
  FROM ({STAGE_MONTHLY_RATES_SQL}) WHERE serie = 'ipc_nacional' GROUP BY 1),
q AS (SELECT DISTINCT date_trunc('month', fecha) AS m FROM ({STAGE_QUOTES_SQL})),
f AS (SELECT q.m, coalesce(product(r.g), 1) AS later FROM q LEFT JOIN r ON r.m > q.m
      WHERE q.m >= (SELECT min(m) FROM r) GROUP BY q.m)
SELECT s.tipo_dolar, s.fecha, s.precio_venta, s.precio_venta * f.later AS precio_real
FROM ({STAGE_QUOTES_SQL}) s LEFT JOIN f ON f.m = date_trunc('month', s.fecha)
"""
