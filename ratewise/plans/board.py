"""Board jobs: the headline board, its history, freshness and anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import pct_change
from ratewise.operators.board import BoardSeries, board_as_of, indicator_board
from ratewise.operators.overlay import last_wins
from ratewise.plans import marts
from ratewise.plans.quotes import EXCHANGE_RATE_GAP_SQL, QUOTE_STREAK_VARIATION_SQL, STAGE_QUOTES_SQL, staged_quotes
from ratewise.plans.rates import HEADLINE_INFLATION, INFLATION_ROLLING_12M_SQL, STAGE_MONTHLY_RATES_SQL, staged_rates
from ratewise.plans.risk import HEADLINE_SERIES, RISK_INDEX_STREAK_VARIATION_SQL, STAGE_RISK_INDEX_SQL, staged_index
from ratewise.plans.series import (
    RESOLVE_SERIES_SQL,
    SERIES_STREAK_VARIATION_SQL,
    STAGE_SERIES_OBSERVATIONS_SQL,
    reserves_observations,
    staged_observations,
)

def headline_series(
    risk_variation: DataFrame,
    inflation: DataFrame,
    reserves_variation: DataFrame,
    quote_variation: DataFrame,
) -> list[BoardSeries]:
    """The series behind the board, each filtered to its headline series.

    Inputs are the marts (``reserves_variation`` already narrowed to the
    reserves series).  The filters are on window partition keys, so Catalyst
    pushes them below the windows and into the scans.
    """
    risk = risk_variation.where(F.col("serie") == HEADLINE_SERIES)
    inflation = inflation.where(F.col("serie") == HEADLINE_INFLATION)
    labels = marts.BOARD_LABELS
    quote_labels = {tipo: labels[5 + 2 * i : 7 + 2 * i] for i, tipo in enumerate(marts.BOARD_QUOTE_TYPES)}
    return [
        BoardSeries("riesgo_pais", risk, ["pos"], [(labels[0], "riesgo_pais")]),
        BoardSeries(
            "inflacion",
            inflation,
            ["pos"],
            [(labels[1], "inflacion_mensual_pct"), (labels[2], "inflacion_acumulada_12m_pct")],
        ),
        BoardSeries("reservas", reserves_variation, ["page_offset", "item"], [(labels[3], "valor"), (labels[4], marts.VARIATION)]),
        BoardSeries(
            "dolar",
            quote_variation,
            [],
            [(None, "precio_venta"), (None, marts.VARIATION)],
            key="tipo_dolar",
            members=quote_labels,
        ),
    ]


def board_series(spark: SparkSession, base_dir: str) -> list[BoardSeries]:
    """Headline series computed from the landed tables under ``base_dir``, each feed narrowed first."""
    return headline_series(
        marts.risk_index_variation(staged_index(spark, base_dir).where(F.col("serie") == HEADLINE_SERIES)),
        marts.inflation_rolling(staged_rates(spark, base_dir).where(F.col("serie") == HEADLINE_INFLATION)),
        marts.series_variation(reserves_observations(spark, base_dir)),
        marts.quote_variation(staged_quotes(spark, base_dir).where(F.col("tipo_dolar").isin(*marts.BOARD_QUOTE_TYPES))),
    )


def latest_value_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline board: the newest value of each indicator, in long form (at most fifteen rows)."""
    return indicator_board(board_series(spark, base_dir)).select("indicador", "fecha", "valor")


def board_as_of_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline board as it stood on every official-quote day."""
    days = staged_quotes(spark, base_dir).where(F.col("tipo_dolar") == "oficial").select("fecha")
    return board_as_of(board_series(spark, base_dir), days).select("as_of", "indicador", "fecha", "valor")


def monthly_indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline indicators side by side, one row per month, each as of its own latest day in that month.

    A missing value on that day stays missing, and so does a month without
    data: nothing is carried over.  Each feed is read once.
    """
    quotes, price = staged_quotes(spark, base_dir), F.struct("precio_venta")
    daily = (
        quotes.where(F.col("tipo_dolar").isin("oficial", "blue"))
        .groupBy("fecha")
        .agg(*[F.max(F.when(F.col("tipo_dolar") == tipo, price)).alias(tipo) for tipo in ("oficial", "blue")])
        .withColumn("both", F.when(F.col("oficial").isNotNull() & F.col("blue").isNotNull(), True))
        .withColumn("gap", pct_change(F.col("blue.precio_venta"), F.col("oficial.precio_venta")))
    )
    month = F.last_day("fecha").alias("mes")

    def on_latest_day(value: str, present: str) -> F.Column:
        return F.max_by(value, F.when(F.col(present).isNotNull(), F.col("fecha")))

    by_month = [
        daily.groupBy(month).agg(
            on_latest_day("oficial.precio_venta", "oficial").alias("dolar_oficial"),
            on_latest_day("blue.precio_venta", "blue").alias("dolar_blue"),
            on_latest_day("gap", "both").alias("brecha_cambiaria_pct"),
        )
    ]
    single = [
        (staged_index(spark, base_dir).where(F.col("serie") == HEADLINE_SERIES), "riesgo_pais", "riesgo_pais", ["pos"]),
        (staged_rates(spark, base_dir).where(F.col("serie") == HEADLINE_INFLATION), "inflacion_mensual_pct", "inflacion_mensual_pct", ["pos"]),
        (reserves_observations(spark, base_dir), "valor", "reservas_millones_usd", ["page_offset", "item"]),
    ]
    for rows, value, name, ties in single:
        by_month.append(rows.groupBy(month).agg(F.max_by(value, F.struct("fecha", *ties)).alias(name)))
    names = ["dolar_oficial", "dolar_blue", "brecha_cambiaria_pct", *[name for _, _, name, _ in single]]
    stacked = by_month[0]
    for other in by_month[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    # At most one row of each feed in a month.
    return stacked.groupBy(F.col("mes").alias("fecha")).agg(*[F.max(name).alias(name) for name in names])


def series_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each series of each feed lags the newest date of its feed."""
    feeds = (
        staged_quotes(spark, base_dir).select(F.lit("quotes").alias("feed"), F.col("tipo_dolar").alias("series"), "fecha")
        .unionByName(staged_rates(spark, base_dir).select(F.lit("monthly_rates").alias("feed"), F.col("serie").alias("series"), "fecha"))
        .unionByName(staged_index(spark, base_dir).select(F.lit("risk_index").alias("feed"), F.col("serie").alias("series"), "fecha"))
        .unionByName(
            staged_observations(spark, base_dir).select(
                F.lit("series").alias("feed"), F.col("idVariable").cast("string").alias("series"), "fecha"
            )
        )
    )
    per_series = feeds.groupBy("feed", "series").agg(F.max("fecha").alias("last_fecha"), F.count(F.lit(1)).alias("rows"))
    # One row per feed: four rows, a size fixed by the job itself.
    newest = per_series.groupBy("feed").agg(F.max("last_fecha").alias("_newest"))
    return per_series.join(F.broadcast(newest), "feed").select(
        "feed", "series", "last_fecha", "rows", F.datediff("_newest", "last_fecha").alias("lag_days")
    )


def _scored_moves(df: DataFrame, feed: str, series: str, value: str, order: list[str], lookback: int, threshold: float) -> DataFrame:
    w = Window.partitionBy("series").orderBy(*order)
    recent = w.rowsBetween(-lookback, -1)
    moves = (
        df.select(F.lit(feed).alias("feed"), F.col(series).cast("string").alias("series"), "fecha", *[c for c in order if c != "fecha"], F.col(value).cast("double").alias("value"))
        .withColumn("move_pct", pct_change(F.col("value"), F.lag("value").over(w), None))
    )
    scored = (
        moves.withColumn("baseline_mean", F.avg("move_pct").over(recent))
        .withColumn("baseline_std", F.stddev_samp("move_pct").over(recent))
        .withColumn("_seen", F.count("move_pct").over(recent))
        .withColumn("zscore", F.try_divide(F.col("move_pct") - F.col("baseline_mean"), F.col("baseline_std")))
    )
    # After a flat run there is no spread to measure a move by: any move is unusual.
    off_flat = (F.col("baseline_std") == 0) & (F.col("move_pct") != F.col("baseline_mean"))
    return scored.select(
        "feed",
        "series",
        "fecha",
        "value",
        "move_pct",
        "baseline_mean",
        "baseline_std",
        "zscore",
        (F.coalesce(F.abs("zscore") > threshold, off_flat, F.lit(False)) & (F.col("_seen") >= lookback // 2)).alias("is_anomaly"),
    )


def indicator_anomaly_flags(spark: SparkSession, base_dir: str, lookback: int = 20, threshold: float = 4.0) -> DataFrame:
    """Daily moves of quotes, risk index and reserves scored against each series' recent moves.

    A move is the percent change from the previous observation of the same
    series; the risk index keeps its last delivered value of each day.  Its baseline is the mean and sample standard deviation of the
    ``lookback`` moves before it; ``zscore`` measures the distance from the
    baseline, and ``is_anomaly`` marks ``|zscore| > threshold`` once at least
    half the lookback is available.  Every row with a value is scored.
    """
    quotes = staged_quotes(spark, base_dir)
    # One index value per series and day (the last delivered), so a day's
    # repeats neither count as moves nor crowd one task.
    index = last_wins(staged_index(spark, base_dir), ["serie", "fecha"], ["pos"], ["riesgo_pais", "pos"])
    # A page without results elsewhere in the feed does not stop this report.
    reserves = reserves_observations(spark, base_dir, strict=False)
    return (
        _scored_moves(quotes, "quotes", "tipo_dolar", "precio_venta", ["fecha"], lookback, threshold)
        .unionByName(_scored_moves(index, "risk_index", "serie", "riesgo_pais", ["fecha", "pos"], lookback, threshold))
        .unionByName(_scored_moves(reserves, "reserves", "idVariable", "valor", ["fecha", "page_offset", "item"], lookback, threshold))
    )


# The series behind the board, newest first within each, as plain SQL.
_BOARD_SERIES_SQL = f"""
q AS ({QUOTE_STREAK_VARIATION_SQL}),
rk AS ({RISK_INDEX_STREAK_VARIATION_SQL}),
inf AS ({INFLATION_ROLLING_12M_SQL}),
sv AS ({SERIES_STREAK_VARIATION_SQL}),
rs AS ({RESOLVE_SERIES_SQL}),
names(tipo, short) AS (VALUES ('oficial', 'oficial'), ('blue', 'blue'), ('contadoconliqui', 'ccl'),
                              ('bolsa', 'mep'), ('mayorista', 'mayorista')),
long_rows AS (
  SELECT 'riesgo_pais' AS indicador, fecha, pos AS t1, 0 AS t2, CAST(riesgo_pais AS DOUBLE) AS valor
  FROM rk WHERE serie = 'riesgo_pais'
  UNION ALL SELECT 'inflacion_mensual_pct', fecha, pos, 0, inflacion_mensual_pct FROM inf WHERE serie = 'ipc_nacional'
  UNION ALL SELECT 'inflacion_acumulada_12m_pct', fecha, pos, 0, inflacion_acumulada_12m_pct FROM inf WHERE serie = 'ipc_nacional'
  UNION ALL SELECT 'reservas_millones_usd', sv.fecha, sv.page_offset, sv.item, sv.valor
  FROM sv JOIN rs ON sv.idVariable = rs.idVariable AND rs.target = 'raw_reservas_bcra' AND rs.status = 'resolved'
  UNION ALL SELECT 'reservas_variacion_pct', sv.fecha, sv.page_offset, sv.item, sv.variacion_desde_ultimo_cambio_pct
  FROM sv JOIN rs ON sv.idVariable = rs.idVariable AND rs.target = 'raw_reservas_bcra' AND rs.status = 'resolved'
  UNION ALL SELECT 'dolar_' || n.short || '_precio', q.fecha, 0, 0, q.precio_venta FROM q JOIN names n ON q.tipo_dolar = n.tipo
  UNION ALL SELECT 'dolar_' || n.short || '_variacion_pct', q.fecha, 0, 0, q.variacion_desde_ultimo_cambio_pct
  FROM q JOIN names n ON q.tipo_dolar = n.tipo
)
"""

LATEST_VALUE_BOARD_SQL = f"""
WITH {_BOARD_SERIES_SQL}
SELECT indicador, fecha, valor FROM (
  SELECT *, row_number() OVER (PARTITION BY indicador ORDER BY fecha DESC, t1 DESC, t2 DESC) AS rn FROM long_rows)
WHERE rn = 1
"""

BOARD_AS_OF_HISTORY_SQL = f"""
WITH {_BOARD_SERIES_SQL},
days AS (SELECT DISTINCT fecha AS as_of FROM q WHERE tipo_dolar = 'oficial')
SELECT as_of, indicador, fecha, valor FROM (
  SELECT d.as_of, l.*, row_number() OVER (PARTITION BY d.as_of, l.indicador ORDER BY l.fecha DESC, l.t1 DESC, l.t2 DESC) AS rn
  FROM days d JOIN long_rows l ON l.fecha <= d.as_of)
WHERE rn = 1
"""

SERIES_FRESHNESS_SQL = f"""
WITH f AS (
  SELECT 'quotes' AS feed, tipo_dolar AS series, fecha FROM ({STAGE_QUOTES_SQL})
  UNION ALL SELECT 'monthly_rates', serie, fecha FROM ({STAGE_MONTHLY_RATES_SQL})
  UNION ALL SELECT 'risk_index', serie, fecha FROM ({STAGE_RISK_INDEX_SQL})
  UNION ALL SELECT 'series', CAST(idVariable AS VARCHAR), fecha FROM ({STAGE_SERIES_OBSERVATIONS_SQL})
),
g AS (SELECT feed, series, max(fecha) AS last_fecha, count(*) AS rows FROM f GROUP BY 1, 2)
SELECT feed, series, last_fecha, rows,
       CAST(date_diff('day', last_fecha, max(last_fecha) OVER (PARTITION BY feed)) AS INTEGER) AS lag_days
FROM g
"""

MONTHLY_INDICATOR_PANEL_SQL = f"""
WITH q AS ({STAGE_QUOTES_SQL}),
v AS (
  SELECT 'oficial' AS name, fecha, 0 AS t1, 0 AS t2, precio_venta AS valor FROM q WHERE tipo_dolar = 'oficial'
  UNION ALL SELECT 'blue', fecha, 0, 0, precio_venta FROM q WHERE tipo_dolar = 'blue'
  UNION ALL SELECT 'gap', fecha, 0, 0, brecha_cambiaria_pct FROM ({EXCHANGE_RATE_GAP_SQL})
  UNION ALL SELECT 'risk', fecha, pos, 0, riesgo_pais FROM ({STAGE_RISK_INDEX_SQL}) WHERE serie = 'riesgo_pais'
  UNION ALL SELECT 'rate', fecha, pos, 0, inflacion_mensual_pct FROM ({STAGE_MONTHLY_RATES_SQL}) WHERE serie = 'ipc_nacional'
  UNION ALL SELECT 'reserves', o.fecha, o.page_offset, o.item, o.valor FROM ({STAGE_SERIES_OBSERVATIONS_SQL}) o
    JOIN ({RESOLVE_SERIES_SQL}) r ON o.idVariable = r.idVariable AND r.target = 'raw_reservas_bcra' AND r.status = 'resolved'
),
l AS (SELECT *, last_day(fecha) AS mes FROM v
      QUALIFY row_number() OVER (PARTITION BY name, last_day(fecha) ORDER BY fecha DESC, t1 DESC, t2 DESC) = 1)
SELECT mes AS fecha, max(valor) FILTER (name = 'oficial') AS dolar_oficial, max(valor) FILTER (name = 'blue') AS dolar_blue,
       max(valor) FILTER (name = 'gap') AS brecha_cambiaria_pct, CAST(max(valor) FILTER (name = 'risk') AS BIGINT) AS riesgo_pais,
       max(valor) FILTER (name = 'rate') AS inflacion_mensual_pct, max(valor) FILTER (name = 'reserves') AS reservas_millones_usd
FROM l GROUP BY mes
"""
