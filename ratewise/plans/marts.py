"""Marts: the derived series behind the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.compare import spread
from ratewise.operators.compounding import rolling_compound_by_day
from ratewise.functions import pct_change
from ratewise.operators.streaks import mark_sized_streaks, streak_variation

VARIATION = "variacion_desde_ultimo_cambio_pct"

# The board's indicator labels, in board order: the risk index, inflation,
# reserves, then price and variation of five quote types (quote type in
# brackets).
BOARD_LABELS = (
    "riesgo_pais",
    "inflacion_mensual_pct",
    "inflacion_acumulada_12m_pct",
    "reservas_millones_usd",
    "reservas_variacion_pct",
    "dolar_oficial_precio",  # oficial
    "dolar_oficial_variacion_pct",
    "dolar_blue_precio",  # blue
    "dolar_blue_variacion_pct",
    "dolar_ccl_precio",  # contadoconliqui
    "dolar_ccl_variacion_pct",
    "dolar_mep_precio",  # bolsa
    "dolar_mep_variacion_pct",
    "dolar_mayorista_precio",  # mayorista
    "dolar_mayorista_variacion_pct",
)

# Quote type of each pair of quote labels above.
BOARD_QUOTE_TYPES = ("oficial", "blue", "contadoconliqui", "bolsa", "mayorista")

# Start of the displayed compounded inflation.
INFLATION_DISPLAY_SINCE = "2015-01-01"


def quote_variation(staged_quotes: DataFrame, block: Column | None = None) -> DataFrame:
    """Sell-price move of every quote type since its last different price.

    ``block`` cuts each series into parts that are ordered on their own.
    """
    return streak_variation(
        staged_quotes.select("fecha", "tipo_dolar", "precio_venta"),
        value="precio_venta",
        order=["fecha"],
        keys=["tipo_dolar"],
        block=block,
    ).select("fecha", "tipo_dolar", "precio_venta", VARIATION)


# Rows above which a series' window is split into (day, position) buckets.
SERIES_BUCKET_ROWS = 2_000_000


def risk_index_variation(staged_index: DataFrame, target_rows: int = SERIES_BUCKET_ROWS) -> DataFrame:
    """Move of every risk index series since its last different whole-number value.

    The feed keeps repeated days, so a series is not bounded by the
    calendar; series above ``target_rows`` rows are ordered in buckets (see
    ``mark_sized_streaks``).
    """
    marked = mark_sized_streaks(staged_index, "riesgo_pais", ["fecha", "pos"], ["serie"], target_rows)
    return marked.withColumn(VARIATION, pct_change(F.col("riesgo_pais"), F.col("previous_value"))).select(
        "pos", "serie", "fecha", "riesgo_pais", VARIATION
    )


def series_variation(staged_observations: DataFrame) -> DataFrame:
    """Move of every catalog series level since its last different value.

    Refetched pages are combined map-side before this window, and a series
    is daily observations since 2003, so one series' window is bounded by
    the calendar.
    """
    return streak_variation(
        staged_observations, value="valor", order=["fecha", "page_offset", "item"], keys=["idVariable"]
    ).select("idVariable", "page_offset", "item", "fecha", "valor", VARIATION)


def inflation_rolling(
    staged_rates: DataFrame, since: str | None = INFLATION_DISPLAY_SINCE, target_rows: int = 2_000_000
) -> DataFrame:
    """Twelve-row compounded inflation per series, computed on all rows and shown from ``since``.

    The trim is a filter above the window, which Catalyst keeps there, so
    early rows still feed the first displayed frames.
    """
    out = rolling_compound_by_day(staged_rates, "inflacion_mensual_pct", ["serie"], "fecha", "pos", target_rows=target_rows)
    if since is not None:
        out = out.where(F.col("fecha") >= F.lit(since).cast("date"))
    return out.select("pos", "serie", "fecha", "inflacion_mensual_pct", "inflacion_acumulada_12m_pct")


def exchange_rate_gap(staged_quotes: DataFrame) -> DataFrame:
    """Daily premium of the informal (blue) sell price over the official one."""
    return spread(
        staged_quotes,
        series="tipo_dolar",
        base="oficial",
        other="blue",
        value="precio_venta",
        on="fecha",
        base_name="dolar_oficial",
        other_name="dolar_blue",
        output="brecha_cambiaria_pct",
    )
