"""Staging: type, rename and filter the raw feeds.

Casts are strict: a malformed date fails the job rather than becoming NULL.
NULL filters test the raw columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import strict_date
from ratewise.operators.overlay import last_wins
from ratewise.sources.pages import page_observations, without_superseded

# Staged column order of each table.
STAGED_QUOTES = ("fecha", "tipo_dolar", "precio_compra", "precio_venta")
STAGED_RATES = ("pos", "serie", "fecha", "inflacion_mensual_pct")
STAGED_INDEX = ("pos", "serie", "fecha", "riesgo_pais")
STAGED_OBSERVATIONS = ("idVariable", "page_offset", "item", "fecha", "valor")


def stage_quotes(raw: DataFrame, position: str | None = "seq") -> DataFrame:
    """Daily quotes: one record per quote type and day, prices kept even when NULL.

    Rows with NULL ``casa`` or ``fecha`` are dropped.  When ``position`` is
    given, the record with the largest position wins a repeated key; a raw
    table that already holds one record per key can pass ``None``.
    ``tipo_dolar`` keeps the raw text exactly (case and spaces matter).

    The dedup is a grouped aggregate on ``(casa, fecha)``: copies of one key
    are combined map-side before the shuffle, however many there are.
    """
    kept = raw.where(F.col("casa").isNotNull() & F.col("fecha").isNotNull())
    if position is not None:
        kept = last_wins(kept, ["casa", "fecha"], [position], ["compra", "venta"])
    return kept.select(
        strict_date("fecha").alias("fecha"),
        F.col("casa").alias("tipo_dolar"),
        F.col("compra").cast("double").alias("precio_compra"),
        F.col("venta").cast("double").alias("precio_venta"),
    )


def stage_monthly_rates(raw: DataFrame) -> DataFrame:
    """Monthly rates per series; rows with NULL date or value dropped, repeats kept."""
    return raw.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull()).select(
        "pos",
        "serie",
        strict_date("fecha").alias("fecha"),
        F.col("valor").cast("double").alias("inflacion_mensual_pct"),
    )


def stage_risk_index(raw: DataFrame) -> DataFrame:
    """Risk index per series as whole numbers (halves away from zero); NULL date or value dropped."""
    return raw.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull()).select(
        "pos",
        "serie",
        strict_date("fecha").alias("fecha"),
        F.round(F.col("valor").cast("double"), 0).cast("long").alias("riesgo_pais"),
    )


def flatten_pages(pages: DataFrame, strict: bool = True) -> DataFrame:
    """Raw observations of the latest fetch of every page: ``idVariable, page_offset, item, fecha, valor``.

    With ``strict`` a counted page without results fails the job.
    """
    return page_observations(without_superseded(pages), strict=strict)


def stage_series_observations(pages: DataFrame) -> DataFrame:
    """Daily levels of every landed series, typed; NULL date or value dropped."""
    obs = flatten_pages(pages)
    return obs.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull()).select(
        "idVariable", "page_offset", "item", strict_date("fecha").alias("fecha"), "valor"
    )
