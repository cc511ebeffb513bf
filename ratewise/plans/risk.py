"""Risk index jobs: staging, streak variation, streaks and the latest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.latest import latest
from ratewise.operators.streaks import mark_sized_streaks
from ratewise.plans import marts
from ratewise.plans.statements import MOVE_SQL, STREAKS_SQL
from ratewise.plans.staging import stage_risk_index as _stage_index
from ratewise.sources.tables import read_table

HEADLINE_SERIES = "riesgo_pais"


def staged_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_index(read_table(spark, base_dir, "risk_index"))


def stage_risk_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk index typed as whole numbers; rows with NULL date or value dropped."""
    return staged_index(spark, base_dir)


STAGE_RISK_INDEX_SQL = """
SELECT pos, serie, CAST(fecha AS DATE) AS fecha,
       CAST(CASE WHEN valor >= 0 THEN floor(valor + 0.5) ELSE -floor(-valor + 0.5) END AS BIGINT) AS riesgo_pais
FROM risk_index WHERE fecha IS NOT NULL AND valor IS NOT NULL
"""


def risk_index_streak_variation(
    spark: SparkSession, base_dir: str, target_rows: int = marts.SERIES_BUCKET_ROWS
) -> DataFrame:
    """Per risk index series and day, the move since the last different whole-number value."""
    return marts.risk_index_variation(staged_index(spark, base_dir), target_rows)


_RISK_STREAKS_SQL = STREAKS_SQL.format(rows=STAGE_RISK_INDEX_SQL, value="riesgo_pais", series="serie", order="fecha, pos")

RISK_INDEX_STREAK_VARIATION_SQL = f"""
SELECT pos, serie, fecha, riesgo_pais, {MOVE_SQL.format(value="riesgo_pais")} AS variacion_desde_ultimo_cambio_pct
FROM ({_RISK_STREAKS_SQL})
"""


def streak_ids(spark: SparkSession, base_dir: str, target_rows: int = marts.SERIES_BUCKET_ROWS) -> DataFrame:
    """Number the runs of equal consecutive values of every risk index series."""
    marked = mark_sized_streaks(staged_index(spark, base_dir), "riesgo_pais", ["fecha", "pos"], ["serie"], target_rows)
    return marked.select("pos", "serie", "fecha", "streak_id")


STREAK_IDS_SQL = f"SELECT pos, serie, fecha, streak_id FROM ({_RISK_STREAKS_SQL})"


def streak_values(spark: SparkSession, base_dir: str, target_rows: int = marts.SERIES_BUCKET_ROWS) -> DataFrame:
    """Each run of equal risk index values as one row: value, first and last day, length.

    The collapse is a grouped aggregate on ``(serie, streak_id)``: a long
    streak is combined map-side.
    """
    marked = mark_sized_streaks(staged_index(spark, base_dir), "riesgo_pais", ["fecha", "pos"], ["serie"], target_rows)
    return marked.groupBy("serie", "streak_id").agg(
        F.min("riesgo_pais").alias("valor"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.count(F.lit(1)).alias("rows"),
    )


STREAK_VALUES_SQL = f"""
SELECT serie, streak_id, any_value(riesgo_pais) AS valor, min(fecha) AS first_fecha, max(fecha) AS last_fecha, count(*) AS rows
FROM ({_RISK_STREAKS_SQL}) GROUP BY serie, streak_id
"""


def latest_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest staged value of the headline risk index series (ties to the largest pos)."""
    headline = staged_index(spark, base_dir).where(F.col("serie") == HEADLINE_SERIES)
    return latest(headline, order=["fecha", "pos"], columns=["fecha", "riesgo_pais"])


LATEST_OVERALL_SQL = f"""
WITH s AS ({STAGE_RISK_INDEX_SQL})
SELECT fecha, riesgo_pais FROM s WHERE serie = 'riesgo_pais' ORDER BY fecha DESC, pos DESC LIMIT 1
"""
