"""Landed Parquet tables, one folder or file per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds as the ingest jobs land them.
RAW_TABLES = (
    "quote_ticks",
    "quote_history",
    "monthly_rates",
    "risk_index",
    "series_catalog",
    "series_pages",
    "search_targets",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Nothing is selected here: Catalyst prunes columns and pushes filters from
    the consuming plan into the scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
