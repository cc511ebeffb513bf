"""Full refresh: every ingest, staging and mart job in dependency order.

Each job writes its table through the versioned sink and reads upstream
tables back from storage, so the refresh can be stopped and rerun at any
point: a rerun rebuilds every table from the landed inputs and readers only
ever see committed versions.  Staging tables and the board are also
published as temporary views.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.board import indicator_board
from ratewise.plans import marts
from ratewise.plans.board import headline_series
from ratewise.plans.ingest import CATALOG_SERIES_SCHEMA, ingest_catalog_series, ingest_quotes
from ratewise.plans.series import RESERVES_TARGET
from ratewise.plans.staging import (
    stage_monthly_rates,
    stage_quotes,
    stage_risk_index,
    stage_series_observations,
)
from ratewise.session import store_dir
from ratewise.sinks.tables import read_current, replace_table
from ratewise.sources.tables import read_table

INGEST_JOBS = ("quote_ingest", "catalog_series_ingest", "monthly_rates_ingest", "risk_index_ingest")
STAGING_JOBS = ("stage_quotes", "stage_monthly_rates", "stage_risk_index", "stage_series_observations")
MART_JOBS = (
    "quote_streak_variation",
    "risk_index_streak_variation",
    "series_streak_variation",
    "inflation_rolling_12m",
    "exchange_rate_gap",
    "latest_value_board",
)
JOB_ORDER = INGEST_JOBS + STAGING_JOBS + MART_JOBS
VIEWS = STAGING_JOBS + ("latest_value_board",)


class Refresh:
    """One refresh of the tables under ``out_root`` from the landed tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, out_root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.out_root = out_root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out_root}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_current(self.spark, self.path(name), CATALOG_SERIES_SCHEMA if name == "catalog_series_ingest" else None)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # Ingest ---------------------------------------------------------------
    def quote_ingest(self) -> int:
        report = ingest_quotes(
            self.raw("quote_history"), self.raw("quote_ticks"), self.path("quote_ingest"), self.path("quarantined_ticks")
        )
        return report["rows"]

    def catalog_series_ingest(self) -> int:
        report = ingest_catalog_series(
            self.raw("search_targets"), self.raw("series_catalog"), self.raw("series_pages"), self.path("catalog_series_ingest")
        )
        replace_table(report, self.path("catalog_series_ingest_report"), allow_empty=True)
        return self.table("catalog_series_ingest").count()

    def monthly_rates_ingest(self) -> int:
        return replace_table(self.raw("monthly_rates"), self.path("monthly_rates_ingest"))

    def risk_index_ingest(self) -> int:
        return replace_table(self.raw("risk_index"), self.path("risk_index_ingest"))

    # Staging --------------------------------------------------------------
    def stage_quotes(self) -> DataFrame:
        # The ingested table already holds one record per key.
        return stage_quotes(self.table("quote_ingest"), position=None)

    def stage_monthly_rates(self) -> DataFrame:
        return stage_monthly_rates(self.table("monthly_rates_ingest"))

    def stage_risk_index(self) -> DataFrame:
        return stage_risk_index(self.table("risk_index_ingest"))

    def stage_series_observations(self) -> DataFrame:
        return stage_series_observations(self.raw("series_pages"))

    # Marts ----------------------------------------------------------------
    def quote_streak_variation(self) -> DataFrame:
        return marts.quote_variation(self.table("stage_quotes"))

    def risk_index_streak_variation(self) -> DataFrame:
        return marts.risk_index_variation(self.table("stage_risk_index"))

    def series_streak_variation(self) -> DataFrame:
        return marts.series_variation(self.table("stage_series_observations"))

    def inflation_rolling_12m(self) -> DataFrame:
        return marts.inflation_rolling(self.table("stage_monthly_rates"))

    def exchange_rate_gap(self) -> DataFrame:
        return marts.exchange_rate_gap(self.table("stage_quotes"))

    def latest_value_board(self) -> DataFrame:
        reserve_ids = (
            self.table("catalog_series_ingest").where(F.col("target") == RESERVES_TARGET).select("idVariable").distinct()
        )
        # At most one series: the one resolved for a single target.
        reserves = self.table("series_streak_variation").join(F.broadcast(reserve_ids), "idVariable", "left_semi")
        series = headline_series(
            self.table("risk_index_streak_variation"),
            self.table("inflation_rolling_12m"),
            reserves,
            self.table("quote_streak_variation"),
        )
        return indicator_board(series).select("indicador", "fecha", "valor")

    # Driver -----------------------------------------------------------------
    def run_job(self, name: str) -> int:
        produced = getattr(self, name)()
        if isinstance(produced, int):
            return produced
        return replace_table(produced, self.path(name), allow_empty=True)

    def publish_views(self) -> None:
        for name in VIEWS:
            self.table(name).createOrReplaceTempView(name)

    def report(self, counts: Sequence[tuple[str, int]]) -> DataFrame:
        return self.spark.createDataFrame(list(counts), "table_name string, row_count bigint")


def refresh(
    spark: SparkSession,
    base_dir: str,
    out_root: str,
    jobs: Sequence[str] | None = None,
    on_job_done: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Run ``jobs`` (default: all, in dependency order) and report each table's stored row count.

    Ingest failures raise before any mart is built.  With a subset of jobs,
    upstream tables are read from their latest committed versions.
    """
    wanted = set(jobs) if jobs is not None else set(JOB_ORDER)
    unknown = wanted - set(JOB_ORDER)
    if unknown:
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    run = Refresh(spark, base_dir, out_root)
    counts = []
    for name in JOB_ORDER:
        if name in wanted:
            # Each count is read back from the committed table.
            count = run.run_job(name)
            counts.append((name, count))
            if on_job_done is not None:
                on_job_done(name, count)
    if wanted >= set(VIEWS):
        run.publish_views()
    return run.report(counts)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry point: rebuild every raw, staging and mart table and report their stored row counts."""
    return refresh(spark, base_dir, f"{store_dir(spark)}/refresh")


def _full_refresh_sql() -> str:
    from ratewise.plans.board import LATEST_VALUE_BOARD_SQL
    from ratewise.plans.ingest import CATALOG_SERIES_INGEST_SQL, QUOTE_INGEST_SQL
    from ratewise.plans.quotes import EXCHANGE_RATE_GAP_SQL, QUOTE_STREAK_VARIATION_SQL, STAGE_QUOTES_SQL
    from ratewise.plans.rates import INFLATION_ROLLING_12M_SQL, STAGE_MONTHLY_RATES_SQL
    from ratewise.plans.risk import RISK_INDEX_STREAK_VARIATION_SQL, STAGE_RISK_INDEX_SQL
    from ratewise.plans.series import SERIES_STREAK_VARIATION_SQL, STAGE_SERIES_OBSERVATIONS_SQL

    # Quote jobs downstream of staging read the ingested quote table.
    staged = f"""
SELECT CAST(fecha AS DATE) AS fecha, casa AS tipo_dolar, compra AS precio_compra, venta AS precio_venta
FROM ({QUOTE_INGEST_SQL}) WHERE casa IS NOT NULL AND fecha IS NOT NULL
"""
    parts = [
        ("quote_ingest", QUOTE_INGEST_SQL),
        ("catalog_series_ingest", CATALOG_SERIES_INGEST_SQL),
        ("monthly_rates_ingest", "SELECT * FROM monthly_rates"),
        ("risk_index_ingest", "SELECT * FROM risk_index"),
        ("stage_quotes", staged),
        ("stage_monthly_rates", STAGE_MONTHLY_RATES_SQL),
        ("stage_risk_index", STAGE_RISK_INDEX_SQL),
        ("stage_series_observations", STAGE_SERIES_OBSERVATIONS_SQL),
        ("quote_streak_variation", QUOTE_STREAK_VARIATION_SQL.replace(STAGE_QUOTES_SQL, staged)),
        ("risk_index_streak_variation", RISK_INDEX_STREAK_VARIATION_SQL),
        ("series_streak_variation", SERIES_STREAK_VARIATION_SQL),
        ("inflation_rolling_12m", INFLATION_ROLLING_12M_SQL),
        ("exchange_rate_gap", EXCHANGE_RATE_GAP_SQL.replace(STAGE_QUOTES_SQL, staged)),
        ("latest_value_board", LATEST_VALUE_BOARD_SQL.replace(STAGE_QUOTES_SQL, staged)),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in parts
    )


FULL_REFRESH_SQL = _full_refresh_sql()
