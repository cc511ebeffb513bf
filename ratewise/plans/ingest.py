"""Ingest jobs: land the raw feeds as stored tables.

Every job replaces its table through the versioned sink, reads the stored
row count back and refuses to replace a table with an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators import catalog as cat
from ratewise.operators.overlay import last_wins, overlay
from ratewise.operators.ticks import quarantine_reason, with_instant
from ratewise.plans.staging import flatten_pages, stage_risk_index
from ratewise.session import store_dir
from ratewise.sinks.tables import EmptyInputError, read_current, replace_table
from ratewise.sources.json_records import read_live_quote_payloads, read_quote_history_payloads
from ratewise.sources.tables import read_table

RAW_QUOTE_COLUMNS = ("casa", "compra", "venta", "fecha")


def snapshot_records(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ticks into snapshot records and ticks set aside for their instant.

    Snapshot records carry ``fecha`` as ``yyyy-MM-dd`` text of the business
    date at -03:00 and ``tick_id`` as their position.  Ticks whose instant is
    NULL or unreadable are set aside with their reason.
    """
    dated = quarantine_reason(with_instant(ticks))
    unreadable = F.col("instant").isNull()
    good = dated.where(~unreadable).select(
        "tick_id", "casa", "compra", "venta", F.date_format("fecha", "yyyy-MM-dd").alias("fecha")
    )
    bad = dated.where(unreadable)
    return good, bad


def combine_quotes(history: DataFrame, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw quote table: history overlaid by snapshots per ``(casa, fecha)``.

    The snapshot with the largest ``tick_id`` wins, else the history record
    with the largest ``seq``; the whole record is taken, so a NULL price
    replaces a price.  NULL keys form keys of their own.  Returns the table
    and the set-aside ticks.
    """
    snaps, set_aside = snapshot_records(ticks)
    table = overlay(
        [history.select(*RAW_QUOTE_COLUMNS, F.col("seq").alias("_pos")), snaps.select(*RAW_QUOTE_COLUMNS, F.col("tick_id").alias("_pos"))],
        keys=["casa", "fecha"],
        position="_pos",
        columns=["compra", "venta"],
    )
    return table.select(*RAW_QUOTE_COLUMNS), set_aside


def ingest_quotes(history: DataFrame, ticks: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Replace the raw quote table from history and snapshots; report the stored counts.

    The sizes of the two inputs are observed while the table is written
    (no extra pass); the stored counts are read back from the written files.
    """
    if history.isEmpty() and ticks.isEmpty():
        raise EmptyInputError("both quote inputs are empty")
    history_size, ticks_size = Observation("history"), Observation("ticks")
    history = history.observe(history_size, F.count(F.lit(1)).alias("rows"))
    ticks = ticks.observe(ticks_size, F.count(F.lit(1)).alias("rows"))
    table, set_aside = combine_quotes(history, ticks)
    stored = replace_table(table, table_path, allow_empty=True)
    quarantined = replace_table(set_aside, quarantine_path, allow_empty=True)
    return {
        "history_records": history_size.get["rows"],
        "ticks": ticks_size.get["rows"],
        "rows": stored,
        "quarantined": quarantined,
    }


def keep_report(report: DataFrame, table_path: str) -> None:
    """Store what an ingest reports beside its table, under the table's name with ``_report``."""
    replace_table(report, f"{table_path}_report", allow_empty=True)


def _stored_quotes(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Replace the stored raw quote table, keep the counts in ``raw_quotes_report`` and read the table back."""
    spark = history.sparkSession
    root = store_dir(spark)
    counts = ingest_quotes(history, ticks, f"{root}/raw_quotes", f"{root}/quarantined_ticks")
    keep_report(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)), f"{root}/raw_quotes")
    return read_current(spark, f"{root}/raw_quotes")


def quote_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily history plus intraday snapshots into one stored raw quote table (read back).

    Input, stored and quarantined row counts are kept in ``raw_quotes_report``.
    """
    return _stored_quotes(read_table(spark, base_dir, "quote_history"), read_table(spark, base_dir, "quote_ticks"))


def payload_quote_ingest(spark: SparkSession, history_path: str, live_path: str) -> DataFrame:
    """``quote_ingest`` from the feeds as they arrive: JSON arrays whose order says which record is later.

    A feed is one payload or several, later ones with later names.  A payload
    that is no array of records fails the job and leaves the stored table as
    it was.  Live quotes are kept as ``live_quotes``, so that their payloads
    are parsed once for both the quotes and the ticks set aside.
    """
    live = f"{store_dir(spark)}/live_quotes"
    replace_table(read_live_quote_payloads(spark, live_path), live, allow_empty=True)
    return _stored_quotes(read_quote_history_payloads(spark, history_path), read_current(spark, live))


_SNAPSHOT_SQL = r"""
SELECT tick_id, casa, compra, venta,
       strftime(CAST(timezone('UTC', instant) - INTERVAL 3 HOUR AS DATE), '%Y-%m-%d') AS fecha
FROM (SELECT *, CASE WHEN regexp_matches(fechaActualizacion,
        '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
        THEN try_cast(fechaActualizacion AS TIMESTAMPTZ) END AS instant FROM quote_ticks)
WHERE instant IS NOT NULL
"""

QUOTE_INGEST_SQL = f"""
WITH u AS (
  SELECT casa, compra, venta, fecha, 0 AS layer, seq AS pos FROM quote_history
  UNION ALL SELECT casa, compra, venta, fecha, 1, tick_id FROM ({_SNAPSHOT_SQL})
)
SELECT casa, compra, venta, fecha FROM (
  SELECT *, row_number() OVER (PARTITION BY casa, fecha ORDER BY layer DESC, pos DESC) AS rn FROM u)
WHERE rn = 1
"""


def snapshot_override_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote-day keys where an intraday snapshot replaces a history record, with both prices."""
    keyed = F.col("casa").isNotNull() & F.col("fecha").isNotNull()
    history = last_wins(read_table(spark, base_dir, "quote_history").where(keyed), ["casa", "fecha"], ["seq"], ["venta"])
    snaps, _ = snapshot_records(read_table(spark, base_dir, "quote_ticks"))
    snapshot = last_wins(snaps.where(keyed), ["casa", "fecha"], ["tick_id"], ["venta"])
    both = history.withColumnRenamed("venta", "history_venta").join(
        snapshot.withColumnRenamed("venta", "snapshot_venta"), ["casa", "fecha"], "inner"
    )
    return both.withColumn("changed", ~F.col("history_venta").eqNullSafe(F.col("snapshot_venta")))


SNAPSHOT_OVERRIDE_DIFF_SQL = f"""
WITH h AS (SELECT casa, fecha, arg_max_null(venta, seq) AS history_venta FROM quote_history
           WHERE casa IS NOT NULL AND fecha IS NOT NULL GROUP BY 1, 2),
s AS (SELECT casa, fecha, arg_max_null(venta, tick_id) AS snapshot_venta FROM ({_SNAPSHOT_SQL})
      WHERE casa IS NOT NULL AND fecha IS NOT NULL GROUP BY 1, 2)
SELECT h.casa, h.fecha, h.history_venta, s.snapshot_venta,
       h.history_venta IS DISTINCT FROM s.snapshot_venta AS changed
FROM h JOIN s ON h.casa = s.casa AND h.fecha = s.fecha
"""


def ingest_as_received(raw: DataFrame, table_path: str) -> int:
    """Replace a raw table with a feed exactly as received; return the stored count, also kept as its report."""
    stored = replace_table(raw, table_path)
    keep_report(raw.sparkSession.createDataFrame([(stored,)], "rows long"), table_path)
    return stored


def monthly_rates_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly rate feed, as received, replacing the stored raw rates table (read back)."""
    path = f"{store_dir(spark)}/raw_monthly_rates"
    ingest_as_received(read_table(spark, base_dir, "monthly_rates"), path)
    return read_current(spark, path)


MONTHLY_RATES_INGEST_SQL = "SELECT pos, serie, fecha, valor FROM monthly_rates"


def risk_index_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk index feed, as received, replacing the stored raw index table (read back)."""
    path = f"{store_dir(spark)}/raw_risk_index"
    ingest_as_received(read_table(spark, base_dir, "risk_index"), path)
    return read_current(spark, path)


RISK_INDEX_INGEST_SQL = "SELECT pos, serie, fecha, valor FROM risk_index"


# The stored observations, partitioned by the last column.
CATALOG_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("idVariable", T.LongType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("target", T.StringType()),
    ]
)


def ingest_catalog_series(targets: DataFrame, catalog: DataFrame, pages: DataFrame, table_path: str) -> DataFrame:
    """Resolve every target and land its series' observations since 2003 as that target's table.

    All targets are written in one job, partitioned by ``target``: each
    ``target=...`` folder of the committed version is one raw table.
    Returns the report: per target its status (``resolved``, ``no_match`` or
    ``no_data``), the chosen series and the stored row count.
    """
    observations = flatten_pages(pages, strict=False)
    matches = cat.search_catalog(targets, catalog)
    # One row per target: checkpointed so that sizing, joining and reporting
    # it do not repeat the pass over all pages.
    resolution = cat.resolve(targets, matches, cat.series_stats(observations)).checkpoint(eager=True)
    rows = cat.resolved_observations(resolution, observations)
    replace_table(rows, table_path, allow_empty=True, partition_by="target")
    stored = read_current(targets.sparkSession, table_path, CATALOG_SERIES_SCHEMA).groupBy("target").agg(F.count(F.lit(1)).alias("row_count"))
    return resolution.select("target", "status", "idVariable").join(stored, "target", "left").select(
        "target", "status", "idVariable", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def catalog_series_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations since 2003 of each target's live series, as stored per target (read back).

    Every target's status and row count are kept in ``raw_catalog_series_report``.
    """
    path = f"{store_dir(spark)}/raw_catalog_series"
    report = ingest_catalog_series(
        read_table(spark, base_dir, "search_targets"),
        read_table(spark, base_dir, "series_catalog"),
        read_table(spark, base_dir, "series_pages"),
        path,
    )
    keep_report(report, path)
    return read_current(spark, path, CATALOG_SERIES_SCHEMA).select("target", "idVariable", "fecha", "valor")


def replace_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored staged risk index in full and report the count read back from storage."""
    staged = stage_risk_index(read_table(spark, base_dir, "risk_index"))
    count = replace_table(staged, f"{store_dir(spark)}/stg_risk_index")
    return spark.createDataFrame([("stg_risk_index", count)], "table_name string, row_count bigint")


def _catalog_series_ingest_sql() -> str:
    from ratewise.plans.series import RESOLVE_SERIES_SQL, SERIES_PAGES_FLATTEN_SQL

    return f"""
WITH r AS ({RESOLVE_SERIES_SQL}), o AS ({SERIES_PAGES_FLATTEN_SQL})
SELECT r.target, o.idVariable, o.fecha, o.valor
FROM r JOIN o ON r.idVariable = o.idVariable
WHERE r.status = 'resolved' AND o.fecha >= '2003-01-01'
"""


CATALOG_SERIES_INGEST_SQL = _catalog_series_ingest_sql()

REPLACE_TABLE_AUDIT_SQL = """
SELECT 'stg_risk_index' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM risk_index WHERE fecha IS NOT NULL AND valor IS NOT NULL
"""
