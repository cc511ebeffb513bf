"""Streaming jobs over landed series pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.operators.overlay import last_wins
from ratewise.sinks.tables import ChangingTable
from ratewise.sources.pages import first_entry_observations, latest_pages, page_observations
from ratewise.streaming.runner import page_stream, start


def page_table(spark: SparkSession, path: str) -> ChangingTable:
    """Fetched pages with their observations, NULL where a page could not be read; the latest fetch of a page counts."""
    schema = "idVariable bigint, page_offset bigint, page_id bigint, fetched_at timestamp, results array<struct<detalle: array<struct<fecha: string, valor: double>>>>"
    return ChangingTable(spark, path, schema, latest_pages, cluster="idVariable")


def revision_table(spark: SparkSession, path: str) -> ChangingTable:
    """One value per series and date; the last one delivered counts."""

    def newest(rows: DataFrame) -> DataFrame:
        order = ["_fetched_at", "_page_id", "_item"]
        return last_wins(rows, ["idVariable", "fecha"], order, ["valor", *order])

    schema = "idVariable bigint, fecha string, valor double, _fetched_at timestamp, _page_id bigint, _item bigint"
    return ChangingTable(spark, path, schema, newest, cluster="idVariable")


def page_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the observations of the latest fetch of every page as pages land.

    A page fetched again (later ``fetched_at``, ties larger ``page_id``)
    replaces all rows of its ``(idVariable, page_offset)``, whichever order
    the fetches land in.  So does a page without ``results``; reading the
    table fails while such a fetch is the latest of its page.
    """
    table = page_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the first entry belongs to the requested series.
        first = F.transform(F.slice("results", 1, 1), lambda r: F.struct(r["detalle"].alias("detalle")))
        table.apply(latest_pages(batch).withColumn("results", first))

    return start(page_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def stored_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """The observations of a stored page table.

    Fails if the latest fetch of a page could not be read.
    """
    return page_observations(page_table(spark, table_path).read())


def revision_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge landed pages into a table keyed by ``(idVariable, fecha)``.

    Pages apply in ``(fetched_at, page_id)`` order and, within a page, in
    element order: a key's value comes from the last page holding it.  The
    merge keeps that position with each row, so pages may land in any order
    and a replayed page changes nothing.  NULL values replace values; a NULL
    date is one key per series.
    """
    table = revision_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = batch.select(
            "idVariable", "fetched_at", "page_id", F.posexplode(first_entry_observations(strict=False)).alias("_item", "_o")
        ).select(
            "idVariable",
            F.col("_o.fecha").alias("fecha"),
            F.col("_o.valor").alias("valor"),
            F.col("fetched_at").alias("_fetched_at"),
            F.col("page_id").alias("_page_id"),
            F.col("_item").cast("long").alias("_item"),
        )
        table.apply(obs)

    return start(page_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def read_revised(spark: SparkSession, table_path: str) -> DataFrame:
    return revision_table(spark, table_path).read().select("idVariable", "fecha", "valor")
