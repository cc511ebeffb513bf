"""Streaming jobs over the live quote ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions import pct_change, strict_date
from ratewise.operators.joins import small_enough_to_broadcast
from ratewise.operators.overlay import last_wins
from ratewise.operators.streaks import mark_streaks
from ratewise.operators.ticks import arrival_place, daily_bars, readable, with_instant
from ratewise.plans.ingest import RAW_QUOTE_COLUMNS
from ratewise.plans.marts import VARIATION
from ratewise.plans.staging import stage_quotes
from ratewise.sinks.tables import (
    ChangingTable,
    read_all_versions,
    read_current,
    read_latest_before,
    table_exists,
    write_version,
)
from ratewise.streaming.runner import start, tick_stream


def _keyed_table(spark: SparkSession, path: str, keys: str, order: str, values: str, cluster: str | None = None) -> ChangingTable:
    """One row per key, the one with the greatest ``order`` (all three as column definitions).

    Merged rows are stored in order of ``cluster``, by default the first key column.
    """
    names = [[c.split()[0] for c in part.split(", ")] for part in (keys, order, values)]

    def newest(rows: DataFrame) -> DataFrame:
        return last_wins(rows, names[0], names[1], [*names[2], *names[1]])

    stored = ", ".join(part for part in (keys, order, values) if part != "version int")
    return ChangingTable(spark, path, stored, newest, cluster=cluster or names[0][0])


def overlay_table(spark: SparkSession, path: str) -> ChangingTable:
    return _keyed_table(spark, path, "casa string, fecha date", "tick_id bigint", "compra double, venta double")


def bars_table(spark: SparkSession, path: str) -> ChangingTable:
    values = "open double, high double, low double, close double, ticks bigint"
    return _keyed_table(spark, path, "casa string, fecha date", "version int", values)


def raw_quotes_table(spark: SparkSession, path: str) -> ChangingTable:
    return _keyed_table(spark, path, "casa string, fecha string", "_place bigint", "compra double, venta double", cluster="fecha")


def variation_table(spark: SparkSession, path: str) -> ChangingTable:
    values = f"precio_venta double, {VARIATION} double, _before double"
    return _keyed_table(spark, path, "tipo_dolar string, fecha date", "version int", values)


def read_overlay(spark: SparkSession, path: str) -> DataFrame:
    return overlay_table(spark, path).read()


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return bars_table(spark, path).read()


def read_raw_quotes(spark: SparkSession, path: str) -> DataFrame:
    return raw_quotes_table(spark, path).read().select(*RAW_QUOTE_COLUMNS)


def read_variation_mart(spark: SparkSession, path: str) -> DataFrame:
    return variation_table(spark, path).read().select("fecha", "tipo_dolar", "precio_venta", VARIATION)


# Any snapshot is placed after every history record.
FIRST_SNAPSHOT = 1 << 60


def _snapshots(dated_ticks: DataFrame) -> DataFrame:
    """The last tick with a readable instant of each quote type and day, as records of the raw quote table."""
    records = dated_ticks.where(F.col("instant").isNotNull()).select(
        "casa",
        "compra",
        "venta",
        F.date_format("fecha", "yyyy-MM-dd").alias("fecha"),
        (F.lit(FIRST_SNAPSHOT) + F.coalesce("tick_id", F.lit(-1))).alias("_place"),
    )
    return last_wins(records, ["casa", "fecha"], ["_place"], ["compra", "venta", "_place"])


def overlay_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    set_aside_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest snapshot (largest ``tick_id``) of each quote type and business day.

    Readable ticks update their own day however late they arrive;
    unreadable ones are set aside per batch.
    """
    table = overlay_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = with_instant(batch)
        table.apply(last_wins(readable(dated), ["casa", "fecha"], ["tick_id"], ["tick_id", "compra", "venta"]))
        unusable = dated.where(F.col("casa").isNull() | F.col("instant").isNull())
        write_version(unusable, set_aside_path, batch_id)

    return start(tick_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def latest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current quote of every quote type: the latest instant, ties to the larger ``tick_id``.

    A late tick with an older instant never replaces a newer one.  Table
    columns: ``casa, tick_id, instant, compra, venta``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = readable(with_instant(batch)).select("casa", "tick_id", "instant", "compra", "venta")
        previous = read_latest_before(spark, table_path, batch_id + 1)
        known = good if previous is None else previous.unionByName(good)
        current = last_wins(known.withColumn("_place", arrival_place()), ["casa"], ["_place"], ["tick_id", "instant", "compra", "venta"])
        write_version(current, table_path, batch_id + 1)

    return start(tick_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def daily_bars_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain open, high, low, close and tick count per quote type and business day.

    The bars are a streaming aggregation: the state store holds each day's
    running bar and every micro-batch emits the bars it changed, late ticks
    included.  Those rows replace their keys in the stored table.
    """
    table = bars_table(spark, table_path)
    bars = daily_bars(readable(with_instant(tick_stream(spark, landing_dir, max_files_per_trigger))))

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.apply(changed)

    return start(bars, handle, checkpoint_dir, output_mode="update", available_now=available_now)


def change_events_stream(
    spark: SparkSession,
    landing_dir: str,
    events_path: str,
    state_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit an event whenever a quote type's sell price changes, with the price it replaced.

    Ticks with a quote type and a sell price count, in ``tick_id`` order.
    The last price of each quote type is kept in a small state table,
    versioned per batch, so a replayed batch starts from the same state.
    Events of batch ``n`` form version ``n`` of the append-only event table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("casa").isNotNull() & F.col("venta").isNotNull()).select("tick_id", "casa", "venta")
        state = read_latest_before(spark, state_path, batch_id + 1)
        w = Window.partitionBy("casa").orderBy("tick_id")
        lagged = counted.withColumn("_prev", F.lag("venta").over(w)).withColumn("_first", F.row_number().over(w) == 1)
        if state is not None:
            lagged = lagged.join(state.select("casa", F.col("venta").alias("_state")), "casa", "left")
        else:
            lagged = lagged.withColumn("_state", F.lit(None).cast("double"))
        prev = F.when(F.col("_first"), F.col("_state")).otherwise(F.col("_prev"))
        events = (
            lagged.withColumn("previous_venta", prev)
            .where(F.col("previous_venta").isNull() | (F.col("venta") != F.col("previous_venta")))
            .select("tick_id", "casa", "venta", "previous_venta")
        )
        write_version(events, events_path, batch_id)
        last = counted.groupBy("casa").agg(F.max_by("venta", "tick_id").alias("venta"), F.max("tick_id").alias("tick_id"))
        new_state = last if state is None else last_wins(state.unionByName(last), ["casa"], ["tick_id"], ["venta", "tick_id"])
        write_version(new_state, state_path, batch_id + 1)

    return start(tick_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def upsert_snapshots_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    set_aside_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each batch of intraday snapshots into the stored raw quote table.

    The table is seeded with the history (``seed_quote_table``).  A
    snapshot's key is ``(casa, business date text)``; the whole record with the
    largest ``tick_id`` wins over any history record.  Ticks with an unreadable
    instant are set aside.
    """
    table = raw_quotes_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = with_instant(batch)
        table.apply(_snapshots(dated))
        write_version(dated.where(F.col("instant").isNull()), set_aside_path, batch_id)

    return start(tick_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def variation_mart_stream(
    spark: SparkSession,
    landing_dir: str,
    quotes_path: str,
    mart_path: str,
    set_aside_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the quote variation mart current while intraday snapshots arrive.

    Each batch is merged into the raw quote table as in
    ``upsert_snapshots_stream``; then the variation of the quote types it
    holds, and no others, is computed anew from the first day on that the
    batch has of each, since a snapshot may change streaks on later days.
    What earlier days add to those is read from the mart.
    A batch that was stopped between the two tables is replayed whole, which
    leaves both as if it had run once.  Seed the tables with
    ``seed_quote_table`` and ``seed_variation_mart``.
    """
    quotes, mart = raw_quotes_table(spark, quotes_path), variation_table(spark, mart_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = with_instant(batch)
        merged = quotes.apply(_snapshots(dated)).where(F.col("casa").isNotNull())
        since = merged.groupBy(F.col("casa").alias("tipo_dolar")).agg(F.min(strict_date("fecha")).alias("since"))
        first = merged.agg(F.min("fecha")).first()[0] or ""
        mart.apply(_variation_since(quotes, mart, since, first))
        write_version(dated.where(F.col("instant").isNull()), set_aside_path, batch_id)

    return start(tick_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now=available_now)


def _variation(prices: DataFrame) -> DataFrame:
    """Rows of the mart for whole series of ``tipo_dolar, fecha, precio_venta``.

    ``_before`` is what later days need besides the row's own price: the price
    of the previous streak or, next to a NULL price, that of the day before.
    """
    price = F.col("precio_venta")
    day_before = F.lag(price).over(Window.partitionBy("tipo_dolar").orderBy("fecha"))
    marked = mark_streaks(prices.select("tipo_dolar", "fecha", "precio_venta"), "precio_venta", ["fecha"], ["tipo_dolar"])
    return marked.withColumn(VARIATION, pct_change(price, F.col("previous_value"))).withColumn(
        "_before", F.when(price.isNotNull(), F.col("previous_value")).otherwise(day_before)
    )


def _variation_since(quotes: ChangingTable, mart: ChangingTable, since: DataFrame, first: str) -> DataFrame:
    """Rows of the mart for each ``tipo_dolar`` of ``since``, from the day ``since`` on, which is never before ``first``.

    Each series starts with up to three prices that stand for all earlier
    days: ``_before`` of the last one, a NULL and its own price.  They give the
    days after them the streaks that the whole series would.
    """

    since, fits = small_enough_to_broadcast(since)
    since = F.broadcast(since) if fits else since

    def from_then_on(rows: DataFrame) -> DataFrame:
        # The plain comparison lets the scan skip older days. Years beyond four digits start with a sign, before "0".
        rows = rows.where((F.col("fecha") >= first) | (F.col("fecha") < "0"))
        return rows.join(since.withColumnRenamed("tipo_dolar", "casa"), "casa").where(strict_date("fecha") >= F.col("since"))

    later = stage_quotes(quotes.read(from_then_on), position=None)
    earlier = mart.rows().join(since, "tipo_dolar").where(F.col("fecha") < F.col("since"))
    place = F.unix_date("fecha").cast("long") * (1 << 32) + F.col("version")
    last = earlier.groupBy("tipo_dolar").agg(*[F.max_by(c, place).alias(c) for c in ("fecha", "precio_venta", "_before")])
    stand_ins = F.array(
        F.struct(F.date_sub("fecha", 2).alias("fecha"), F.col("_before").alias("precio_venta")),
        F.struct(F.date_sub("fecha", 1).alias("fecha"), F.lit(None).cast("double").alias("precio_venta")),
        F.struct("fecha", "precio_venta"),
    )
    used = F.slice(stand_ins, 1, F.when(F.col("precio_venta").isNull(), 2).otherwise(3))
    prices = last.select("tipo_dolar", F.inline(used)).unionByName(later.select("tipo_dolar", "fecha", "precio_venta"))
    return _variation(prices).join(since, "tipo_dolar").where(F.col("fecha") >= F.col("since"))


def seed_variation_mart(spark: SparkSession, quotes_path: str, mart_path: str) -> None:
    """Fill the variation mart from the whole raw quote table.  Refused if the mart exists."""
    if table_exists(spark, mart_path):
        raise FileExistsError(mart_path)
    variation_table(spark, mart_path).apply(_variation(stage_quotes(raw_quotes_table(spark, quotes_path).read(), position=None)))


def seed_quote_table(history: DataFrame, table_path: str) -> None:
    """Seed the raw quote table with the history: one record per key, the largest ``seq`` winning.

    Files are in order of the day, so that reading recent days skips the rest.
    Refused if the table exists.
    """
    if table_exists(history.sparkSession, table_path):
        raise FileExistsError(table_path)
    seeded = last_wins(
        history.select(*RAW_QUOTE_COLUMNS, F.col("seq").alias("_place")),
        ["casa", "fecha"],
        ["_place"],
        ["compra", "venta", "_place"],
    )
    raw_quotes_table(history.sparkSession, table_path).apply(seeded.sortWithinPartitions("fecha"))


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """All events appended so far."""
    log = read_all_versions(spark, events_path)
    if log is None:
        raise FileNotFoundError(f"no events at {events_path}")
    return log.drop("version")


__all__ = [
    "change_events_stream",
    "daily_bars_stream",
    "latest_stream",
    "overlay_stream",
    "read_bars",
    "read_current",
    "read_events",
    "read_overlay",
    "read_raw_quotes",
    "read_variation_mart",
    "seed_quote_table",
    "seed_variation_mart",
    "upsert_snapshots_stream",
    "variation_mart_stream",
]
