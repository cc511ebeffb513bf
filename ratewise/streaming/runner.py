"""Starting streaming jobs and reading their stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources.json_records import PAGE_SCHEMA

# Intraday quote ticks as landed.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("casa", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fechaActualizacion", T.StringType()),
        T.StructField("moneda", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``landing_dir``, oldest first, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def tick_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, landing_dir, TICK_SCHEMA, max_files_per_trigger)


def page_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, landing_dir, PAGE_SCHEMA, max_files_per_trigger)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch with progress kept in ``checkpoint_dir``.

    ``available_now`` processes everything landed so far, in bounded
    batches, then stops; otherwise the job triggers every ``processing_time``.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` job to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
