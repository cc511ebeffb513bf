"""Landed JSON payloads: newline-delimited records and paged documents.

Each executor parses its own split of the files; nothing passes through the
driver.  Fixed schemas are the default, with ``FAILFAST`` so that one
malformed record fails the job instead of silently becoming NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw quote history record as delivered.
QUOTE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("casa", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("moneda", T.StringType()),
    ]
)

# Single-series record (monthly rates, risk index): date and value.
SERIES_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("serie", T.StringType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("valor", T.DoubleType()),
    ]
)

OBSERVATION = T.StructType([T.StructField("fecha", T.StringType()), T.StructField("valor", T.DoubleType())])

# One landed response page of a paged series request.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("idVariable", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("idVariable", T.LongType()),
                        T.StructField("detalle", T.ArrayType(OBSERVATION)),
                    ]
                )
            ),
        ),
    ]
)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON records with a fixed schema; absent fields read as NULL."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_records_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited JSON with types inferred from the data.

    Integers become ``bigint``, numbers with a decimal point ``double`` and
    dates stay text.  Inference costs an extra pass over the files.
    """
    return (
        spark.read.option("mode", "FAILFAST")
        .option("prefersDecimal", "false")
        .option("inferTimestamp", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


# Fetch instants in landed pages: ISO-8601 with an optional fraction (up to
# microseconds) and a zone.
PAGE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_page_documents(spark: SparkSession, path: str, schema: T.StructType = PAGE_SCHEMA) -> DataFrame:
    """Paged responses, one JSON document per line, with the nested envelope schema.

    Element order inside ``results`` and ``detalle`` is kept, so positions can
    be taken with ``posexplode`` later.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", PAGE_TIMESTAMP_FORMAT)
        .json(path)
    )


# The catalog as one JSON document: {"results": [{"idVariable": ..., "descripcion": ...}, ...]}.
CATALOG_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("idVariable", T.LongType()),
                        T.StructField("descripcion", T.StringType()),
                        T.StructField("categoria", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def read_catalog_document(spark: SparkSession, path: str) -> DataFrame:
    """The series catalog from its JSON document(s), one row per entry, in catalog order.

    ``catalog_pos`` is the entry's position in ``results`` (from 0), which the
    series resolution uses to break ties.  An answer without ``results`` fails
    the job; it doesn't count as an empty catalog.
    """
    docs = spark.read.schema(CATALOG_DOCUMENT_SCHEMA).option("mode", "FAILFAST").option("multiLine", "true").json(path)
    results = F.coalesce("results", F.raise_error(F.lit("catalog answer without results")))
    return docs.select(F.posexplode(results).alias("catalog_pos", "e")).select(
        "e.idVariable", "e.descripcion", "e.categoria", F.col("catalog_pos").cast("long").alias("catalog_pos")
    )


def read_record_arrays(spark: SparkSession, path: str, record: T.StructType, position: str) -> DataFrame:
    """Payloads that are each one JSON array of records, with the place of every record in ``position``.

    The order inside an array is all that says which record is later; files
    are taken by name, so later payloads must have later names.  Anything else
    fails the job: an error answer, a single object, an empty file, a value
    that is no record, or text after the array.  Each payload is parsed by
    one task.
    """
    files = spark.read.text(path, wholetext=True)
    # One row per payload, empty files included, which the reader leaves out.
    names = spark.createDataFrame(list(enumerate(sorted(files.inputFiles()))), "rank long, file string")
    payloads = names.join(files.select(F.input_file_name().alias("file"), "value"), "file", "left")
    trimmed = F.regexp_replace(F.coalesce("value", F.lit("")), r"^\s+|\s+$", "")
    # As a field of an object, an array that other text follows is malformed.
    wrapped = F.concat(F.lit('{"records":'), F.col("text"), F.lit("}"))
    found = F.from_json(wrapped, T.StructType([T.StructField("records", T.ArrayType(record))]), {"mode": "FAILFAST"})["records"]
    good = F.col("text").startswith("[") & F.col("text").endswith("]")
    # Exploded from arrays of one, since Spark would otherwise parse a payload again at every use.
    payloads = payloads.select("rank", "file", F.explode(F.array(trimmed)).alias("text"))
    payloads = payloads.select("rank", "file", F.explode(F.array(F.when(good, found))).alias("found"))
    checked = F.when(F.forall("found", lambda r: r.isNotNull()), F.col("found"))
    records = F.coalesce(checked, F.raise_error(F.concat(F.lit("payload is no array of records: "), F.col("file"))))
    parsed = payloads.select("rank", F.posexplode(records).alias("place", "record"))
    fields = [F.col(f"record.{f.name}").alias(f.name) for f in record.fields if f.name != position]
    return parsed.select((F.shiftleft("rank", 32) + F.col("place")).alias(position), *fields)


# One live quote as delivered.
LIVE_QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("casa", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fechaActualizacion", T.StringType()),
        T.StructField("moneda", T.StringType()),
    ]
)


def read_quote_history_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Quote history as it really arrives: arrays of records without ``seq``, which is taken from their order."""
    return read_record_arrays(spark, path, QUOTE_RECORD_SCHEMA, "seq")


def read_live_quote_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Live quotes as ticks, ``tick_id`` being their place in order of arrival."""
    return read_record_arrays(spark, path, LIVE_QUOTE_SCHEMA, "tick_id")
