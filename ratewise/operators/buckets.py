"""Cutting long series into evenly sized, ordered buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import shared_dir

BUCKET = "_bucket"


def ordered_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], target_rows: int, sized_by: DataFrame | None = None
) -> DataFrame | None:
    """Add ``_bucket``, which grows along each series, or return ``None`` if no series has over ``target_rows`` rows.

    One grouped count, combined before its shuffle, gives the sizes.  It is
    taken of ``sized_by`` if given: rows that ``df`` is a part of, with the same
    ``keys``, for where a filter costs more than the rows it drops.  Buckets
    are ranges of ``(keys, order)`` cut at sampled row ranks, so they stay
    even however positions or instants are spread, and every row lands in
    one, NULLs included.  The rows are checkpointed, since a range is only
    known by the partition that holds it.  Each bucket then is a partition of
    its own, so windows by bucket need no shuffle, which would put ever more
    buckets into one task as the rows grow.
    """
    total, largest = (df if sized_by is None else sized_by).groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    if not total or largest <= target_rows:
        return None
    shared_dir(df.sparkSession)
    ranges = -(-2 * total // target_rows)
    cut = df.repartitionByRange(ranges, *keys, *order).withColumn(BUCKET, F.spark_partition_id()).checkpoint()
    return cut.repartitionById(ranges, F.col(BUCKET))
