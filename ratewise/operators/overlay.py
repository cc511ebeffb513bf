"""Priority overlay: later and fresher records replace earlier ones by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the whole record with the greatest ``order``.

    NULL key values form a key of their own.  A grouped ``max_by`` combines
    map-side, so a key delivered many times is reduced before the shuffle.
    """
    if len(order) == 1:
        # One max_by per column keeps fixed-width buffers: a hash aggregate.
        o = F.col(order[0])
        return df.groupBy(*keys).agg(*[F.max_by(c, o).alias(c) for c in columns])
    return df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_rec")).select(
        *keys, *[F.col(f"_rec.{c}").alias(c) for c in columns]
    )


def overlay(layers: Sequence[DataFrame], keys: Sequence[str], position: str, columns: Sequence[str]) -> DataFrame:
    """Union ``layers`` (lowest priority first); per key the highest layer wins, then the largest ``position``.

    Each layer must carry ``keys``, ``position`` (from 0, below 2**60) and
    ``columns``; there may be eight layers.  The whole winning record is taken,
    so a NULL field replaces a value.  Layer and position make one number to
    order by, since with a struct Spark sorts all rows first.
    """
    tagged = [
        layer.select(*keys, *columns, (F.lit(rank << 60) + F.col(position)).alias("_place")) for rank, layer in enumerate(layers)
    ]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    return last_wins(stacked, keys, ["_place"], columns)
