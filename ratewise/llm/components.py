"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; the component is its smallest node.

    ``links`` has the columns ``a`` and ``b``, never NULL and never equal.
    Alternates two steps, each of which ties nodes to the smallest one they
    know of, until nothing changes; the links never grow in number.
    """
    known = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        both = known.union(known.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high")
        known = (
            smaller.where("low <> root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(root.select("high", F.col("root").alias("low")))
            .distinct()
            .checkpoint()
        )
        state = known.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    return known.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        known.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
