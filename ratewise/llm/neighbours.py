"""Approximate nearest neighbours by inner product over a forest of random-projection trees.

The trees are fitted on a bounded sample of the vectors; every vector is then
indexed in one leaf of each tree.  A query walks all trees through one shared
priority queue, always opening the branch whose splitting plane it is closest
to, until the leaves it has opened hold enough vectors.  The candidates of
those leaves are reranked with exact inner products in double precision.

Inner products are not distances, so each indexed vector gets one more
coordinate that lifts all of them to the same length; for a query it is zero.
Then the largest inner product is also the smallest angle, which planes can
split.  Copies of a vector are indexed and searched once, whatever their
number, and expanded again in the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    """``sample_rows`` bounds what the driver fits the trees on; at most that many vectors reach it.

    Leaves hold about the square root of the number of vectors, which keeps
    both their number and their size small at any scale.  ``search_share`` is
    how many indexed entries a query opens over all trees, as a share of the
    number of vectors: the price of recall on vectors without much structure.
    It opens ``search_rows`` at least.
    """

    trees: int = 6
    search_share: float = 0.95
    search_rows: int = 12_000
    sample_rows: int = 50_000
    max_depth: int = 14
    seed: int = 11


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: node ``i`` has children ``2i+1`` and ``2i+2``."""

    normals: np.ndarray  # trees x inner nodes x dimensions
    offsets: np.ndarray  # trees x inner nodes
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree (vectors x trees)."""
        out = np.empty((len(vectors), len(self.normals)), dtype=np.int64)
        for t, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node]
                node = 2 * node + 1 + side
            out[:, t] = node - (2**self.depth - 1)
        return out

    def probes(self, vector: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """``(tree, leaf)`` pairs in order of closeness until they hold ``wanted`` entries.

        ``sizes`` has the number of vectors in each leaf (trees x leaves).
        """
        margins = self.normals @ vector - self.offsets
        first_leaf, found, held = 2**self.depth - 1, [], 0
        queue = [(0.0, t, 0) for t in range(len(self.normals))]
        while queue and held < wanted:
            distance, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                far = 4 * node + 3 - near
                heapq.heappush(queue, (max(distance, abs(margin)), tree, far))
                node = near
            leaf = node - first_leaf
            if sizes[tree, leaf]:
                found.append((tree, int(leaf)))
                held += sizes[tree, leaf]
        return found


def fit_forest(sample: np.ndarray, total_rows: int, settings: ForestSettings) -> Forest:
    """Split the sample at medians along directions between two random members of each node."""
    rng = np.random.default_rng(settings.seed)
    depth = int(min(settings.max_depth, round(np.log2(max(1, total_rows)) / 2), np.log2(max(1, len(sample)))))
    inner, dims = 2**depth - 1, sample.shape[1]
    normals = np.zeros((settings.trees, inner, dims), dtype=np.float32)
    offsets = np.zeros((settings.trees, inner), dtype=np.float32)
    for t in range(settings.trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            own = members.pop(node)
            direction = rng.standard_normal(dims)
            if len(own) > 1:
                a, b = rng.choice(own, 2, replace=False)
                if np.any(sample[a] != sample[b]):
                    direction = sample[a] - sample[b]
            direction = direction / np.linalg.norm(direction)
            along = sample[own] @ direction
            cut = np.median(along) if len(own) else 0.0
            normals[t, node], offsets[t, node] = direction, cut
            upper = along > offsets[t, node]
            members[2 * node + 1], members[2 * node + 2] = own[~upper], own[upper]
    return Forest(normals, offsets, depth)


RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return finite & F.exists(vector, lambda x: x != 0)


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def _best(scores: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest scores of each row with their keys, in no order."""
    if scores.shape[1] > most:
        at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        return np.take_along_axis(scores, at, axis=1), keys[at]
    return scores, np.broadcast_to(keys, scores.shape)


def nearest_neighbours(
    vectors: DataFrame,
    asks: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row where ``asks`` holds.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the
    smaller id, never the query itself; all other rows where there are fewer
    than ``k``.  Rows without an id, and vectors that are NULL, empty, zero
    or hold a NULL or a non-finite component take no part; neither do vectors
    of another length than the commonest.  Rows that repeat both id
    and vector count once; an id with several vectors counts once for each.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    rows = rows.where(F.size("vector") == lengths["n"])

    distinct = rows.groupBy("vector").agg(F.min("id").alias("key"), F.max("asks").alias("asks")).checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    share = min(1.0, 1.1 * settings.sample_rows / total)
    sample = distinct.select("vector").sample(share, seed=settings.seed).limit(settings.sample_rows).toPandas()["vector"]
    fitted = np.stack(sample) if len(sample) else np.zeros((1, lengths["n"]))
    forest = spark.sparkContext.broadcast(fit_forest(_lifted(fitted, longest), total, settings))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                placed = _lifted(np.stack(rows["vector"]), longest)
                yield rows.assign(leaves=list(forest.value.leaves(placed).astype(np.int32)))

    indexed = distinct.mapInPandas(place, "vector array<double>, key long, asks boolean, leaves array<int>").checkpoint()
    entries = indexed.select("key", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = np.zeros((settings.trees, 2**forest.value.depth), dtype=np.int64)
    for tree, leaf, count in entries.groupBy("tree", "leaf").count().collect():  # one row per leaf
        sizes[tree, leaf] = count
    wanted = max(settings.search_share * total, settings.search_rows, settings.trees * (k + 2))
    held = spark.sparkContext.broadcast(sizes)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, vector in zip(rows["key"], rows["vector"]):
                lifted = np.append(vector, 0).astype(np.float32)
                found = forest.value.probes(lifted, held.value, wanted)
                yield pd.DataFrame(found, columns=["tree", "leaf"]).assign(key=key, vector=[vector] * len(found))

    probes = indexed.where("asks").select("key", "vector").mapInPandas(search, "tree int, leaf int, key long, vector array<double>")

    def rerank(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(members):
            return pd.DataFrame(columns=["key", "near", "scores"], dtype=object)
        held_vectors, keys, near, scores = np.stack(members["vector"]), members["key"].to_numpy(), [], []
        for start in range(0, len(asked), 1024):
            products = np.stack(asked["vector"].iloc[start : start + 1024]) @ held_vectors.T
            best, of = _best(products, keys, k + 1)
            scores.extend(best)
            near.extend(of)
        return pd.DataFrame({"key": asked["key"], "near": near, "scores": scores})

    found = (
        probes.groupBy("tree", "leaf")
        .cogroup(entries.groupBy("tree", "leaf"))
        .applyInPandas(rerank, "key long, near array<long>, scores array<double>")
    )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        near = pd.DataFrame({"near": np.concatenate(rows["near"].to_numpy()), "score": np.concatenate(rows["scores"].to_numpy())})
        near = near.groupby("near", as_index=False)["score"].max()
        near = near.sort_values(["score", "near"], ascending=[False, True]).head(k + 1)
        return near.assign(key=rows["key"].iloc[0])[["key", "near", "score"]]

    own = indexed.where("asks").select(
        "key", F.col("key").alias("near"), F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("score")
    )
    best = found.groupBy("key").applyInPandas(merge, "key long, near long, score double")
    best = best.where("key <> near").union(own)

    # Copies: the smallest k + 1 ids of a vector are all that a list of k can need.
    by_vector = Window.partitionBy("vector").orderBy("id")
    copies = (
        rows.select("vector", "id").distinct()
        .withColumn("copy", F.row_number().over(by_vector))
        .where(F.col("copy") <= k + 1)
        .join(distinct.select("vector", F.col("key").alias("near")), "vector")
        .select("near", "id")
    )
    order = [F.desc("score"), F.asc("id")]
    lists = (
        best.join(copies, "near")
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
        .where(F.col("place") <= k + 1)
    )
    queries = rows.where("asks").join(distinct.select("vector", "key"), "vector").select("key", F.col("id").alias("query_id")).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        queries.join(lists.select("key", "id", "score"), "key")
        .where("query_id <> id")
        .select("query_id", place.alias("rank"), F.col("id").alias("vec_id"), "score")
        .where(F.col("rank") <= k)
    )
