"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word runs is hashed once; the smallest hash in each of
a fixed number of bins is its signature, and an empty bin borrows from a full
one that it shares with every similar set (optimal densification).  Documents
that agree on a whole band of bins meet in a bucket.  A bucket first proposes
only links to a few of its members, its hubs; each proposed link is confirmed
on the full sets.  Where that leaves a bucket in several components, more of
its members become hubs for those outside their component, until all members
are tied together or compared.  So only members without links cost a
comparison with every other.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.shingles import mixed, shingle_hashes, word_hashes

BIN_BITS = 9
BINS = 1 << BIN_BITS
# How surely two sets at the threshold must share a band.
BAND_RECALL = 0.995
# A task compares sets of about so many word runs in all, each set counting for LEAST_RUNS more than it has.
TASK_RUNS = 1_000_000
LEAST_RUNS = 500


def band_rows(similarity: float) -> int:
    """The most bins to a band with which sets of that similarity still meet."""
    return max(r for r in range(1, 33) if r == 1 or 1 - (1 - similarity**r) ** (BINS // r) >= BAND_RECALL)


@functools.cache
def _lenders() -> np.ndarray:
    """For each bin, the bins it turns to when empty, in order."""
    return np.random.default_rng(7).integers(0, BINS, (4096, BINS), dtype=np.uint16)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, for sorted distinct hashes; empty bins borrow."""
    bins = hashes >> np.uint64(64 - BIN_BITS)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    full = np.zeros(BINS, dtype=bool)
    full[bins[first]] = True
    lowest = np.zeros(BINS, dtype=np.uint64)
    lowest[bins[first]] = hashes[first]
    empty, done = np.flatnonzero(~full), 0
    source = np.arange(BINS)
    for tried in (8, 64, 512, 4096):
        if not len(empty):
            break
        lends = full[_lenders()[done:tried, empty]]
        found = lends.any(axis=0)
        source[empty[found]] = _lenders()[done + lends.argmax(axis=0)[found], empty[found]]
        empty, done = empty[~found], tried
    source[empty] = bins[0]
    return lowest[source]


def bands(hashes: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of the signature."""
    count = BINS // rows
    parts = signature(hashes)[: count * rows].reshape(count, rows)
    keys = np.arange(count, dtype=np.uint64)
    for column in parts.T:
        keys = mixed(keys) + column
    return mixed(keys).view(np.int64)


def tying_links(sets: list[np.ndarray], group: np.ndarray, percent: int) -> np.ndarray:
    """Places of linked sets, as few pairs as tie together all groups that links between the sets tie."""
    sizes, group = np.array([len(s) for s in sets]), group.copy()
    runs, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(runs, kind="stable")
    runs, owners = runs[order], owners[order]
    column = np.cumsum(np.concatenate([[False], runs[1:] != runs[:-1]]))
    # A run that only one set has is common to none.
    shared = np.bincount(column)[column] > 1
    column, owners = column[shared], owners[shared]
    column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]])) if len(column) else column
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for first in range(0, column[-1] + 1 if len(column) else 0, 1024):
        low, high = np.searchsorted(column, [first, first + 1024])
        has = np.zeros((len(sets), column[high - 1] - first + 1), dtype=np.float32)
        has[owners[low:high], column[low:high] - first] = 1
        common += (has @ has.T).astype(np.int64)
    alike = (100 + percent) * common >= percent * (sizes[:, None] + sizes)
    pairs = []
    for at, linked in enumerate(alike):
        others = np.flatnonzero(linked & (group != group[at]))
        if len(others):
            tied, first = np.unique(group[others], return_index=True)
            pairs += [(at, other) for other in others[first]]
            group[np.isin(group, tied)] = group[at]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of runs of ``shingle_words`` words
    (of all words, where there are fewer) have a Jaccard similarity of at
    least ``percent`` in a hundred.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document of that id.  Words stand
    between ASCII white space; A-Z are lowered.  A document without words,
    NULL included, has an empty set and stands alone.  Every input row gives
    one row, other columns are ignored; rows that repeat an id are kept or
    dropped together.  A document without an id is kept only if it stands alone.
    """
    rows_in_band = band_rows(percent / 100)
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    kind = dict(rows.dtypes)["doc_id"]

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                hashes = np.unique(shingle_hashes(word_hashes(text), shingle_words))
                digest = hashlib.blake2b(hashes, digest_size=16).digest()
                found.append((len(hashes), digest, bands(hashes, rows_in_band) if len(hashes) else None))
            yield pd.concat([batch[["doc_id", "key"]], pd.DataFrame(found, columns=["size", "content", "bands"])], axis=1)

    sketched = keyed.mapInPandas(sketch, f"doc_id {kind}, key long, size long, content binary, bands array<long>").checkpoint()

    # Equal sets are one node, named by the key of one of their documents.
    nodes = (
        sketched.where("size > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.min("key").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    meetings = nodes.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = meetings.groupBy("band", "bucket").agg(F.count("*").alias("met")).where("met > 1")
    members = meetings.join(shared, ["band", "bucket"]).checkpoint()
    # The member that meets most others is the likeliest original of a group.
    popular = members.groupBy("node").agg(F.sum("met").alias("popularity"))
    ranked = members.join(popular, "node")
    hubs = ranked.groupBy("band", "bucket").agg(
        F.array_distinct(
            F.array(
                F.max(F.struct("popularity", "node", "size")).dropFields("popularity"),
                F.min(F.struct("node", "size")),
                F.min(F.struct(F.xxhash64("band", "node").alias("at_random"), "node", "size")).dropFields("at_random"),
            )
        ).alias("hubs")
    )
    large, small = F.greatest("size", F.col("hub.size")), F.least("size", F.col("hub.size"))
    alike_in_size = 100 * small >= percent * large
    pair = [F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")]
    proposed = (
        members.join(hubs, ["band", "bucket"])
        .select("node", "size", F.explode("hubs").alias("hub"))
        .where((F.col("node") != F.col("hub.node")) & alike_in_size)
        .select(*pair)
        .distinct()
        .checkpoint()
    )
    # Two members have been compared by now.
    members = members.where("met > 2")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                sets = [np.unique(shingle_hashes(word_hashes(t), shingle_words)).view(np.int64) for t in part["text"]]
                yield pd.DataFrame({"node": part["key"], "shingles": sets})

    asked = proposed.select(F.explode(F.array("a", "b")).alias("key")).union(members.select("node")).distinct()
    sets = (
        keyed.select("key", "text").join(asked, "key", "left_semi").dropDuplicates(["key"])
        .mapInPandas(full_sets, "node long, shingles array<long>")
        .checkpoint()
    )

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("left", "right"))
        return (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("union"))
            .where(100 * F.col("common") >= percent * F.col("union"))
            .select("a", "b")
        )

    components = connected_components(confirmed(proposed, sets))
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    runs = F.sum(F.col("size") + LEAST_RUNS)
    split = (
        placed.groupBy("band", "bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), runs.alias("runs"))
        .where("low < high")
        .select("band", "bucket", "runs")
    )
    apart = placed.select("band", "bucket", "node", "component", "size").join(split, ["band", "bucket"]).checkpoint()
    tasks = 1 + (apart.agg(runs).first()[0] or 0) // TASK_RUNS

    def ties(rows: pd.DataFrame) -> pd.DataFrame:
        found = [rows.iloc[:0][["node", "node"]].to_numpy()]
        for at in rows.groupby(["band", "bucket"]).indices.values():
            part = rows.iloc[at]
            pairs = tying_links(part["shingles"].tolist(), part["component"].to_numpy(), percent)
            found.append(part["node"].to_numpy()[pairs])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    # Any two blocks of a large bucket meet in a task; small buckets share tasks.
    blocks = F.when(F.col("runs") > TASK_RUNS, F.ceil(2 * F.col("runs") / TASK_RUNS)).otherwise(1)
    block, other = F.pmod(F.xxhash64("node", "band"), "blocks"), F.col("other")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band", "bucket"), F.lit(tasks))).otherwise(
        F.xxhash64("band", "bucket", F.least(block, other), F.greatest(block, other))
    )
    dealt = (
        apart.withColumn("blocks", blocks)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where((F.col("blocks") == 1) | (block != other))
        .select("node", "component", "band", "bucket", task.alias("task"))
    )
    more = dealt.join(sets, "node").groupBy("task").applyInPandas(ties, "a long, b long")
    known = components.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.union(more))
    tied = nodes.join(components, "node", "left").select(
        "content", "first_id", F.coalesce("component", "node").alias("component")
    )
    smallest = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = tied.join(smallest, "component").select("content", "component_id")
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "size", "content")
        .join(groups, "content", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
