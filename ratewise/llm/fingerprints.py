"""SimHash fingerprints of documents and search within a Hamming radius.

Every pair of consecutive words is hashed and votes on each bit with the
weight of how often it occurs.  Fingerprints that differ in few bits agree on
at least one block of bits, so tables keyed by one block each, with the bits
permuted to put that block first, find all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.shingles import mixed, shingle_hashes, word_hashes

BITS = 128


def simhash(text: str | None, term_words: int = 2) -> np.ndarray:
    """The fingerprint as two 64-bit integers; zero for a text without words."""
    terms, counts = np.unique(shingle_hashes(word_hashes(text), term_words), return_counts=True)
    if not len(terms):
        return np.zeros(2, dtype=np.int64)
    votes = np.zeros(BITS, dtype=np.float32)
    weights = (1 + np.log(counts)).astype(np.float32)
    for first in range(0, len(terms), 4096):
        part = terms[first : first + 4096]
        bits = np.unpackbits(np.stack([part, mixed(~part)], axis=1).view(np.uint8), axis=1)
        votes += weights[first : first + 4096] @ bits.astype(np.float32)
    return np.packbits(votes > weights.sum() / 2).view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def fingerprint(text: pd.Series) -> pd.Series:
    """Equal texts have equal fingerprints; a NULL text has that of an empty one."""
    return pd.Series([simhash(t) for t in text], dtype=object)


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(one[0].bitwiseXOR(other[0])) + F.bit_count(one[1].bitwiseXOR(other[1]))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - distance(one, other) / BITS


def as_text(of: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(of[0]), 16, "0"), F.lpad(F.hex(of[1]), 16, "0")))


def _tables(of: Column, radius: int) -> Column:
    """The number and the leading bits of each permuted table; there are more tables than bits may differ."""
    per_half = -(-(radius + 1) // 2)
    width = 64 // per_half
    keys = []
    for half in (0, 1):
        for block in range(per_half):
            bits = F.shiftrightunsigned(of[half], block * width)
            bits = bits if per_half == 1 else bits.bitwiseAND(F.lit((1 << width) - 1))
            keys.append(F.struct(F.lit(len(keys)).alias("table"), bits.alias("bits")))
    return F.array(*keys)


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``query, found, bits`` of different fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; repeated ones count once, and
    NULL ones not at all.
    """

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        one = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return one.select(name, F.explode(_tables(F.col(name), radius)).alias("at")).select(name, "at.table", "at.bits")

    bits = distance(F.col("query"), F.col("found"))
    return (
        keyed(queries, "query")
        .withColumnRenamed("bits", "block")
        .join(keyed(fingerprints, "found").withColumnRenamed("bits", "block"), ["table", "block"])
        .where((bits <= radius) & (bits > 0))
        .select("query", "found", bits.alias("bits"))
        .distinct()
    )


def edit_fingerprints(edits: DataFrame, radius: int = 3) -> DataFrame:
    """Compare each document's fingerprint with that of an edited text and of another document.

    ``edits`` has ``doc_id, text, edited_text, fingerprint`` and
    ``next_fingerprint``.  For every fiftieth document ``n_near`` counts the
    other fingerprints within ``radius`` bits over all documents.
    """
    rows = edits.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint("edited_text").alias("edited"),
        "next_fingerprint",
    ).checkpoint()
    asked = rows.where("doc_id % 50 = 0")
    near = within_radius(rows, asked, radius).groupBy(F.col("query").alias("fingerprint")).agg(F.count("*").alias("n_near"))
    return rows.join(near, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.coalesce("n_near", F.lit(0))).alias("n_near"),
    )
