"""Removal of passages that repeat across a corpus.

Lines are cut into sentences, since a repeated passage may stand within a
longer line.  At every sentence starts a stretch: that sentence and, if it is
short, as many of those after it as make up a few words, over line ends and
blank lines.  Stretches are normalised and known by a digest.  Digests are
grouped over all documents, the earliest occurrence of each stays, and longer
runs of others are cut out of their texts; where they stood is kept with the
document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shorter passages repeat by chance or for good reason: headings, greetings, list items.
MIN_WORDS = 20
# Fewer words say little about where they come from, so they are compared with those after them.
STRETCH_WORDS = 8

_SENTENCE_ENDS = re.compile(r"[.!?]\s+").finditer


def _sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of every sentence; the last of a line has its line feed."""
    start = 0
    for line in text.split("\n"):
        found = []
        at = 0
        for stop in [*(m.end() for m in _SENTENCE_ENDS(line)), len(line)]:
            words = line[at:stop].lower().split()
            if words:
                found.append((start + at, words))
            at = stop
        stops = [*(first for first, _ in found[1:]), min(start + len(line) + 1, len(text))]
        for (first, words), stop in zip(found, stops):
            yield first, stop, words
        start += len(line) + 1


def _stretches(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and digest of the stretch at every sentence that has enough words after it."""
    sentences = list(_sentences(text))
    for at, (start, end, words) in enumerate(sentences):
        after = at + 1
        while len(words) < STRETCH_WORDS and after < len(sentences):
            _, end, more = sentences[after]
            words = words + more
            after += 1
        if len(words) >= STRETCH_WORDS:
            digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
            yield start, end - start, digest


def _long_runs(text: str, stretches, min_words: int) -> list[dict[str, int]]:
    """Spans of stretches with only white space between them and at least ``min_words`` words together.

    A span that starts within a line leaves the line feed at its end.
    """
    runs: list[list[int]] = []
    for stretch in stretches:
        start, end = stretch["start"], stretch["start"] + stretch["length"]
        if runs and not text[runs[-1][1] : start].strip():
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    spans = []
    for start, end in runs:
        if len(text[start:end].split()) >= min_words:
            within = start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n"
            spans.append({"start": start, "length": end - start - within})
    return spans


def remove_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with repeated passages removed but for their earliest occurrence.

    A passage is a run of stretches of ``min_words`` words or more together,
    each of which occurs earlier.  Stretches are equal if their words are, case
    and white space aside.  A last short sentence stays where what follows it
    differs and the sentence before it is long.  Stretches are ranked by document id, then by place in the text.  All
    columns stay, with the new text in ``text_col``, and a column ``removed``
    is added (replacing one of that name): the spans cut out, ``start`` and
    ``length`` in characters of the original text, in order; empty for an
    untouched document.  A NULL or empty text stays as it is.  Repeated rows
    with the same id and text are one document and get the same result.  A
    NULL id ranks first.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    kind = dict(rows.dtypes)["id"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (doc_id, key, *stretch)
                for doc_id, key, text in zip(batch["id"], batch["key"], batch["text"])
                for stretch in _stretches(text)
            ]
            yield pd.DataFrame(found, columns=["id", "key", "start", "length", "digest"])

    stretches = rows.mapInPandas(find, f"id {kind}, key long, start long, length long, digest binary").checkpoint()
    place = F.struct("id", "key", "start")
    repeated = (
        stretches.groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first")
    )
    later = (
        stretches.join(repeated, "digest")
        .where(~F.col("first").eqNullSafe(place))
        .groupBy("id", "key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("stretches"))
    )

    @F.pandas_udf("text string, removed array<struct<start:long,length:long>>")
    def without(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
        results = []
        for text, repeats in zip(texts, later):
            spans = [] if text is None or repeats is None else _long_runs(text, repeats, min_words)
            if spans:
                kept, end = [], 0
                for span in spans:
                    kept.append(text[end : span["start"]])
                    end = span["start"] + span["length"]
                text = "".join([*kept, text[end:]])
            results.append((text, spans))
        return pd.DataFrame(results, columns=["text", "removed"])

    own_id, text = documents[id_col], documents[text_col]
    joined = documents.join(later, (F.xxhash64(own_id, text) == later["key"]) & own_id.eqNullSafe(later["id"]), "left")
    others = [c for c in documents.columns if c != "removed"]
    cut = joined.select(*[documents[c] for c in others if c != text_col], without(text, later["stretches"]).alias("removed"))
    return cut.select(
        *[F.col("removed")["text"].alias(c) if c == text_col else cut[c] for c in others],
        F.col("removed")["removed"].alias("removed"),
    )
