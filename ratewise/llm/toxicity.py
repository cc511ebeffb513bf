"""Toxicity scores of whole documents from a recurrent classifier over overlapping windows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.characters import in_parts
from ratewise.llm.recurrent import WindowClassifier, train, words_of
from ratewise.llm.workers import drop_kept

# From this score on a document counts as toxic.
THRESHOLD = 0.3
# Characters scored at once.
PART_CHARS = 1_500_000


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, per_class: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> WindowClassifier | None:
    """Train on a bounded sample: at most ``per_class`` toxic and twice as many clean labelled documents.

    Held-out documents are left out.  A document with several labels is toxic
    if one says so.  Returns ``None`` without labelled documents of both kinds.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return None
    picked = None
    for toxic, most in ((1, per_class), (0, 2 * per_class)):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = part if picked is None else picked.union(part)
    picked = picked.select(F.col("doc_id").alias("labelled"), "toxic")
    sample = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(picked), F.col("id") == F.col("labelled"))  # at most 3 * per_class rows
        .dropDuplicates(["id"])
        .orderBy("id")
        .select("text", "toxic")
        .toPandas()
    )
    toxic = sample["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    weights = np.where(toxic == 1, sizes[1] / (toxic == 1).sum(), sizes[0] / (toxic == 0).sum())
    return train([words_of(t) for t in sample["text"]], toxic, weights / weights.mean())


def toxicity(text: Column, model: WindowClassifier | None) -> Column:
    """The score of a whole text, between 0 and 1: the likeliest toxic of all its windows decides.

    NULL and empty texts are scored as a window without words.  Without a
    model every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        drop_kept()
        parts = in_parts(texts.fillna(""), PART_CHARS)
        return pd.Series(np.concatenate([np.array([]), *(shared.value.scores([words_of(t) for t in part]) for part in parts)]))

    return score(text)


def score_toxicity(
    documents: DataFrame,
    model: WindowClassifier | None,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted``, the last 1 from ``threshold`` on.

    Every input row gives one row; only the text enters the score.
    """
    return documents.select(
        F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), toxicity(F.col(text_col), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
