"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: toxic documents go, one document
of each group of near duplicates stays, long lines that an earlier document
has are cut out, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.near_duplicates import near_duplicate_groups
from ratewise.llm.queries import pack_documents
from ratewise.llm.repeated_lines import remove_repeated_lines
from ratewise.llm.toxicity import THRESHOLD, fit_toxicity, toxicity
from ratewise.session import fresh_dir, remove_dir
from ratewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the classifier finds toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(docs["text"], model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 in 100 of its five-word runs.

    Of rows with the same id one stays; those without an id all stay.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicate_groups(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With every long line only where it comes first; ``n_chars`` follows the text."""
    return remove_repeated_lines(docs).drop("removed").withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated lines", drop_repeated_lines),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs, read = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        if read:
            remove_dir(spark, read)
        docs, read = spark.read.parquet(path), path
    return docs
