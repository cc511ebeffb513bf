"""Jobs that apply the corpus operators to whole landed tables.

Each takes ``(spark, base_dir)``; tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.byte_bpe import encoding_digests
from ratewise.llm.licences import licence_report, scan_licences
from ratewise.llm.middles import fill_in_middle, middle_digests
from ratewise.llm.near_duplicates import near_duplicate_groups
from ratewise.llm.neighbours import nearest_neighbours
from ratewise.llm.packing import cut_into_windows, pack
from ratewise.llm.personal_data import find_personal_data, personal_data_report
from ratewise.llm.repeated_lines import remove_repeated_lines
from ratewise.llm.token_counts import count_tokens
from ratewise.llm.toxicity import fit_toxicity, score_toxicity
from ratewise.session import fresh_dir
from ratewise.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the long lines that an earlier one already has."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Token counts of all documents; name a ``store_path`` to keep counts from one run to the next."""
    store = store_path or fresh_dir(spark, "token-counts")
    return count_tokens(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"), store)


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return encoding_digests(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    pieces = cut_into_windows(documents, _tokenizer("word_bpe_49k.json"), end_id=2)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed documents, packed."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names, and where it uses one of three set phrases."""
    return licence_report(scan_licences(read_table(spark, base_dir, "documents")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier fitted on a sample of the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    return score_toxicity(documents, fit_toxicity(documents, read_table(spark, base_dir, "labels")))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their three-word runs."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=85)


def documents_with_middle_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, as digests of it and of the text read back from it."""
    return middle_digests(fill_in_middle(read_table(spark, base_dir, "documents")))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    return personal_data_report(find_personal_data(read_table(spark, base_dir, "documents")))
