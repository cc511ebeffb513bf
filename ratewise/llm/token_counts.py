"""Token counts of documents through a store of counts keyed by content and tokenizer.

A text is normalised to its UTF-8 bytes and known by their digest; a tokenizer
by the digest of its file.  Counts already stored under both digests are
joined in, only distinct texts without one are encoded, and their counts are
appended to the store.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.characters import WHITE_SPACE, in_parts
from ratewise.llm.collecting import uncollected
from ratewise.llm.workers import kept_between_tasks
from ratewise.sinks.tables import table_exists

STORE_SCHEMA = "content string, tokenizer string, n_tokens long"

# No byte-level token spans the end of a word and the white space after it.
_STRETCHES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

# Stretches whose count a worker remembers; beyond that it starts afresh.
REMEMBERED_STRETCHES = 600_000
# Characters counted at once.
PART_CHARS = 3_000_000


def stretch_counter(tokenizer_json: str) -> Callable[[list[str]], list[int]]:
    """Count tokens of whole texts, encoding each stretch of white space and word once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}

    @uncollected()
    def count(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED_STRETCHES:
            known.clear()
        split = [_STRETCHES(text) for text in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(known.__getitem__, stretches)) for stretches in split]

    return count


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    store_path: str | None = None,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, over_limit`` for a byte-level tokenizer file.

    Counts are those of the tokenizers library for the whole text, without
    added special tokens, truncation or padding.  A NULL text counts as an
    empty one.  Every input row gives one row, repeated ids included; other
    columns of the input are ignored.  With ``store_path`` counts are taken
    from and appended to the Parquet table there; a batch that was appended
    twice after a lost job changes no count, since equal keys hold equal counts.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:  # configuration, which lies where the driver runs
        model = file.read()
    version = hashlib.sha256(model.encode()).hexdigest()
    shared_model = spark.sparkContext.broadcast(model)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text.cast("binary"), 256).alias("content"),
        text.alias("text"),
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = kept_between_tasks(stretch_counter, shared_model.value)
        for batch in batches:
            counts = [n for texts in in_parts(batch["text"], PART_CHARS) for n in count(texts)]
            yield batch[["content"]].assign(tokenizer=version, n_tokens=counts)

    def stored() -> DataFrame:
        table = spark.read.schema(STORE_SCHEMA).parquet(store_path).where(F.col("tokenizer") == version)
        return table.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = rows.select("content", "text")
    if store_path and table_exists(spark, store_path):
        misses = misses.join(stored(), "content", "left_anti")
    counted = misses.dropDuplicates(["content"]).mapInPandas(encode, STORE_SCHEMA)
    if store_path:
        counted.write.mode("append").parquet(store_path)
        counted = stored()
    return rows.join(counted.select("content", "n_tokens"), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
