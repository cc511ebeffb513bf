"""Fill-in-the-middle: texts rewritten so that a model learns to write a missing middle.

A text is cut at two units (runs of letters, and single other characters)
drawn from its id.  To count units, a rolling hash chunks the text where its
own content says so, so that passages which texts share give the same chunks.
What a chunk adds to the count, and whether letters run over its edges, is kept
by its content and worked out once; adding up the chunks tells which one holds
a cut, and only that one is searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
_LETTER = re.compile("[A-Za-z]")

WINDOW = 16  # characters that decide whether a chunk ends
LONGEST = 4096  # characters of a chunk at most
REMEMBERED = 16_000_000  # characters of chunks that a task keeps at once


def chunk_ends(text: str) -> np.ndarray:
    """Where the chunks of ``text`` end: after about every 256 characters, wherever the same characters stand before."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    rolling, span = codes * np.uint32(0x9E3779B1), 1
    while span < WINDOW:
        rolling[span:] = rolling[span:] + rolling[:-span] * np.uint32(pow(0x01000193, span, 2**32))
        span *= 2
    hit = (rolling * np.uint32(0x85EBCA6B)) >> np.uint32(24) == 0
    hit[1:] &= ~hit[:-1]  # one end in a run of equal characters
    ends = np.append(np.flatnonzero(hit[:-1]) + 1, len(text))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > LONGEST:
        ends = np.concatenate([np.append(np.arange(e - g + LONGEST, e, LONGEST), e) for e, g in zip(ends, gaps)])
    return ends


class ChunkCounts:
    """Units of chunks seen before, by their text: how many, and whether letters stand at the start and the end."""

    def __init__(self, remembered: int = REMEMBERED):
        self._known: dict[str, tuple[int, bool, bool]] = {}
        self._room = self._remembered = remembered

    def __call__(self, chunk: str) -> tuple[int, bool, bool]:
        found = self._known.get(chunk)
        if found is None:
            found = len(UNIT.findall(chunk)), bool(_LETTER.match(chunk[0])), bool(_LETTER.match(chunk[-1]))
            if len(chunk) > self._room:
                self._known.clear()
                self._room = self._remembered
            self._known[chunk] = found
            self._room -= len(chunk)
        return found


def locate_cuts(text: str, draws: tuple[int, int], counts: ChunkCounts) -> tuple[int, int, int]:
    """Number of units, and the characters before the cuts after ``draw % (number + 1)`` units, the smaller first."""
    if not text:
        return 0, 0, 0
    ends = chunk_ends(text).tolist()
    starts = [0, *ends[:-1]]
    units, opens, closes = zip(*[counts(text[a:b]) for a, b in zip(starts, ends)])
    # A chunk whose first letters continue a unit of the one before starts a unit less.
    continued = np.append(False, np.array(opens[1:], dtype=bool) & np.array(closes[:-1], dtype=bool))
    begun = np.cumsum(np.array(units) - continued)
    total = int(begun[-1])
    places = []
    for cut in sorted(draw % (total + 1) for draw in draws):
        if cut == total:
            places.append(len(text))
            continue
        at = int(np.searchsorted(begun, cut, side="right"))
        inside = cut - int(begun[at - 1] if at else 0) + int(continued[at])
        places.append(next(islice(UNIT.finditer(text, starts[at], ends[at]), inside, None)).start())
    return total, *places


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    counts = ChunkCounts()  # gone when the task ends
    for texts, first, second in batches:
        found = [locate_cuts(text, draws, counts) for text, *draws in zip(texts, first, second)]
        yield pd.DataFrame(found, columns=["n", "first", "second"])


@dataclass(frozen=True)
class Template:
    """Marks before the prefix, the suffix and the middle, and shares in percent.

    ``plain_percent`` of the texts stay as they are; ``suffix_first_percent``
    of the others put the suffix first.  ``seed`` draws anew.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: str = "1"


def fill_in_middle(documents: DataFrame, template: Template = Template(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n, form, prefix_chars, middle_chars, text, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; the two lengths are NULL for a plain one, and ``n``
    is the number of units.  Empty texts and those that hold a mark stay plain.
    NULL texts count as empty, and a NULL id draws like an empty one.  Every
    input row gives one row, repeated ones too; other columns are ignored.
    """
    marks = template.prefix, template.suffix, template.middle
    digest = F.sha2(F.concat(F.lit(f"{template.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(draw)])
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    cut = rows.withColumn("cuts", cuts("text", "draw0", "draw1"))
    marked = F.col("text") == ""
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    form = (
        F.when(marked | (F.col("draw2") % 100 >= 100 - template.plain_percent), "plain")
        .when(F.col("draw3") % 100 < template.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    first, second = F.col("cuts.first"), F.col("cuts.second")
    prefix = F.concat(F.lit(template.prefix), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(template.suffix), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(template.middle), F.substring("text", first + 1, second - first))
    changed = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cuts.n").alias("n"),
        "form",
        F.when(changed, first).alias("prefix_chars"),
        F.when(changed, second - first).alias("middle_chars"),
        "text",
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: Column, form: Column, template: Template = Template()) -> Column:
    """The original text, from nothing but the output and its form."""

    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    middle, rest = after(output, template.middle), before(output, template.middle)
    prefix = F.when(form == "psm", after(before(rest, template.suffix), template.prefix)).otherwise(after(rest, template.prefix))
    suffix = F.when(form == "psm", after(rest, template.suffix)).otherwise(after(before(rest, template.prefix), template.suffix))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def middle_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """``fill_in_middle``'s rows with digests in place of the output and of the text read back from it."""
    return formatted.select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form"), template), 256).alias("restored_sha256"),
    )


MIDDLE_DIGESTS_SQL = """
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
         list_transform(range(4), lambda i: CAST('0x' || substr(sha256('1:' || doc_id), CAST(8 * i + 1 AS BIGINT), 8) AS BIGINT)) AS h
  FROM documents),
cut AS (
  SELECT *, len(units) AS n, least(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS a,
         greatest(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS b,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
              WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn),
parts AS (
  SELECT *, array_to_string(units[1:a], '') AS prefix, array_to_string(units[a + 1:b], '') AS middle,
         array_to_string(units[b + 1:], '') AS suffix
  FROM cut)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
