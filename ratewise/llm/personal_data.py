"""Personal data in texts: what patterns match, and what stands where such data usually stands.

E-mail and IP addresses, payment cards and phone numbers with a country code
are found by their form.  They are the seeds of a graph between values and the
words that stand before them.  Words that mostly introduce known values become
trusted, values that trusted words introduce become known, and so on; this finds
identifiers whose form alone says little.  Everything runs as column
expressions, joins and windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.joins import join_small
from ratewise.session import shared_dir


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds values from left to right; those that fail ``holds`` are dropped."""

    name: str
    pattern: str
    holds: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Possessive quantifiers and the look behind keep the time in proportion to a
# text however long its runs are.  \G lets a match start where the last one ended.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15)),
)
# Anything with a digit: what else may be an identifier, and what speaks against the words before it.
NUMBERED = r"(?<![0-9A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+(?:[-._/@][0-9A-Za-z]++)*+"
_OTHER = len(KINDS)

PLACES = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class ContextSettings:
    """When words are trusted: after ``min_values`` different values, as ``min_score`` of the places where they stand.

    A value needs ``min_score`` as well, and ``min_digits`` digits.
    """

    rounds: int = 3
    min_values: int = 3
    min_score: float = 0.3
    min_digits: int = 5


def _phrases(words: Column) -> Column:
    """Every word, and every two neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(F.concat(words, pairs), lambda p: p.isNotNull() & (p != ""))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")


def _found(text: Column, order: int, pattern: str, holds: Callable[[Column], Column]) -> Column:
    """Matches in turn, each with the number of characters since the last one and the one or two words before it."""

    def one(value: Column, before: Column) -> Column:
        last = F.slice(F.concat(F.array(F.lit("")), _words(F.right(before, F.lit(80)))), -2, 2)
        cues = F.array(last[1], F.when((last[0] != "") & (last[1] != ""), F.concat_ws(" ", last)))
        return F.struct(
            F.lit(order).alias("kind"),
            F.length(before).alias("gap"),
            F.length(value).alias("length"),
            value.alias("value"),
            F.coalesce(holds(value), F.lit(False)).alias("holds"),
            F.filter(cues, lambda c: c.isNotNull() & (c != "")).alias("cues"),
        )

    matches = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), one)
    return F.filter(matches, lambda m: m["value"].isNotNull())


def _placed(scanned: DataFrame) -> DataFrame:
    """One row per value that holds, with its place in the text; other numbered words only outside of personal data."""
    each = scanned.select("row", F.posexplode("found").alias("at", "f")).select("row", "at", "f.*").repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("holds")
    seed = F.col("kind") < _OTHER
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max(F.when(seed, F.col("end"))).over(before), F.lit(0)) > F.col("start")
    entered = F.coalesce(F.min(F.when(seed, F.col("start"))).over(after) < F.col("end"), F.lit(False))
    return (
        spans.withColumn("covered", covered)
        .withColumn("entered", entered)
        .where(seed | ~(F.col("covered") | F.col("entered")))
        .select("row", "kind", "start", "end", "value", "cues")
    )


def _identifiers(texts: DataFrame, placed: DataFrame, settings: ContextSettings) -> DataFrame:
    """``value, kind, score`` of numbered words that the words before them show to be personal data."""
    edges = (
        placed.select("kind", "value", F.explode("cues").alias("cue"))
        .groupBy("cue", "value", "kind")
        .agg(F.count("*").alias("times"))
        .checkpoint()
    )
    cues = edges.groupBy("cue").agg(F.count("*").alias("values"), F.sum("times").alias("introduced"))
    cues = cues.where(F.col("values") >= settings.min_values).select("cue", "introduced").checkpoint()
    # How often the words stand anywhere, whatever follows them.
    phrases = texts.select(F.explode(_phrases(_words(F.col("text")))).alias("cue"))
    counted = join_small(phrases, cues.select("cue"), "cue", "left_semi").groupBy("cue").agg(F.count("*").alias("seen"))
    frequency = cues.join(counted, "cue", "left").select("cue", F.greatest("introduced", "seen").alias("seen")).checkpoint()

    seeds = edges.where(F.col("kind") < _OTHER).withColumn("score", F.lit(1.0))
    others = edges.where(F.col("kind") == _OTHER).drop("kind")
    eligible = others.where(F.regexp_count("value", F.lit("[0-9]")) >= settings.min_digits)
    known = None
    for _ in range(settings.rounds):
        weighed = seeds if known is None else seeds.unionByName(join_small(others, known, "value"))
        trusted = (
            weighed.groupBy("cue", "kind")
            .agg(F.count("*").alias("values"), F.sum(F.col("times") * F.col("score")).alias("weight"))
            .where(F.col("values") >= settings.min_values)
            .join(frequency, "cue")
            .select("cue", "kind", (F.col("weight") / F.col("seen")).alias("trust"))
            .where(F.col("trust") >= settings.min_score)
            .checkpoint()
        )
        scored = join_small(eligible, trusted, "cue").groupBy("value", "kind").agg((1 - F.product(1 - F.col("trust"))).alias("score"))
        best = scored.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"), F.max("score").alias("score"))
        known = best.checkpoint()
    return known


def find_personal_data(
    documents: DataFrame, settings: ContextSettings = ContextSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``doc_id, matched, inferred``: arrays of ``kind``, ``start`` and ``end`` in characters.

    ``matched`` holds what a pattern of ``KINDS`` finds, ``inferred`` what the
    words before it give away, nowhere overlapping the first; both by start,
    then in the order of ``KINDS``.  Empty for NULL and empty texts.  Every
    input row gives one row, repeated rows and NULL ids too; other columns are
    ignored.
    """
    shared_dir(documents.sparkSession)  # intermediate results are kept there
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    text = F.col("text")
    found = [_found(text, order, kind.pattern, kind.holds) for order, kind in enumerate(KINDS)]
    found.append(_found(text, _OTHER, NUMBERED, lambda v: F.lit(True)))
    scanned = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*found).alias("found")).checkpoint()
    placed = _placed(scanned).checkpoint()
    known = _identifiers(texts, placed, settings)

    matched = placed.where(F.col("kind") < _OTHER).select("row", "kind", "start", "end", F.lit(True).alias("matched"))
    others = placed.where(F.col("kind") == _OTHER).select("row", "value", "start", "end")
    inferred = join_small(others, known.select("value", "kind"), "value").select("row", "kind", "start", "end", F.lit(False).alias("matched"))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    place = F.struct("start", "kind", "end")

    def listed(cond: Column) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(cond, place)))
        return F.transform(ordered, lambda p: F.struct(F.get(names, p["kind"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))

    lists = matched.unionByName(inferred).groupBy("row").agg(
        listed(F.col("matched")).alias("matched"), listed(~F.col("matched")).alias("inferred")
    )
    none = F.array().cast(PLACES)
    return scanned.select("row", "doc_id").join(lists, "row", "left").select(
        "doc_id", F.coalesce("matched", none).alias("matched"), F.coalesce("inferred", none).alias("inferred")
    )


def personal_data_report(found: DataFrame) -> DataFrame:
    """One line per document: how much of each kind a pattern matches, a digest of those places, and all places as text."""
    order = F.create_map(*[x for i, kind in enumerate(KINDS) for x in (F.lit(kind.name), F.lit(i))])

    def written(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def in_order(p: Column) -> Column:
        return F.struct(p["start"].alias("at"), order[p["kind"]].alias("order"), *[p[c].alias(c) for c in ("kind", "start", "end")])

    both = F.transform(F.concat("matched", "inferred"), in_order)
    def count(name: str) -> Column:
        return F.size(F.filter("matched", lambda p: p["kind"] == name)).cast("long").alias(f"n_{name}")

    counts = [count(kind.name) for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("matched")), 256).alias("base_sha256"), written(F.array_sort(both)).alias("spans")
    )
