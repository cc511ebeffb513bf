"""Series catalog: text search, freshness and resolution of live series.

Catalogs repeat descriptions across discontinued and current series, so a
search text can match several series; the live one is the match whose data
reaches furthest, ties going to catalog order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import contains_ignore_case, group_text
from ratewise.operators.joins import join_small, small_enough_to_broadcast

# Observations before this date do not count as data (the start date of the
# paged series request).
DATA_SINCE = "2003-01-01"

# Length of the text fragments used to match a large target list by equi-join.
_GRAM = 3


def _matches_by_fragments(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact literal search for a target list too large to broadcast.

    Each search text is keyed by its leading fragment of ``_GRAM`` characters
    (the whole text when shorter, the empty fragment for an empty text).  An
    index of catalog ids holds only fragments that some target uses; it gives
    the candidates, and ``contains`` confirms them on the description, which is
    fetched by id.
    """
    keyed = targets.withColumn("_needle", F.lower("search_text")).withColumn("_gram", F.substring("_needle", 1, _GRAM))
    cat = catalog.where(F.col("descripcion").isNotNull())
    low = F.lower("descripcion")
    starts = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))

    def cut(length: int) -> F.Column:
        return F.transform(starts, lambda i: F.substring(low, i, F.lit(length)))

    grams = cat.select("idVariable", F.explode(F.array_distinct(F.concat(*map(cut, range(_GRAM + 1))))).alias("_gram"))
    index = join_small(grams, keyed.select("_gram").distinct(), "_gram", "left_semi").distinct()
    hits = keyed.join(index, "_gram").join(cat, "idVariable").where(F.contains(F.lower("descripcion"), F.col("_needle")))
    return hits.select(targets.columns + catalog.columns)


def search_catalog(targets: DataFrame, catalog: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Every ``(target, catalog row)`` whose description contains the target's text, case ignored.

    Output: all target columns and all catalog columns.  A target list under
    ``max_broadcast_rows`` (counted) is broadcast and each description is
    tested against it; a larger list is matched by fragment equi-join.
    """
    kept, fits = small_enough_to_broadcast(targets, max_broadcast_rows)
    if not fits:
        return _matches_by_fragments(kept, catalog)
    cond = contains_ignore_case(catalog["descripcion"], kept["search_text"])
    return catalog.join(F.broadcast(kept), cond, "inner").select(kept.columns + catalog.columns)

def match_counts(targets: DataFrame, matches: DataFrame) -> DataFrame:
    """Number of catalog matches of every target, zero included."""
    counts = matches.groupBy("target").agg(F.count(F.lit(1)).alias("matches"))
    return (
        targets.select("target")
        .join(counts, "target", "left")
        .select("target", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
    )

def series_stats(observations: DataFrame, since: str = DATA_SINCE) -> DataFrame:
    """Per ``idVariable``: observations on or after ``since`` and the greatest such date (text).

    ``fecha`` is ISO text, so text order is date order.  NULL values count.
    """
    return (
        observations.where(F.col("fecha") >= F.lit(since))
        .groupBy("idVariable")
        .agg(F.count(F.lit(1)).alias("observations"), F.max("fecha").alias("last_fecha"))
    )

def series_last_date(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Every catalog series with its observation count (0 if none) and last date."""
    return catalog.select("idVariable").join(stats, "idVariable", "left").select(
        "idVariable",
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        "last_fecha",
    )

def _freshness_key():
    # Greatest last date first, then the earlier catalog position.
    return F.struct(F.col("last_fecha"), (-F.col("catalog_pos")).alias("_neg_pos"))

def resolve(targets: DataFrame, matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Resolve every target to one live series, or say why it cannot be.

    * no match: ``no_match``;
    * one match: ``resolved`` with it, even without observations;
    * several: matches without observations drop out, the greatest last date
      wins, ties to the smallest ``catalog_pos``; none left: ``no_data``.

    Output: ``target, status, candidates, idVariable, descripcion, last_fecha``.
    """
    m = matches.join(stats, "idVariable", "left").withColumn(
        "observations", F.coalesce("observations", F.lit(0))
    )
    winner = F.struct("idVariable", "descripcion", "last_fecha")
    per_target = m.groupBy("target").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max_by(winner, F.when(F.col("observations") > 0, _freshness_key())).alias("_fresh"),
        F.max_by(winner, F.struct((-F.col("catalog_pos")).alias("_p"))).alias("_only"),
    )
    r = targets.select("target").join(per_target, "target", "left")
    candidates = F.coalesce("candidates", F.lit(0)).cast("long")
    chosen = F.when(candidates == 1, F.col("_only")).otherwise(F.col("_fresh"))
    status = (
        F.when(candidates == 0, F.lit("no_match"))
        .when(chosen.isNotNull(), F.lit("resolved"))
        .otherwise(F.lit("no_data"))
    )
    return r.select(
        "target",
        status.alias("status"),
        candidates.alias("candidates"),
        chosen["idVariable"].alias("idVariable"),
        chosen["descripcion"].alias("descripcion"),
        chosen["last_fecha"].alias("last_fecha"),
    )

def duplicate_description_groups(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Groups of catalog series sharing a description (case and edge spaces ignored).

    Output: ``descripcion_norm, series, with_data, live_idVariable``; the live
    series is the one with the greatest last date, ties to catalog order.
    """
    c = (
        catalog.where(F.col("descripcion").isNotNull())
        .withColumn("descripcion_norm", group_text("descripcion"))
        .join(stats, "idVariable", "left")
    )
    has_data = F.coalesce(F.col("observations"), F.lit(0)) > 0
    return (
        c.groupBy("descripcion_norm")
        .agg(
            F.count(F.lit(1)).alias("series"),
            F.count(F.when(has_data, F.lit(1))).alias("with_data"),
            F.max_by("idVariable", F.when(has_data, _freshness_key())).alias("live_idVariable"),
        )
        .where(F.col("series") >= 2)
    )

def splice(matches: DataFrame, stats: DataFrame, observations: DataFrame, since: str = DATA_SINCE) -> DataFrame:
    """One history per target: each date from the freshest matching series that has it.

    Series rank by their last date (higher first), then catalog order; within
    a series, repeated dates take the last by page offset and position.
    Output: ``target, fecha, idVariable, valor``.
    """
    ranked = matches.select("target", "idVariable", "catalog_pos").join(
        stats.select("idVariable", "last_fecha"), "idVariable", "inner"
    )
    obs = observations.where(F.col("fecha") >= F.lit(since))
    pairs = obs.join(ranked, "idVariable", "inner")
    order = F.struct(
        F.col("last_fecha"), (-F.col("catalog_pos")).alias("_neg_pos"), F.col("page_offset"), F.col("item")
    )
    return (
        pairs.groupBy("target", "fecha")
        .agg(F.max_by(F.struct("idVariable", "valor"), order).alias("_best"))
        .select("target", "fecha", "_best.idVariable", "_best.valor")
    )

def resolved_observations(resolution: DataFrame, observations: DataFrame, since: str = DATA_SINCE) -> DataFrame:
    """Observations of each resolved target's series since ``since``: ``target, idVariable, fecha, valor``.

    The resolution has one row per target; it is broadcast after a count.
    """
    won = resolution.where(F.col("status") == "resolved").select("target", "idVariable")
    return join_small(observations.where(F.col("fecha") >= F.lit(since)), won, "idVariable").select(
        "target", "idVariable", "fecha", "valor"
    )

__all__ = [
    "DATA_SINCE",
    "duplicate_description_groups",
    "match_counts",
    "resolve",
    "resolved_observations",
    "search_catalog",
    "series_last_date",
    "series_stats",
    "splice",
]

