"""Paged series responses: latest fetch per page and its observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.joins import join_small

PAGE_KEY = ("idVariable", "page_offset")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Keep, per ``(idVariable, page_offset)``, the fetch with the latest ``fetched_at``.

    Ties go to the larger ``page_id``.  A grouped ``max_by`` combines map-side,
    so a page fetched many times is reduced before the shuffle.
    Output: ``idVariable, page_offset, page_id, fetched_at, results``.
    """
    won = pages.groupBy(*PAGE_KEY).agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "results"),
            F.struct("fetched_at", "page_id"),
        ).alias("_page")
    )
    return won.select(*PAGE_KEY, "_page.page_id", "_page.fetched_at", "_page.results")


def without_superseded(pages: DataFrame) -> DataFrame:
    """The latest fetch of every page, as ``latest_pages``, for landed pages that each have their own ``page_id``.

    Fetches of the few pages that were fetched again are found from the narrow
    columns alone, so the pages themselves aren't shuffled.
    """
    fetch = F.struct("fetched_at", "page_id")
    again = pages.groupBy(*PAGE_KEY).agg(F.count("*").alias("_fetches"), F.max(fetch).alias("_newest")).where(F.col("_fetches") > 1)
    known = join_small(pages, again.select(*PAGE_KEY, "_newest"), list(PAGE_KEY), "left")
    return known.where(F.col("_newest").isNull() | (fetch == F.col("_newest"))).select(*PAGE_KEY, "page_id", "fetched_at", "results")


def first_entry_observations(results: str = "results", strict: bool = True) -> F.Column:
    """``results[0].detalle``.

    Only the first entry of the envelope belongs to the requested series;
    any further entry is ignored.  With ``strict`` an empty or NULL
    ``results`` fails the job (a response that cannot be read); otherwise
    such a page simply has no observations.
    """
    r = F.col(results)
    detail = F.get(r, 0)["detalle"]
    if not strict:
        return detail
    bad = r.isNull() | (F.size(r) == 0)
    return F.when(bad, F.raise_error(F.lit("page without results"))).otherwise(detail)


def page_observations(pages: DataFrame, strict: bool = True) -> DataFrame:
    """One row per observation of each given page.

    Output ``idVariable, page_offset, item, fecha, valor`` with ``item`` the
    position from 0 inside the page; text and values as delivered.
    """
    return pages.select(
        *PAGE_KEY,
        F.posexplode(first_entry_observations(strict=strict)).alias("item", "_obs"),
    ).select(
        *PAGE_KEY,
        F.col("item").cast("long").alias("item"),
        F.col("_obs.fecha").alias("fecha"),
        F.col("_obs.valor").alias("valor"),
    )


def page_vintages(pages: DataFrame) -> DataFrame:
    """``page_id, idVariable, fecha, valor, known_from, known_to``: a row per version of an observation.

    A version starts with the fetch that first gives the value and ends with
    the next fetch of the page that gives another or lacks the date.  Fetches
    without ``results`` failed and are set aside; of a date repeated within a
    fetch the last element counts.  The pages are shuffled once, by page.
    """
    fetches = Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "page_id")
    numbered = pages.where(F.size("results") > 0).select(
        *PAGE_KEY,
        "page_id",
        "fetched_at",
        F.row_number().over(fetches).alias("_fetch"),
        F.lead("fetched_at").over(fetches).alias("_next_at"),
        F.get("results", 0)["detalle"].alias("_detail"),
    )
    each = numbered.select("*", F.posexplode("_detail").alias("_item", "_o")).drop("_detail")
    dated = each.select("*", "_o.fecha", "_o.valor").drop("_o").where(F.col("fecha").isNotNull())
    series = Window.partitionBy(*PAGE_KEY, "fecha").orderBy("_fetch", "_item")
    single = dated.withColumn("_then", F.lead("_fetch").over(series)).where(~F.col("_then").eqNullSafe(F.col("_fetch")))
    before = F.lag(F.struct("_fetch", "valor")).over(series)
    goes_on = (F.col("_before._fetch") == F.col("_fetch") - 1) & F.col("_before.valor").eqNullSafe(F.col("valor"))
    starts = single.withColumn("_before", before).withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    versions = starts.withColumn("_version", F.sum("_starts").over(series))
    return (
        versions.groupBy(*PAGE_KEY, "fecha", "_version")
        .agg(
            F.min_by("page_id", "_fetch").alias("page_id"),
            F.min_by("valor", "_fetch").alias("valor"),
            F.min_by("fetched_at", "_fetch").alias("known_from"),
            F.max_by("_next_at", "_fetch").alias("known_to"),
        )
        .select("page_id", "idVariable", "fecha", "valor", "known_from", "known_to")
    )
