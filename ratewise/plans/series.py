"""Catalog and paged-series jobs: flattening, staging, search, resolution and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import pct_change, strict_date
from ratewise.operators import catalog as cat
from ratewise.operators.models import linear_fit
from ratewise.plans import marts
from ratewise.plans.staging import flatten_pages, stage_series_observations as _stage_obs
from ratewise.plans.statements import MOVE_SQL, STREAKS_SQL
from ratewise.sources.pages import first_entry_observations, page_vintages, without_superseded
from ratewise.sources.tables import read_table

PAGE_SIZE = 3000
RESERVES_TARGET = "raw_reservas_bcra"


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_pages")


def series_pages_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw observation per row from the latest fetch of every landed page."""
    return flatten_pages(_pages(spark, base_dir))


_LATEST_PAGES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idVariable, page_offset
                                            ORDER BY fetched_at DESC, page_id DESC) AS rn
               FROM series_pages) WHERE rn = 1
"""

SERIES_PAGES_FLATTEN_SQL = f"""
WITH p AS ({_LATEST_PAGES_SQL}),
e AS (SELECT idVariable, page_offset, results[1].detalle AS d FROM p)
SELECT idVariable, page_offset, CAST(i - 1 AS BIGINT) AS item, d[i].fecha AS fecha, d[i].valor AS valor
FROM e, range(1, len(d) + 1) t(i)
"""


def staged_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage_obs(_pages(spark, base_dir))


def stage_series_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations of every landed series typed as daily levels; NULL date or value dropped."""
    return staged_observations(spark, base_dir)


STAGE_SERIES_OBSERVATIONS_SQL = f"""
SELECT idVariable, page_offset, item, CAST(fecha AS DATE) AS fecha, valor
FROM ({SERIES_PAGES_FLATTEN_SQL}) WHERE fecha IS NOT NULL AND valor IS NOT NULL
"""


def series_streak_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog series with observations, the move of each level since its last different value."""
    return marts.series_variation(staged_observations(spark, base_dir))


SERIES_STREAK_VARIATION_SQL = f"""
SELECT idVariable, page_offset, item, fecha, valor, {MOVE_SQL.format(value="valor")} AS variacion_desde_ultimo_cambio_pct
FROM ({STREAKS_SQL.format(rows=STAGE_SERIES_OBSERVATIONS_SQL, value="valor", series="idVariable", order="fecha, page_offset, item")})
"""


def _targets(spark, base_dir):
    return read_table(spark, base_dir, "search_targets")


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "series_catalog")


def _matches(spark, base_dir) -> DataFrame:
    return cat.search_catalog(_targets(spark, base_dir), _catalog(spark, base_dir))


def _observations(spark, base_dir) -> DataFrame:
    # Catalog freshness counts what the pages hold; a page without results holds nothing.
    return flatten_pages(_pages(spark, base_dir), strict=False)


def _stats(spark, base_dir) -> DataFrame:
    return cat.series_stats(_observations(spark, base_dir))


def catalog_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog series whose description contains a target's search text, case ignored."""
    return _matches(spark, base_dir).select("target", "idVariable", "descripcion", "catalog_pos")


CATALOG_SEARCH_SQL = """
SELECT t.target, c.idVariable, c.descripcion, c.catalog_pos
FROM search_targets t JOIN series_catalog c
  ON c.descripcion IS NOT NULL AND contains(lower(c.descripcion), lower(t.search_text))
"""


def catalog_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog matches per target, zero included."""
    return cat.match_counts(_targets(spark, base_dir), _matches(spark, base_dir))


CATALOG_MATCH_COUNTS_SQL = f"""
SELECT t.target, count(m.idVariable) AS matches
FROM search_targets t LEFT JOIN ({CATALOG_SEARCH_SQL}) m ON t.target = m.target GROUP BY t.target
"""


def series_last_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog series with its observation count since 2003 and its latest date."""
    return cat.series_last_date(_catalog(spark, base_dir), _stats(spark, base_dir))


_STATS_SQL = f"""
SELECT idVariable, count(*) AS observations, max(fecha) AS last_fecha
FROM ({SERIES_PAGES_FLATTEN_SQL}) WHERE fecha >= '2003-01-01' GROUP BY idVariable
"""

SERIES_LAST_DATE_SQL = f"""
SELECT c.idVariable, coalesce(s.observations, 0) AS observations, s.last_fecha
FROM series_catalog c LEFT JOIN ({_STATS_SQL}) s ON c.idVariable = s.idVariable
"""


def resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.resolve(_targets(spark, base_dir), _matches(spark, base_dir), _stats(spark, base_dir))


def resolve_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every target resolved to the catalog series still being published, or why not."""
    return resolution(spark, base_dir)


RESOLVE_SERIES_SQL = f"""
WITH m AS ({CATALOG_SEARCH_SQL}),
ms AS (SELECT m.*, coalesce(s.observations, 0) AS observations, s.last_fecha
       FROM m LEFT JOIN ({_STATS_SQL}) s ON m.idVariable = s.idVariable),
cnt AS (SELECT target, count(*) AS candidates FROM ms GROUP BY target),
pick AS (
  SELECT ms.*, c.candidates,
         row_number() OVER (PARTITION BY ms.target ORDER BY ms.last_fecha DESC NULLS LAST, ms.catalog_pos) AS rn
  FROM ms JOIN cnt c ON ms.target = c.target
  WHERE c.candidates = 1 OR ms.observations > 0
)
SELECT t.target,
       CASE WHEN coalesce(c.candidates, 0) = 0 THEN 'no_match'
            WHEN p.idVariable IS NOT NULL THEN 'resolved' ELSE 'no_data' END AS status,
       coalesce(c.candidates, 0) AS candidates, p.idVariable, p.descripcion, p.last_fecha
FROM search_targets t LEFT JOIN cnt c ON t.target = c.target
LEFT JOIN pick p ON t.target = p.target AND p.rn = 1
"""


def duplicate_description_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog series sharing a description, with the live one of each group."""
    return cat.duplicate_description_groups(_catalog(spark, base_dir), _stats(spark, base_dir))


DUPLICATE_DESCRIPTION_GROUPS_SQL = f"""
WITH c AS (
  SELECT c.*, lower(regexp_replace(c.descripcion, '^\\s+|\\s+$', '', 'g')) AS descripcion_norm,
         coalesce(s.observations, 0) AS observations, s.last_fecha
  FROM series_catalog c LEFT JOIN ({_STATS_SQL}) s ON c.idVariable = s.idVariable
  WHERE c.descripcion IS NOT NULL
),
g AS (SELECT descripcion_norm, count(*) AS series, count(*) FILTER (WHERE observations > 0) AS with_data
      FROM c GROUP BY 1 HAVING count(*) >= 2),
live AS (SELECT descripcion_norm, idVariable FROM (
  SELECT *, row_number() OVER (PARTITION BY descripcion_norm ORDER BY last_fecha DESC, catalog_pos) AS rn
  FROM c WHERE observations > 0) WHERE rn = 1)
SELECT g.descripcion_norm, g.series, g.with_data, l.idVariable AS live_idVariable
FROM g LEFT JOIN live l ON g.descripcion_norm = l.descripcion_norm
"""


def spliced_series_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One continuous history per target, each date from the freshest matching series that has it."""
    return cat.splice(_matches(spark, base_dir), _stats(spark, base_dir), _observations(spark, base_dir))


SPLICED_SERIES_HISTORY_SQL = f"""
WITH m AS ({CATALOG_SEARCH_SQL}),
s AS ({_STATS_SQL}),
o AS (SELECT * FROM ({SERIES_PAGES_FLATTEN_SQL}) WHERE fecha >= '2003-01-01'),
p AS (SELECT m.target, o.fecha, o.idVariable, o.valor,
             row_number() OVER (PARTITION BY m.target, o.fecha
                                ORDER BY s.last_fecha DESC, m.catalog_pos, o.page_offset DESC, o.item DESC) AS rn
      FROM m JOIN s ON m.idVariable = s.idVariable JOIN o ON o.idVariable = m.idVariable)
SELECT target, fecha, idVariable, valor FROM p WHERE rn = 1
"""


def page_revisions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations whose value changed between the first and the latest fetch of a page.

    Per page key a grouped ``min_by``/``max_by`` picks the two fetches (pages
    fetched once drop out); both are exploded and compared per date with a
    grouped aggregate, which reuses the page-key partitioning.
    """
    order = F.struct("fetched_at", "page_id")
    detail = first_entry_observations(strict=False)
    fetches = (
        _pages(spark, base_dir)
        .select("idVariable", "page_offset", "fetched_at", "page_id", detail.alias("_d"))
        .groupBy("idVariable", "page_offset")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("_d", order).alias("_first"),
            F.max_by("_d", order).alias("_last"),
        )
        .where(F.col("_n") >= 2)
    )
    sides = [
        fetches.select("idVariable", "page_offset", F.lit(side).alias("_side"), F.posexplode(side).alias("_item", "_o"))
        for side in ("_first", "_last")
    ]

    def last_element(side: str) -> F.Column:
        # A struct keeps a NULL value apart from a date that the fetch lacks.
        return F.max_by(F.struct("_o.valor"), F.when(F.col("_side") == side, F.col("_item")))

    both = (
        sides[0]
        .unionByName(sides[1])
        .groupBy("idVariable", "page_offset", F.col("_o.fecha").alias("fecha"))
        .agg(last_element("_first").alias("_old"), last_element("_last").alias("_new"))
        .where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    )
    return both.select(
        "idVariable", "page_offset", "fecha", F.col("_old.valor").alias("old_valor"), F.col("_new.valor").alias("new_valor")
    ).where(~F.col("old_valor").eqNullSafe(F.col("new_valor")))


PAGE_REVISIONS_REPORT_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY idVariable, page_offset ORDER BY fetched_at, page_id) AS a,
            row_number() OVER (PARTITION BY idVariable, page_offset ORDER BY fetched_at DESC, page_id DESC) AS z,
            count(*) OVER (PARTITION BY idVariable, page_offset) AS n
  FROM series_pages
),
o AS (SELECT idVariable, page_offset, unnest(results[1].detalle) AS d FROM f WHERE a = 1 AND n >= 2),
l AS (SELECT idVariable, page_offset, unnest(results[1].detalle) AS d FROM f WHERE z = 1 AND n >= 2)
SELECT o.idVariable, o.page_offset, o.d.fecha AS fecha, o.d.valor AS old_valor, l.d.valor AS new_valor
FROM o JOIN l ON o.idVariable = l.idVariable AND o.page_offset = l.page_offset AND o.d.fecha = l.d.fecha
WHERE o.d.valor IS DISTINCT FROM l.d.valor
"""


def observation_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each published observation, with the time from and until which it was known.

    Versions with ``known_from <= t`` and ``known_to`` later or NULL are the
    series as it stood at ``t``.
    """
    return page_vintages(_pages(spark, base_dir))


OBSERVATION_VINTAGES_SQL = """
WITH f AS (
  SELECT *, row_number() OVER w AS k, lead(fetched_at) OVER w AS next_at
  FROM series_pages WHERE len(results) > 0 WINDOW w AS (PARTITION BY idVariable, page_offset ORDER BY fetched_at, page_id)),
e AS (SELECT idVariable, page_offset, page_id, fetched_at, next_at, k, results[1].detalle AS d FROM f),
o AS (SELECT e.* EXCLUDE d, d[i].fecha AS fecha, d[i].valor AS valor, i FROM e, range(1, len(d) + 1) t(i)),
u AS (SELECT * FROM o WHERE fecha IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY idVariable, page_offset, k, fecha ORDER BY i DESC) = 1),
c AS (SELECT a.* FROM u a LEFT JOIN u b ON a.idVariable = b.idVariable AND a.page_offset = b.page_offset
        AND a.fecha = b.fecha AND a.k = b.k + 1
      WHERE b.k IS NULL OR a.valor IS DISTINCT FROM b.valor)
SELECT c.page_id, c.idVariable, c.fecha, c.valor, c.fetched_at AS known_from,
       (SELECT min(n.fetched_at) FROM f n LEFT JOIN u ON u.idVariable = n.idVariable AND u.page_offset = n.page_offset
          AND u.k = n.k AND u.fecha = c.fecha
        WHERE n.idVariable = c.idVariable AND n.page_offset = c.page_offset AND n.k > c.k
          AND (u.k IS NULL OR u.valor IS DISTINCT FROM c.valor)) AS known_to
FROM c
"""


def page_completeness_check(spark: SparkSession, base_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per requested series, whether its landed pages form a complete paged read."""
    latest = without_superseded(_pages(spark, base_dir)).select(
        "idVariable", "page_offset", F.coalesce(F.size(first_entry_observations(strict=False)), F.lit(0)).alias("_size")
    )
    per_series = latest.groupBy("idVariable").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_size").cast("long").alias("observations"),
        F.min("page_offset").alias("_lo"),
        F.max("page_offset").alias("_hi"),
        F.sum(F.when(F.col("page_offset") % page_size != 0, 1).otherwise(0)).alias("_off_grid"),
        F.max_by("_size", "page_offset").alias("_last_size"),
        F.sum(F.when(F.col("_size") == page_size, 1).otherwise(0)).alias("_full"),
    )
    complete = (
        (F.col("_lo") == 0)
        & (F.col("_hi") == (F.col("pages") - 1) * page_size)
        & (F.col("_off_grid") == 0)
        & (F.col("_last_size") < page_size)
        & (F.col("_full") == F.col("pages") - 1)
    )
    return per_series.select("idVariable", "pages", "observations", complete.alias("complete"))


PAGE_COMPLETENESS_CHECK_SQL = f"""
WITH p AS (SELECT idVariable, page_offset, coalesce(len(results[1].detalle), 0) AS size FROM ({_LATEST_PAGES_SQL})),
g AS (SELECT idVariable, count(*) AS pages, sum(size) AS observations, min(page_offset) AS lo, max(page_offset) AS hi,
             sum(CASE WHEN page_offset % 3000 <> 0 THEN 1 ELSE 0 END) AS off_grid,
             arg_max(size, page_offset) AS last_size,
             sum(CASE WHEN size = 3000 THEN 1 ELSE 0 END) AS full_pages
      FROM p GROUP BY idVariable)
SELECT idVariable, pages, CAST(observations AS BIGINT) AS observations,
       (lo = 0 AND hi = (pages - 1) * 3000 AND off_grid = 0 AND last_size < 3000 AND full_pages = pages - 1) AS complete
FROM g
"""


def reserves_observations(
    spark: SparkSession, base_dir: str, target: str = RESERVES_TARGET, strict: bool = True
) -> DataFrame:
    """Staged observations of the series resolved for ``target`` (none when unresolved).

    With ``strict`` a counted page without results anywhere fails the job, as
    staging does; otherwise such a page is read as empty.
    """
    won = resolution(spark, base_dir).where((F.col("target") == target) & (F.col("status") == "resolved"))
    if strict:
        staged = staged_observations(spark, base_dir)
    else:
        obs = _observations(spark, base_dir)
        staged = obs.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull()).select(
            "idVariable", "page_offset", "item", strict_date("fecha").alias("fecha"), "valor"
        )
    # One row at most: a single target's resolution.
    return staged.join(F.broadcast(won.select("idVariable")), "idVariable", "inner")


def reserves_gap_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reserves level paired with the exchange-rate gap on the dates both cover."""
    from ratewise.plans.quotes import staged_quotes

    gap = marts.exchange_rate_gap(staged_quotes(spark, base_dir))
    reserves = reserves_observations(spark, base_dir).select("fecha", F.col("valor").alias("reservas"))
    return reserves.join(gap.select("fecha", "brecha_cambiaria_pct"), "fecha", "inner")


def gap_reserves_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of the exchange-rate gap in the reserves level, with its r²."""
    pairs = reserves_gap_alignment(spark, base_dir).where(
        F.col("reservas").isNotNull() & F.col("brecha_cambiaria_pct").isNotNull()
    )
    return linear_fit(pairs, x="reservas", y="brecha_cambiaria_pct")


def _reserves_gap_alignment_sql() -> str:
    from ratewise.plans.quotes import EXCHANGE_RATE_GAP_SQL

    return f"""
WITH r AS ({RESOLVE_SERIES_SQL}), o AS ({STAGE_SERIES_OBSERVATIONS_SQL}), g AS ({EXCHANGE_RATE_GAP_SQL})
SELECT o.fecha, o.valor AS reservas, g.brecha_cambiaria_pct
FROM o JOIN r ON o.idVariable = r.idVariable AND r.target = 'raw_reservas_bcra' AND r.status = 'resolved'
JOIN g ON g.fecha = o.fecha
"""


RESERVES_GAP_ALIGNMENT_SQL = _reserves_gap_alignment_sql()

GAP_RESERVES_FIT_SQL = f"""
WITH p AS (SELECT * FROM ({RESERVES_GAP_ALIGNMENT_SQL}) WHERE reservas IS NOT NULL AND brecha_cambiaria_pct IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(reservas) > 0 THEN regr_slope(brecha_cambiaria_pct, reservas) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(reservas) > 0 THEN regr_intercept(brecha_cambiaria_pct, reservas) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(reservas) > 0 THEN power(corr(reservas, brecha_cambiaria_pct), 2) END AS r2
FROM p
"""


def reserves_monthly_change(spark: SparkSession, base_dir: str, target: str = RESERVES_TARGET) -> DataFrame:
    """Month-end reserves level and its change against the previous month-end.

    The month-end level is the observation with the latest date in the month
    (ties to the later page position).  ``change`` and ``change_pct`` compare
    with the previous month present; a missing month is compared across the
    gap, and ``months_apart`` says how far back that was.
    """
    reserves = reserves_observations(spark, base_dir, target).withColumn("mes", F.trunc("fecha", "month"))
    month_end = reserves.groupBy("mes").agg(
        F.max_by(F.struct("fecha", "valor"), F.struct("fecha", "page_offset", "item")).alias("_end")
    )
    from pyspark.sql import Window

    w = Window.orderBy("mes")
    prev = F.lag("_end.valor").over(w)
    return month_end.select(
        "mes",
        F.col("_end.fecha").alias("fecha"),
        F.col("_end.valor").alias("reservas"),
        (F.col("_end.valor") - prev).alias("change"),
        pct_change(F.col("_end.valor"), prev).alias("change_pct"),
        F.months_between("mes", F.lag("mes").over(w)).cast("int").alias("months_apart"),
    )


RESERVES_MONTHLY_CHANGE_SQL = f"""
WITH r AS ({RESOLVE_SERIES_SQL}), o AS ({STAGE_SERIES_OBSERVATIONS_SQL}),
x AS (SELECT o.* FROM o JOIN r ON o.idVariable = r.idVariable AND r.target = 'raw_reservas_bcra' AND r.status = 'resolved'),
m AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes,
             arg_max(fecha, (fecha, page_offset, item)) AS fecha,
             arg_max_null(valor, (fecha, page_offset, item)) AS reservas
      FROM x GROUP BY 1)
SELECT mes, fecha, reservas, reservas - lag(reservas) OVER w AS change,
       round((reservas - lag(reservas) OVER w) / nullif(lag(reservas) OVER w, 0) * 100 * 100) / 100 + 0.0 AS change_pct,
       CAST(date_diff('month', lag(mes) OVER w, mes) AS INTEGER) AS months_apart
FROM m WINDOW w AS (ORDER BY mes)
"""
