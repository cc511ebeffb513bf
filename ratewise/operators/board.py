"""Indicator boards: the newest value of each indicator, now or as of past days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoardSeries:
    """A series on the board and the indicators it shows.

    ``rows`` carries ``fecha``, the tie-break columns ``order`` (after
    ``fecha``, at most two) and the measure columns of ``indicators``
    (label -> measure column, at most two).  With ``key`` set, each value in
    ``members`` is its own series on the board, read from the same rows in
    one pass, and ``members`` gives its labels (one per measure).
    """

    name: str
    rows: DataFrame
    order: Sequence[str]
    indicators: Sequence[tuple[str | None, str]]
    key: str | None = None
    members: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def ids(self) -> list[tuple[str, list[str]]]:
        """``(series id, labels)`` of every board series this entry yields."""
        if self.key is None:
            return [(self.name, [label for label, _ in self.indicators])]
        return [(f"{self.name}:{value}", list(labels)) for value, labels in self.members.items()]


def _long_rows(series: Sequence[BoardSeries]) -> DataFrame:
    """All series stacked as ``_series, fecha, _t1, _t2, _m1, _m2``."""
    parts = []
    for s in series:
        ties = [F.col(c).cast("long") for c in s.order] + [F.lit(0).cast("long")] * (2 - len(s.order))
        measures = [F.col(m).cast("double") for _, m in s.indicators] + [F.lit(None).cast("double")] * (
            2 - len(s.indicators)
        )
        rows = s.rows
        if s.key is None:
            sid = F.lit(s.name)
        else:
            rows = rows.where(F.col(s.key).isin(*s.members))
            sid = F.concat(F.lit(f"{s.name}:"), F.col(s.key))
        parts.append(
            rows.select(
                sid.alias("_series"),
                F.col("fecha"),
                ties[0].alias("_t1"),
                ties[1].alias("_t2"),
                measures[0].alias("_m1"),
                measures[1].alias("_m2"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _labels(series: Sequence[BoardSeries]) -> Column:
    """Per series id, the ``(label, measure slot)`` pairs to emit."""
    return F.array(
        *[
            F.struct(F.lit(sid).alias("series"), F.lit(label).alias("indicador"), F.lit(slot).alias("slot"))
            for s in series
            for sid, labels in s.ids()
            for slot, label in enumerate(labels)
        ]
    )


def _emit(df: DataFrame, series: Sequence[BoardSeries], extra: Sequence[str]) -> DataFrame:
    """Unpivot the picked row of each series into ``indicador, fecha, valor`` rows."""
    mine = F.filter(_labels(series), lambda x: x["series"] == F.col("_series"))
    exploded = df.select(*extra, "_pick", F.explode(mine).alias("_lab"))
    value = F.when(F.col("_lab.slot") == 0, F.col("_pick._m1")).otherwise(F.col("_pick._m2"))
    return exploded.select(*extra, F.col("_lab.indicador").alias("indicador"), F.col("_pick.fecha").alias("fecha"), value.alias("valor"))


def indicator_board(series: Sequence[BoardSeries]) -> DataFrame:
    """Newest row of every series (ties to the last in its order), in long form.

    A grouped ``max_by`` per series combines map-side; an absent series gives
    no rows and a NULL value on the newest date is kept.
    """
    rows = _long_rows(series)
    picked = rows.groupBy("_series").agg(
        F.max_by(F.struct("fecha", "_m1", "_m2"), F.struct("fecha", "_t1", "_t2")).alias("_pick")
    )
    return _emit(picked, series, [])


def board_as_of(series: Sequence[BoardSeries], days: DataFrame, day: str = "fecha") -> DataFrame:
    """The board as it stood on each of ``days``: per day, each series' newest row on or before it.

    Each day becomes a marker row in every series, sorted after that day's
    data; carrying the last data row forward gives the as-of row with no
    join.  A series' window holds its own rows plus one marker per day, a
    size bounded by the calendar.
    """
    # Only the last row of each series and day can answer an as-of lookup:
    # reduce to it first (combined map-side), so repeated rows never reach
    # the window and a series' window is bounded by the calendar.
    rows = (
        _long_rows(series)
        .groupBy("_series", "fecha")
        .agg(F.max_by(F.struct("_t1", "_t2", "_m1", "_m2"), F.struct("_t1", "_t2")).alias("_r"))
        .select("_series", "fecha", "_r._t1", "_r._t2", "_r._m1", "_r._m2")
        .withColumn("_marker", F.lit(0))
    )
    names = F.array(*[F.lit(sid) for s in series for sid, _ in s.ids()])
    markers = (
        days.select(F.col(day).alias("fecha"))
        .distinct()
        .select(F.explode(names).alias("_series"), "fecha")
        .select(
            "_series",
            "fecha",
            F.lit(None).cast("long").alias("_t1"),
            F.lit(None).cast("long").alias("_t2"),
            F.lit(None).cast("double").alias("_m1"),
            F.lit(None).cast("double").alias("_m2"),
            F.lit(1).alias("_marker"),
        )
    )
    w = Window.partitionBy("_series").orderBy("fecha", "_marker", "_t1", "_t2").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    data_row = F.when(F.col("_marker") == 0, F.struct("fecha", "_m1", "_m2"))
    carried = (
        rows.unionByName(markers)
        .withColumn("_pick", F.last(data_row, ignorenulls=True).over(w))
        .where((F.col("_marker") == 1) & F.col("_pick").isNotNull())
        .withColumn("as_of", F.col("fecha"))
    )
    return _emit(carried, series, ["as_of"])
