"""Live paged series requests as a Spark data source.

A series API answers ``{"results": [{"idVariable": ..., "detalle": [...]}]}``
pages of at most ``page_size`` observations.  The number of pages is not
known in advance, so each series is one input partition: its task requests
offsets 0, ``page_size``, ... in turn and stops after the first short page
(a series whose length is an exact multiple of ``page_size`` costs one more,
empty, request).  Series are read in parallel across tasks.

Every page is returned as a row shaped like the landed pages
(``idVariable, page_offset, fetched_at, results``).  Spark may run a read
task more than once, so land the result (``replace_table``) before
transforming it.

Usage::

    register_paged_series(spark)
    pages = (spark.read.format("ratewise_paged_series")
             .option("url_template", "https://host/series/{id}?desde={since}&offset={offset}&limit={limit}")
             .option("ids", "1,7,42")
             .load())
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "ratewise_paged_series"

# The landed page schema, without the landing position.
PAGE_ROW_SCHEMA = (
    "idVariable bigint, page_offset bigint, fetched_at timestamp, "
    "results array<struct<idVariable: bigint, detalle: array<struct<fecha: string, valor: double>>>>"
)


class SeriesPartition(InputPartition):
    def __init__(self, series_id: int):
        super().__init__(series_id)
        self.series_id = series_id


class PagedSeriesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.ids = [int(x) for x in options.get("ids", "").split(",") if x.strip()]
        self.page_size = int(options.get("page_size", "3000"))
        self.since = options.get("since", "2003-01-01")
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [SeriesPartition(i) for i in self.ids]

    def _fetch(self, series_id: int, offset: int) -> dict:
        url = self.template.format(id=series_id, offset=offset, limit=self.page_size, since=self.since)
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return json.loads(response.read().decode("utf-8"))

    def read(self, partition: SeriesPartition):
        offset = 0
        while True:
            payload = self._fetch(partition.series_id, offset)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            results = payload.get("results")
            if not results:
                raise ValueError(f"series {partition.series_id}: page at offset {offset} has no results")
            entries = [
                (entry.get("idVariable"), [(o.get("fecha"), o.get("valor")) for o in (entry.get("detalle") or [])])
                for entry in results
            ]
            yield (partition.series_id, offset, fetched_at, entries)
            if len(entries[0][1]) < self.page_size:
                return
            offset += self.page_size


class PagedSeriesSource(DataSource):
    """``spark.read.format("ratewise_paged_series")``: one input partition per series id."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return PAGE_ROW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedSeriesReader(self.options)


def register_paged_series(spark: SparkSession) -> None:
    spark.dataSource.register(PagedSeriesSource)
