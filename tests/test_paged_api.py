"""The paged series source against pages served from local files."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from ratewise.sources.paged_api import FORMAT, register_paged_series


def _serve(root: str, series_id: int, values: list[float], page_size: int) -> None:
    # Made-up observations, one file per page as the API would answer.
    os.makedirs(os.path.join(root, str(series_id)), exist_ok=True)
    offset = 0
    while True:
        chunk = values[offset : offset + page_size]
        detalle = [{"fecha": f"2024-01-{i + offset + 1:02d}", "valor": v} for i, v in enumerate(chunk)]
        payload = {"results": [{"idVariable": series_id, "detalle": detalle}, {"idVariable": 999, "detalle": []}]}
        with open(os.path.join(root, str(series_id), f"{offset}.json"), "w") as fh:
            json.dump(payload, fh)
        if len(chunk) < page_size:
            break
        offset += page_size


def test_pages_until_a_short_page(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    sizes = {1: 0, 2: 2, 3: 3, 4: 7}
    for sid, n in sizes.items():
        _serve(root, sid, [float(i) for i in range(n)], page_size=3)
    register_paged_series(spark)
    pages = (
        spark.read.format(FORMAT)
        .option("url_template", "file://" + root + "/{id}/{offset}.json")
        .option("ids", ",".join(map(str, sizes)))
        .option("page_size", "3")
        .load()
    )
    requests = {r.idVariable: r.n for r in pages.groupBy("idVariable").agg(F.count(F.lit(1)).alias("n")).collect()}
    # 0, 2, 3 and 7 rows take 1, 1, 2 and 3 requests.
    assert requests == {1: 1, 2: 1, 3: 2, 4: 3}
    obs = pages.select("idVariable", F.explode(F.get("results", 0)["detalle"]).alias("o"))
    counts = {r.idVariable: r.n for r in obs.groupBy("idVariable").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {2: 2, 3: 3, 4: 7}


def test_catalog_document_keeps_catalog_order(spark):
    from ratewise.sources.json_records import read_catalog_document

    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "catalog.json")
    # A made-up catalog document.
    entries = [{"idVariable": 7, "descripcion": "Reservas (serie discontinuada)"}, {"idVariable": 1, "descripcion": "Reservas"}]
    with open(path, "w") as fh:
        json.dump({"results": entries}, fh, indent=2)
    got = [(r.idVariable, r.catalog_pos) for r in read_catalog_document(spark, path).orderBy("catalog_pos").collect()]
    assert got == [(7, 0), (1, 1)]
