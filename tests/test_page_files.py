"""Stored page files against the table of the same pages, and JSON kept inside records."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfmark.operators.documents import unpack_json_fields, variant_value
from shelfmark.sources.page_files import read_page_files


def test_page_files_give_the_rows_of_the_page_table(spark, data_dir, tmp_path):
    pages = {(p["collection_id"], p["version"], p["page_no"]): p["body"] for p in pq.read_table(f"{data_dir}/sf0.001/oai_pages.parquet").to_pylist()}
    for n, ((collection, version, page), body) in enumerate(pages.items()):
        file = tmp_path / "pages" / str(collection) / version / "data" / f"{page}{['', '.xml'][n % 2]}"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
    (tmp_path / "pages" / "notes.txt").write_text("not a page")
    got = {tuple(r)[:3]: r.body for r in read_page_files(spark, str(tmp_path / "pages")).collect()}
    assert got == pages
    one = next(iter(pages))[:2]
    chosen = read_page_files(spark, str(tmp_path / "pages"), spark.createDataFrame([one], "collection_id long, version string")).collect()
    assert {tuple(r)[:3] for r in chosen} == {k for k in pages if k[:2] == one}


def test_json_inside_fields_can_be_read_by_a_mapper(spark):
    values = ['{"name": "Ann", "roles": ["a", "b"]}', " [1, 2]", "{not json", "plain", None, "7"]
    df = unpack_json_fields(spark.createDataFrame([(1, values), (2, None)], "id int, creator array<string>"), ["creator"])
    read = df.select(
        "id", F.transform("creator", lambda v: variant_value(v, "$.name")).alias("names"), F.transform("creator", lambda v: variant_value(v)).alias("texts"),
        F.transform("creator", lambda v: variant_value(v, "$.roles[1]")).alias("roles"),
    ).orderBy("id").collect()
    assert read[0].names == ["Ann", None, None, None, None, None] and read[0].roles[0] == "b"
    assert read[0].texts == ['{"name":"Ann","roles":["a","b"]}', "[1,2]", "{not json", "plain", None, "7"]
    assert read[1].names is None
