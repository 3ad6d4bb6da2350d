"""Search documents from made-up records and a made-up registry."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators import documents

REGISTRY = (
    "id bigint, name string, harvest_type string, "
    "repository array<struct<id:string,name:string,campus:array<struct<id:string,name:string>>>>"
)
RECORDS = (
    "harvest_id string, collection_id bigint, local_id string, title array<string>, type array<string>, "
    "date array<string>, spatial array<string>, identifier array<string>, subject array<string>"
)


def test_documents_defaults_folding_and_keys(spark):
    registry = spark.createDataFrame(
        [(7, "The Coll", "oai", [("r1", "Repo", [("c1", "Campus")])])], REGISTRY)
    records = spark.createDataFrame(
        [
            ("7--a", 7, "a", [" ", None], ["Physical Object", "Moving Image", "IMAGE"], ["circa 1923-1931", "1800"],
             ["Town"], ["ark:/12345/x1", "other"], [" b ", ""]),
            ("7--b", 7, "b", ["The Title"], None, None, None, None, None),
        ],
        RECORDS,
    )
    out = {r.harvest_id: r for r in documents.to_search_documents(records, registry, item_url="https://i/").collect()}
    a, b = out["7--a"], out["7--b"]
    assert a.title == ["Title unknown"] and a.sort_title == "~title unknown"
    assert a.type == ["physical object", "moving image", "image"]
    assert a.coverage == ["Town"] and a.subject == ["b"]
    assert a.facet_decade == ["1920s", "1930s"]  # from the first date only
    assert a.id == "ark:/12345/x1" and a.url_item == "https://i/ark:/12345/x1/"
    assert a.data_provider == "Campus, Repo"
    assert b.sort_title == "title" and b.facet_decade == ["unknown"]
    assert str(a.sort_date_start) == "1800-01-01" and b.sort_date_start is None
    assert len(b.id) == 32  # no ARK: MD5 of the harvest id


def test_sort_dates_come_from_parsed_ranges(spark):
    registry = spark.createDataFrame([(7, "Coll", "oai", None)], REGISTRY)
    dates = {"a": ["c. 1890-95"], "b": ["July 1896"], "c": ["5/7/2012", "1920s"], "d": ["undated"], "e": None}
    rows = [(f"7--{k}", 7, k, ["T"], None, v, None, None, None) for k, v in dates.items()]
    records = spark.createDataFrame(rows, RECORDS)
    ranges = "array<struct<begin:string,end:string,display:string>>"
    enriched = records.withColumn("date_ranges", F.when(F.col("local_id") == "d", F.expr(f"cast(array(named_struct('begin', '1901', 'end', null, 'display', 'x')) as {ranges})")))
    for table, of_d in ((records, (None, None)), (enriched, ("1901-01-01", "1901-01-01"))):
        found = documents.to_search_documents(table, registry).collect()
        got = {r.local_id: tuple(None if d is None else str(d) for d in (r.sort_date_start, r.sort_date_end)) for r in found}
        assert got == {"a": ("1890-01-01", "1895-01-01"), "b": ("1896-07-01", "1896-07-01"), "c": ("1920-01-01", "1929-01-01"), "d": of_d, "e": (None, None)}
