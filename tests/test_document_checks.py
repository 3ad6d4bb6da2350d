"""Structure checks and schema conformity on made-up documents."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from shelfmark.jobs import quality
from shelfmark.operators.document_checks import check_documents, conform_records, surplus_fields

GOOD = {"id": "ark:/12345/x1", "url_item": "https://i.example/ark:/12345/x1/", "title": ["A", None], "rights": ["CC0"], "type": [],
        "children": [{"id": "c", "pos": 1}], "media": {"path": "p", "mimetype": None}}

CASES = [
    ({}, set()),
    ({"title": "A"}, {("title", "type", "STRING")}),
    ({"title": ["A", 1]}, {("title", "type", "ARRAY<VARIANT>")}),
    ({"title": [["A"]]}, {("title", "type", "ARRAY<ARRAY<STRING>>")}),
    ({"media": {"path": ["p"]}}, {("media.path", "type", "ARRAY<STRING>")}),
    ({"children": [{"pos": 1}]}, {("children", "type", "ARRAY<OBJECT<pos: BIGINT>>")}),
    ({"id": "ark:/1/x"}, {("id", "form", "ark:/1/x"), ("url_item", "holds", GOOD["url_item"])}),
    ({"rights": []}, {("rights", "any", "[]")}),
    ({"rights": None, "rights_uri": "https://r.example"}, set()),
    ({"thumbnail": {"path": "t", "dimensions": "0:5"}}, {("thumbnail.dimensions", "form", "0:5")}),
]


def test_every_kind_of_rule(spark):
    rows = [(i, json.dumps(GOOD | change)) for i, (change, _) in enumerate(CASES)]
    found = check_documents(spark.createDataFrame(rows, "n int, j string").select("n", F.parse_json("j").alias("document"))).collect()
    got = {i: {(r.path, r.rule, r.actual) for r in found if r.n == i} for i in range(len(CASES))}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_published_documents_of_real_tables(spark, data_dir):
    found = quality.check_published_documents(spark, f"{data_dir}/odd").collect()
    index = spark.read.parquet(f"{data_dir}/odd/index_docs.parquet").select("id", "rights", "url_item").collect()
    expected = {"rights": sum(not r.rights for r in index), "url_item": sum(r.id not in r.url_item for r in index)}
    assert Counter(r.path for r in found) == {path: n for path, n in expected.items() if n}


def test_unknown_fields_at_any_depth(spark):
    have = "a string, extra array<string>, s struct<x:int,y:struct<k:int,z:int>>, l array<struct<p:int,q:int>>"
    want = "l array<struct<q:int>>, s struct<y:struct<z:int,new:int>>, a string, absent int"
    rows = [("1", ["e"], (1, (2, 3)), [(1, 2), (None, 3)]), ("2", [], (None, (None, 4)), [(None, 5), None]), (None, None, None, None)]
    records, target = spark.createDataFrame(rows, have), spark.createDataFrame([], want).schema
    kept = conform_records(records, target)
    assert kept.schema.simpleString() == "struct<l:array<struct<q:int>>,s:struct<y:struct<z:int>>,a:string>"
    assert [r.asDict(True) for r in kept.collect()] == [
        {"l": [{"q": 2}, {"q": 3}], "s": {"y": {"z": 3}}, "a": "1"}, {"l": [{"q": 5}, None], "s": {"y": {"z": 4}}, "a": "2"},
        {"l": None, "s": None, "a": None}]
    assert {r.field: r.records for r in surplus_fields(records, target).collect()} == {"extra": 1, "s.x": 1, "s.y.k": 1, "l.p": 1}
    assert surplus_fields(kept, target).count() == 0
