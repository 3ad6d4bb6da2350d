"""Whole documents compared with an older index: one case per kind of field, and real tables."""

from __future__ import annotations

import datetime as dt

from shelfmark.jobs import quality
from shelfmark.operators.validation import DOCUMENT_RULES, compare_documents

SIDE = ("harvest_id string, collection_id long, title array<string>, type array<string>, subject array<string>, rights_uri string, "
        "collection_data {}, sort_collection_data array<string>, sort_date_start {}, coverage array<string>")


def findings(spark, new, old, **options):
    base = {"title": ["T"], "type": ["image"]}
    columns = [c.split()[0] for c in SIDE.split(", ")]

    def side(values, kinds):
        row = {"harvest_id": "1--a", "collection_id": 1, **base, **values}
        return spark.createDataFrame([tuple(row.get(c) for c in columns)], SIDE.format(*kinds))

    found = compare_documents(side(new, ("string", "date")), side(old, ("array<string>", "string")), **options).collect()
    return {(r.field, r.level, r.kind) for r in found}


def test_every_kind_of_field(spark):
    registry = "https://registry.example/api/v1/collection/7/"
    same = (
        {"collection_data": "7::Piers", "sort_collection_data": ["piers::Piers::7"], "sort_date_start": dt.date(1920, 1, 1), "subject": ["a", "b", "b"]},
        {"collection_data": [f"{registry}::Piers"], "sort_collection_data": [f"piers:Piers:{registry}"],
         "sort_date_start": "1920-01-01T00:00:00Z", "subject": ["b", "a", "b"]},
    )
    assert findings(spark, *same) == set()
    assert findings(spark, *same, mode="strict") == {("subject", "WARNING", "content mismatch")}
    other = same[1] | {"collection_data": [f"{registry.replace('7', '8')}::Piers"], "sort_date_start": "1921-01-01T00:00:00Z", "subject": ["a", "b"]}
    assert findings(spark, same[0], other) == {
        ("collection_data", "ERROR", "content mismatch"), ("sort_date_start", "WARNING", "content mismatch"),
        ("subject", "WARNING", "content mismatch")}
    assert findings(spark, {"rights_uri": "HTTP://a", "coverage": ["x"]}, {"rights_uri": "http://a"}, min_level="ERROR") == {
        ("rights_uri", "ERROR", "content mismatch")}
    assert findings(spark, {"rights_uri": "HTTP://a"}, {"rights_uri": "http://a"}, mode="lax") == set()
    assert findings(spark, {"title": []}, {"title": []}) == {("title", "ERROR", "required")}


def test_all_fields_of_the_older_index_are_compared(spark, data_dir):
    old = set(spark.read.parquet(f"{data_dir}/sf0.01/legacy_docs.parquet").columns)
    assert len(DOCUMENT_RULES) == len({r.field for r in DOCUMENT_RULES}) == 43
    assert old - {"harvest_id"} <= {r.field for r in DOCUMENT_RULES}
    root = f"{data_dir}/sf0.01"
    found = quality.compare_to_legacy_index(spark, root).toPandas()
    known = set(spark.read.parquet(f"{root}/legacy_docs.parquet").toPandas().harvest_id)
    new = set(found[found.kind == "new record"].harvest_id)
    assert not new & known and set(found[found.kind == "content mismatch"].harvest_id) <= known
    # The registry wrote both sides, so its references agree once they are read as ids.
    per_field = found[found.kind == "content mismatch"].field.value_counts().to_dict()
    assert all(per_field.get(f, 0) < len(known) / 10 for f in ("collection_data", "sort_collection_data", "repository_url", "campus_url")), per_field
