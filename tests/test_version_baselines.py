"""Changes against the mapping behind each published record, on made-up versions."""

from __future__ import annotations

import datetime as dt

from shelfmark.operators.quality import diff_mappings
from shelfmark.operators.versions import ancestors_at

SNAPSHOTS = "collection_id long, stage string, version string, parent_version string"
CHAIN = [
    (1, "vernacular_metadata", "v1", None), (1, "mapped_metadata", "v1/m", "v1"), (1, "with_content_urls", "v1/m/c", "v1/m"),
    (1, "merged", "v1/m/c/x", "v1/m/c"), (1, "merged", "lost/x", "lost"), (2, "mapped_metadata", "v1/m", None), (1, "merged", "v1/m/c/x", "v1/m/c"),
]


def test_every_version_leads_to_its_mapped_version(spark):
    found = ancestors_at(spark.createDataFrame(CHAIN, SNAPSHOTS), "mapped_metadata").collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "v1/m", "v1/m"), (1, "v1/m/c", "v1/m"), (1, "v1/m/c/x", "v1/m"), (2, "v1/m", "v1/m")]


def test_changes_are_those_since_the_published_mapping(spark):
    def at(day):
        return dt.datetime(2026, 1, day)

    records = [
        ("1--a", 1, "v1/m", at(1), ["Old"], ["x"]), ("1--a", 1, "v1/m", at(2), ["Pier"], ["x"]), ("1--a", 1, "v2/m", at(3), ["Pier, new"], ["x"]),
        ("1--b", 1, "v2/m", at(3), ["B"], None), ("1--c", 1, "v2/m", at(3), ["C"], None), ("1--d", 1, "v2/m", at(3), ["new"], None),
    ]
    index = [
        ("i1", "1--a", 1, "v1/m/c/x", at(5), ["PIER"], ["X"]),       # enriched on the way to the index
        ("i2", "1--b", 1, "initial", at(5), ["B before"], None),     # published before versions were kept
        ("i3", "1--c", 1, "v2/m", at(5), ["C in capitals"], None),   # nothing mapped since
        ("i4", None, 1, "v1/m", at(5), ["none"], None),
    ]
    fields = ["title", "subject"]
    got = diff_mappings(
        spark.createDataFrame(records, "harvest_id string, collection_id long, version string, mapped_at timestamp, title array<string>, subject array<string>"),
        spark.createDataFrame(index, "id string, harvest_id string, collection_id long, version string, indexed_at timestamp, title array<string>, subject array<string>"),
        spark.createDataFrame(CHAIN, SNAPSHOTS), fields,
    ).collect()
    assert sorted(tuple(r) for r in got) == [
        ("1--a", "v1/m", "title", ["Pier, new"], ["Pier"]), ("1--b", None, "title", ["B"], ["B before"])]
