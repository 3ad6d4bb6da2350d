"""Baseline comparison, change signatures, source readers and crosswalk helpers on hand-made rows.

All records, pages and identifiers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from shelfmark.operators import documents, marc, publishing, search_hits, validation, xml_export
from shelfmark.sources.marc_pages import read_marc_records
from shelfmark.sources.search_hits import read_search_hits
from shelfmark.sources.xml_pages import read_xml_records

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 6, 1)

RECORD_SCHEMA = (
    "harvest_id string, collection_id bigint, mapped_at timestamp, identifier array<string>, title array<string>, "
    "type array<string>, rights array<string>, creator array<string>, date array<string>, subject array<string>, "
    "description array<string>, language array<string>"
)
INDEX_SCHEMA = (
    "id string, harvest_id string, collection_id bigint, indexed_at timestamp, title array<string>, type array<string>, "
    "rights array<string>, creator array<string>, date array<string>, subject array<string>, "
    "description array<string>, language array<string>"
)


def _records(spark):
    rows = [
        # same record mapped twice: the later mapping is the current one
        ("1--a", 1, T0, ["ark:/12345/a"], ["Old"], ["Image"], ["PD"], ["X", "Y"], None, None, None, None),
        ("1--a", 1, T1, ["ark:/12345/a"], ["New"], ["Image"], ["PD"], ["Y", "X"], None, None, None, None),
        ("1--b", 1, T0, None, None, ["text"], None, None, None, None, None, None),
        ("1--c", 1, T0, None, ["Only new"], ["text"], None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _index(spark):
    rows = [
        ("ark:/12345/a", "1--a", 1, T0, ["Old"], ["image"], ["PD"], ["X", "Y"], None, None, None, None),
        ("b-md5", "1--b", 1, T0, ["Title b"], ["text"], None, None, None, None, None, None),
        ("lost", None, 1, T0, ["No harvest id"], None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def test_values_equal_modes(spark):
    df = spark.createDataFrame([(["b", "a"], ["a", "b"], "Abc", "aBC")], "x array<string>, y array<string>, s string, t string")
    row = df.select(
        validation.values_equal(F.col("x"), F.col("y"), "strict", True).alias("strict"),
        validation.values_equal(F.col("x"), F.col("y"), "order_insensitive", True).alias("unordered"),
        validation.values_equal(F.col("s"), F.col("t"), "strict", False).alias("text_strict"),
        validation.values_equal(F.col("s"), F.col("t"), "lax", False).alias("text_lax"),
    ).first()
    assert (row.strict, row.unordered, row.text_strict, row.text_lax) == (False, True, False, True)


def test_compare_to_baseline_findings(spark):
    found = validation.compare_to_baseline(_records(spark), _index(spark)).collect()
    got = {(r.harvest_id, r.field, r.kind) for r in found}
    # the current mapping of 1--a has a new title; creators only moved, which the creator rule allows
    assert ("1--a", "title", "content mismatch") in got
    assert ("1--a", "creator", "content mismatch") not in got
    # types are compared in document form (lower case), so 'Image' equals 'image'
    assert ("1--a", "type", "content mismatch") not in got
    # 1--b lost its title: required, and different from the baseline
    assert ("1--b", "title", "required") in got
    assert ("1--c", None, "new record") in got
    strict = validation.compare_to_baseline(_records(spark), _index(spark), mode="strict").collect()
    assert ("1--a", "creator", "content mismatch") in {(r.harvest_id, r.field, r.kind) for r in strict}


def test_tolerances_accept_known_differences(spark):
    recs = spark.createDataFrame(
        [("1--a", 1, T0, None, ["A title"], ["image"], ["PD"], ["X"], None, None, None, None)], RECORD_SCHEMA)
    idx = spark.createDataFrame(
        [("m", "1--a", 1, T0, ["A title. "], ["image"], ["PD"], ["X"], None, None, None, None)], INDEX_SCHEMA)
    rows = validation.compare_with_tolerance(recs, idx).filter("field = 'title'").collect()
    assert [r.accepted_by for r in rows] == ["trailing dot or space"]


def test_edit_signature(spark):
    pairs = [("Map of 1920. Coloured.", "Map of 1921. Coloured."), ("abc", "xyz"), ("same", "same"), (None, "x"), ("a b", "b a"),
             ("old " * 30, "new " * 30), ("old " * 30, "other " * 30)]
    long = [f"rewritten {hashlib.md5(f'{old} -> {new}'.encode()).hexdigest()}" for old, new in pairs[-2:]]
    assert long[0] != long[1]
    table = spark.createDataFrame(pairs, "old string, new string")
    found = [r[0] for r in table.select(validation.edit_signature(F.col("old"), F.col("new"))).collect()]
    assert found == ["[1920] to [1921]", "abc -> xyz", "unchanged", "(none) -> x",
                     "same words, other order or spacing", *long]


def test_change_patterns_classes(spark):
    # three changed records in one collection: a trailing dot removed from all titles, one also changed its type
    changes = spark.createDataFrame(
        [
            (1, "1--a", "title", "Alpha.", "Alpha"), (1, "1--b", "title", "Beta.", "Beta"),
            (1, "1--c", "title", "Gamma.", "Gamma"), (1, "1--c", "type", "text", "image"),
        ],
        "collection_id bigint, harvest_id string, field string, old string, new string",
    )
    got = {(r.signature, r["class"], r.records) for r in validation.change_patterns(changes).collect()}
    assert ("title: [.] to []", "all", 3) in got
    assert ("type: text -> image", "record-specific", 1) in got


def test_xml_export_repeated_tag_keeps_last(spark):
    body = ("<export><record><metadata><PPO-Data><objectid>o1</objectid><creator>First</creator>"
            "<creator>Last &amp; Co</creator><date>1900, ca.</date><thumbnail>p/1.tif</thumbnail></PPO-Data></metadata></record>"
            "<record><metadata><PPO-Data><objectid>o2</objectid></PPO-Data></metadata></record></export>")
    pages = spark.createDataFrame([(1, "v", 0, body)], "collection_id bigint, version string, page_no int, body string")
    recs = read_xml_records(pages, "PPO-Data")
    fields = {r.fields["objectid"]: r.fields for r in recs.collect()}
    assert fields["o1"]["creator"] == "Last & Co"
    mapped = xml_export.map_museum_records(recs).collect()
    assert len(mapped) == 1  # the record without a thumbnail is skipped
    assert mapped[0].date == ["1900 ca."] and mapped[0].is_shown_by == "p/1.jpg"


def test_marc_linked_alternate_script(spark):
    body = (
        '<OAI-PMH><ListRecords><record><header><identifier>r1</identifier></header><metadata>'
        '<marc:record xmlns:marc="http://www.loc.gov/MARC21/slim"><marc:controlfield tag="001">c1</marc:controlfield>'
        '<marc:datafield tag="245" ind1="1" ind2="0"><marc:subfield code="6">880-01</marc:subfield>'
        '<marc:subfield code="a">Title</marc:subfield><marc:subfield code="c">by someone</marc:subfield></marc:datafield>'
        '<marc:datafield tag="880" ind1="1" ind2="0"><marc:subfield code="6">245-01</marc:subfield>'
        '<marc:subfield code="a">Other script</marc:subfield><marc:subfield code="c">by other</marc:subfield></marc:datafield>'
        '<marc:datafield tag="260" ind1=" " ind2=" "><marc:subfield code="6">880-02</marc:subfield>'
        '<marc:subfield code="a">Town</marc:subfield><marc:subfield code="b">Press</marc:subfield></marc:datafield>'
        '<marc:datafield tag="880" ind1=" " ind2=" "><marc:subfield code="6">260-02</marc:subfield>'
        '<marc:subfield code="a">Town, other script</marc:subfield></marc:datafield>'
        '<marc:datafield tag="651" ind1=" " ind2=" "><marc:subfield code="a">River.</marc:subfield>'
        '<marc:subfield code="2">local</marc:subfield></marc:datafield>'
        '<marc:datafield tag="650" ind1=" " ind2="0"><marc:subfield code="a">Topic</marc:subfield>'
        '<marc:subfield code="x">Sub</marc:subfield></marc:datafield>'
        '</marc:record></metadata></record>'
        '<record><header status="deleted"><identifier>r2</identifier></header></record></ListRecords></OAI-PMH>'
    )
    pages = spark.createDataFrame([(1, "v", 0, body)], "collection_id bigint, version string, page_no int, body string")
    recs = read_marc_records(pages)
    assert recs.count() == 1
    row = marc.map_marc(recs).first()
    assert row.local_id == "c1"
    assert row.title == ["Title", "Other script"]
    assert row.publisher == ["Town", "Town, other script", "Press"]
    assert row.subject == ["River.", "Topic", "Sub"] and row.spatial == ["River"]


def test_search_hits_sizes_and_routing(spark):
    body = (
        '<crossQueryResult><facet><group><docHit><meta><identifier>http://x/ark:/1/a</identifier>'
        '<title>Main</title><title q="alternative">Alt</title><subject q="series">S</subject><subject>Kept</subject>'
        '<coverage>A0000123</coverage><coverage>Town</coverage><relation>Part of <snippet>the</snippet> set</relation>'
        '<description>   </description><reference-image X="abc" Y="900" src="/a/small.jpg"/>'
        '<reference-image X="2000" Y="100" src="/a/wide.jpg"/><thumbnail X="1" Y="2"/></meta></docHit></group></facet></crossQueryResult>'
    )
    pages = spark.createDataFrame([(1, "v", 0, body)], "collection_id bigint, version string, page_no int, body string")
    hits = read_search_hits(pages)
    h = hits.first()
    assert h.ark == "ark:/1/a"
    assert [(i.X, i.Y) for i in h.reference_images] == [(0, 900), (2000, 100)]
    assert "description" not in [e.tag for e in h.elements]
    m = search_hits.map_qualified_elements(hits).first()
    assert (m.title, m.alternative_title, m.subject, m.spatial) == (["Main"], ["Alt"], ["Kept"], ["Town"])
    assert m.relation == ["Part oftheset"]  # each text piece is stripped, then the pieces are joined
    assert m.is_shown_by.endswith("/a/wide.jpg")


def test_legacy_keys_and_registry_ids(spark):
    df = spark.createDataFrame([("https://registry.example/api/v1/collection/26/", "abc:Name: with colon:26")], "u string, k string")
    row = df.select(documents.registry_id(F.col("u")).alias("id"), documents.double_colon_key(F.col("k")).alias("key")).first()
    assert row.id == "26"
    assert row.key == "abc::Name: with colon::26"


def test_csv_files_hold_the_sorted_rows_in_the_order_of_their_names(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(1000).selectExpr("999 - id as line_no", "'a \"b\", c' as rule")
        publishing.write_csv(rows, str(tmp_path / "rows"), ["line_no"])
    finally:
        spark.conf.set(setting, before)
    files = [f.read_text().splitlines() for f in sorted((tmp_path / "rows").glob("part-*"))]
    assert len(files) > 1 and {f[0] for f in files} == {'"line_no","rule"'}
    assert [line for f in files for line in f[1:]] == [f'"{i}","a ""b"", c"' for i in range(1000)]
