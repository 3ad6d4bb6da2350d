"""URL and splitting rules of the OAI source crosswalks on made-up parsed records and probes."""

from __future__ import annotations

import datetime as dt

from shelfmark.operators import crosswalks

PARSED = (
    "collection_id bigint, version string, page_no int, request_url string, local_id string, "
    "title array<string>, type array<string>, identifier array<string>, subject array<string>, "
    "coverage array<string>, spatial array<string>, language array<string>, creator array<string>, contributor array<string>"
)
PROBES = "url string, status int, width int, height int, etag string, last_modified string, probed_at timestamp"
T = dt.datetime(2026, 1, 1)


def _parsed(spark, rows):
    return spark.createDataFrame(rows, PARSED)


def test_contentdm_scale_and_fallbacks(spark):
    base = "https://cdm.example/cdm/ref/collection/c1/id/"
    rows = [
        (1, "v", 0, "https://cdm.example/oai", "a", ["A"], ["Image"], [base + "5", base + "6"], ["x; y"], None, None, None, None, None),
        (1, "v", 0, "https://cdm.example/oai", "b", ["B"], ["Sound"], [base + "7"], None, None, None, None, None, None),
        (1, "v", 0, "https://cdm.example/oai", "c", ["C"], ["Image"], [base + "8"], None, None, None, None, None, None),
    ]
    probes = spark.createDataFrame([
        ("https://cdm.example/utils/ajaxhelper?CISOROOT=c1&CISOPTR=5", 200, 2048, 1024, None, None, T),
        ("https://cdm.example/utils/ajaxhelper?CISOROOT=c1&CISOPTR=8", 200, 500, 0, None, None, T),
    ], PROBES)
    out = {r.source_id: r for r in crosswalks.map_contentdm(_parsed(spark, rows), probes).collect()}
    a = out["a"]
    assert a.is_shown_at == base + "6"                      # the last matching identifier
    assert a.image_scale == 50                              # 1024 / longest side 2048
    assert a.is_shown_by.endswith("CISOPTR=5&action=2&DMHEIGHT=2000&DMWIDTH=2000&DMSCALE=50")
    assert a.subject == ["x", "y"]
    assert out["b"].is_shown_by is None                     # sound gets no image
    assert out["c"].is_shown_by == "https://cdm.example/utils/getthumbnail/collection/c1/id/8"  # height 0


def test_islandora_object_urls_and_probe_choice(spark):
    rows = [
        (2, "v", 0, "https://isl.example/oai2?verb=ListRecords", "oai:isl.example:ns_12", ["A"], None, None, None,
         ["P1; P2"], None, None, None, None),
        (2, "v", 0, "https://isl.example/oai2?verb=ListRecords", "oai:isl.example:ns_13", ["B"], None, None, None,
         None, None, None, None, None),
    ]
    probes = spark.createDataFrame([("https://isl.example/islandora/object/ns%3A12/datastream/JPG/view", 200, 1, 1, None, None, T)], PROBES)
    out = {r.source_id: r for r in crosswalks.map_islandora(_parsed(spark, rows), probes).collect()}
    assert out["oai:isl.example:ns_12"].is_shown_at == "https://isl.example/islandora/object/ns%3A12"
    assert out["oai:isl.example:ns_12"].is_shown_by.endswith("/datastream/JPG/view")
    assert out["oai:isl.example:ns_13"].is_shown_by.endswith("/datastream/TN/view")
    assert out["oai:isl.example:ns_12"].spatial == ["P1", "P2"]


def test_omeka_files_and_identifier_cleaning(spark):
    ids = ["https://om.example/items/show/3", "https://om.example/files/original/a.tif", "local-3"]
    rows = [(3, "v", 0, "u", "x", ["A"], None, ids, None, None, None, None, None, None)]
    probes = spark.createDataFrame([("https://om.example/files/thumbnails/a.jpg", 200, 1, 1, None, None, T)], PROBES)
    r = crosswalks.map_omeka(_parsed(spark, rows), probes).first()
    assert r.is_shown_at == "https://om.example/items/show/3"
    assert r.is_shown_by == "https://om.example/files/thumbnails/a.jpg"
    assert r.identifier == ["local-3"]


def test_quartex_last_detail_and_preview(spark):
    ids = ["https://qx.example/documents/detail/1", "https://qx.example/documents/detail/2", "https://qx.example/thumbnails/preview/9"]
    rows = [(4, "v", 0, "u", "x", ["A"], None, ids, None, None, None, ["eng; fre"], None, ["C1;C2"])]
    r = crosswalks.map_quartex(_parsed(spark, rows)).first()
    assert (r.is_shown_at, r.is_shown_by) == ("https://qx.example/documents/detail/2", "https://qx.example/thumbnails/preview/9")
    assert r.language == ["eng", "fre"] and r.contributor == ["C1", "C2"]
