"""Records mapped by the mapper that the registry names, against rules written out in Python."""

from __future__ import annotations

import pytest

from shelfmark.jobs import harvest
from shelfmark.operators.mapper_rules import PLAIN_FIELDS, map_by_registry, rules_from_table, unknown_mappers
from shelfmark.sources.oai import distinct_pages, parse_oai_records
from tests.compare import rows_of

SPLIT = {"contentdm": ["creator", "language", "subject", "type", "spatial"], "quartex": ["language", "subject", "spatial"],
         "islandora": ["spatial"]}
PAGE = {"contentdm": "cdm/ref", "omeka": "items/show", "quartex": "documents/detail", "temporal_dates": "AssetDetail"}


def expected(rec, mapper_type):
    mapper = (mapper_type or "").rsplit(".", 1)[-1]
    out = {f: rec[f] for f in ("title", "creator", "subject", "description", "type", "language", "rights")}
    out["date"] = (rec["created"] or []) + ((rec["temporal"] if mapper == "temporal_dates" else rec["date"]) or [])
    out["spatial"] = (rec["coverage"] or []) + (rec["spatial"] or [])
    for f in SPLIT.get(mapper, []):
        out[f] = [p.strip() for v in out[f] or [] for p in v.split(";") if p.strip()]
    page = None
    if mapper in PAGE:
        page = ([i for i in rec["identifier"] or [] if PAGE[mapper] in i] or [None])[-1]
    elif mapper == "samvera":
        page = (rec["isShownAt"] or [None])[0]
    elif mapper == "islandora" and ":" in (rec["local_id"] or ""):
        number = rec["local_id"].rsplit(":", 1)[1].replace("_", "%3A", 1)
        page = f"{rec['request_url'].split('/oai2')[0]}/islandora/object/{number}"
    key = None if rec["local_id"] is None else f"{rec['collection_id']}--{rec['local_id'].replace(' ', '__')}"
    return {k: v or None for k, v in out.items()} | {
        "harvest_id": key, "collection_id": rec["collection_id"], "version": rec["version"],
        "mapper_type": mapper_type, "is_shown_at": page,
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_collections_by_their_registry_mapper(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    types = {r.id: r.mapper_type for r in spark.read.parquet(f"{root}/collections.parquet").collect()}
    pages = distinct_pages(spark.read.parquet(f"{root}/oai_pages.parquet"))
    parsed = [r.asDict() for r in parse_oai_records(pages).collect()]
    columns = [c for c in harvest.REGISTRY_MAPPED if c != "is_shown_by"]
    want = rows_of([expected(r, types.get(r["collection_id"])) for r in parsed], columns)
    assert rows_of(harvest.map_registry_collections(spark, root).collect(), columns) == want


PARSED = ("collection_id long, version string, page_no int, request_url string, local_id string, title array<string>, "
          "type array<string>, date array<string>, temporal array<string>, description array<string>, identifier array<string>, "
          "relation array<string>, coverage array<string>, isShownAt array<string>, object array<string>")

# One made-up record per mapper: its elements, and the mapped fields that a plain copy would not give.
CASES = {
    "oai.content_dm.contentdm": (
        {"type": ["Image; Map"], "identifier": ["https://a.example/cdm/ref/collection/c/id/1", "https://a.example/cdm/ref/collection/c/id/2"]},
        {"type": ["Image", "Map"], "is_shown_at": "https://a.example/cdm/ref/collection/c/id/2",
         "is_shown_by": "https://a.example/utils/getthumbnail/collection/c/id/1"}),
    "oai.islandora": (
        {"coverage": ["A; ;B"]},
        {"spatial": ["A", "B"], "is_shown_at": "https://x.example/islandora/object/n%3A1_2",
         "is_shown_by": "https://x.example/islandora/object/n%3A1_2/datastream/TN/view"}),
    "oai.omeka": (
        {"identifier": ["k1", "https://o.example/files/original/a.b.tif", "https://o.example/items/show/1"]},
        {"identifier": ["k1"], "is_shown_at": "https://o.example/items/show/1", "is_shown_by": "https://o.example/files/thumbnails/a.b.jpg"}),
    "oai.quartex": (
        {"identifier": ["https://q.example/thumbnails/preview/1", "https://q.example/documents/detail/1"]},
        {"is_shown_at": "https://q.example/documents/detail/1", "is_shown_by": "https://q.example/thumbnails/preview/1"}),
    "oai.samvera": ({"isShownAt": ["p1", "p2"], "object": ["o1", "o2"]}, {"is_shown_at": "p1", "is_shown_by": "o1"}),
    "oai.temporal_dates": (
        {"date": ["2020"], "temporal": ["1920s"], "identifier": ["https://t.example/AssetDetail/1", "https://t.example/1/"]},
        {"date": ["1920s"], "temporal": None, "is_shown_at": "https://t.example/AssetDetail/1", "is_shown_by": "https://t.example/1/"}),
    "gallery_items": (
        {"type": ["IMAGE"], "identifier": ["https://g.example/items/5/items"]},
        {"is_shown_at": "https://g.example/items/5/items", "is_shown_by": "https://g.example/thumbs/5/items?gallery=preview"}),
    "described_thumbnails": (
        {"description": ["A pier", "https://d.example/1/thumbnail.jpg"], "identifier": ["https://d.example/context/1", "https://d.example/1"],
         "coverage": ["A;B"]},
        {"description": ["A pier"], "identifier": ["https://d.example/1"], "spatial": ["A", "B"], "is_shown_at": "https://d.example/1",
         "is_shown_by": "https://d.example/1/preview.jpg"}),
    "related_images": ({"identifier": ["i1", "i2"], "relation": ["r1", "r2"]}, {"relation": None, "is_shown_at": "i1", "is_shown_by": "r1"}),
    "undated_days": ({"date": ["2020-01-02", "1920s"]}, {"date": ["1920s"]}),
    "numbered_titles": ({"title": ["ark:/1/2", "Pier"]}, {"title": ["Pier"]}),
    "unheard.of": ({"type": ["a; b"], "identifier": ["items/show/1"]}, {}),
}
COPIED = {"spatial": "coverage"}


def test_every_mapper_has_its_rules(spark):
    columns = [c.split()[0] for c in PARSED.split(", ")]
    rows = []
    for i, (elements, _) in enumerate(CASES.values()):
        fixed = {"collection_id": i, "version": "v", "page_no": 0, "request_url": "https://x.example/oai2?verb=a/oai2", "local_id": "a:b:n_1_2"}
        rows.append(tuple((fixed | elements).get(c) for c in columns))
    registry = spark.createDataFrame(list(enumerate(CASES)), "id long, mapper_type string")
    mapped = map_by_registry(spark.createDataFrame([*rows, (99, *rows[0][1:])], PARSED), registry)
    got = {r.collection_id: r.asDict() for r in mapped.collect()}
    for i, (elements, special) in enumerate(CASES.values()):
        plain = {f: elements.get(COPIED.get(f, f)) for f in PLAIN_FIELDS} | {"is_shown_at": None, "is_shown_by": None}
        assert {f: got[i][f] for f in plain} == plain | special
    assert got[99]["mapper_type"] is None and got[99]["is_shown_at"] is None
    unknown = unknown_mappers(mapped).collect()
    assert sorted((r.collection_id, r.mapper_type, r.records) for r in unknown) == [(list(CASES).index("unheard.of"), "unheard.of", 1), (99, None, 1)]


def test_rules_can_be_rows_of_a_table(spark):
    schema = "mappers array<string>, field string, elements array<string>, pick string, replace array<string>"
    table = spark.createDataFrame([(["own"], "is_shown_at", ["identifier"], "last", ["^", "https://x.example/"]), (["own"], "title", None, None, None)], schema)
    parsed = spark.createDataFrame([(1, "v", 0, "u", "a", ["T"], ["1", "2"])],
                                   "collection_id long, version string, page_no int, request_url string, local_id string, title array<string>, identifier array<string>")
    registry = spark.createDataFrame([(1, "own")], "id long, mapper_type string")
    row = map_by_registry(parsed, registry, rules_from_table(table)).first()
    assert (row.title, row.is_shown_at) == (["T"], "https://x.example/2")
