"""Per-collection enrichment steps on a made-up registry and made-up records."""

from __future__ import annotations

from shelfmark.operators import enrichment

STEP = "struct<op:string,args:map<string,string>>"
REGISTRY_SCHEMA = (
    f"id bigint, name string, rights_status string, rights_statement string, dcmi_type string, "
    f"pre_steps array<{STEP}>, steps array<{STEP}>"
)
RECORD_SCHEMA = (
    "harvest_id string, collection_id bigint, title array<string>, creator array<string>, contributor array<string>, "
    "subject array<string>, temporal array<string>, date array<string>, type array<string>, format array<string>, "
    "rights array<string>, language array<string>, description array<string>"
)


def _step(op, **args):
    return (op, args)


def test_steps_apply_in_order_per_collection(spark):
    registry = spark.createDataFrame(
        [
            # collection 1: copy contributors into creators, then capitalise titles, an unknown step, then fill rights
            (1, "One", "PD", None, "I", [_step("strip_html")],
             [_step("copy_prop", src="contributor", dest="creator"), _step("capitalize_value", field="title"),
              _step("not_a_step"), _step("required_values_from_collection_registry", field="rights", mode="fill"),
              _step("enrich_date"), _step("enrich_earliest_date")]),
            # collection 2: the same steps in another order and with other arguments
            (2, "Two", None, None, None, [],
             [_step("set_prop", prop="type", value="text"), _step("move_date_values"),
              _step("shred", field="subject"), _step("enrich_earliest_date")]),
        ],
        REGISTRY_SCHEMA,
    )
    records = spark.createDataFrame(
        [
            ("1--a", 1, ["<b>old</b> mill"], ["Ann"], ["Bob"], None, ["1890-1895"], ["1920s"], None, None, None, None, None),
            ("2--b", 2, ["Dam"], None, None, ["1950s; boats", "bridges"], None, ["1970", "1960-1965"], ["image"], None,
             ["CC0"], None, None),
            # a collection missing from the registry passes through
            ("3--c", 3, ["kept"], None, None, None, None, None, None, None, None, None, None),
        ],
        RECORD_SCHEMA,
    )
    out = {r.harvest_id: r for r in enrichment.enrich_records(records, registry).collect()}
    a = out["1--a"]
    assert a.title == ["Old mill"]
    assert a.creator == ["Ann", "Bob"]
    assert a.rights == ["public domain"]
    assert a.skipped_steps == ["not_a_step"]
    # without a field the date step reads ``temporal``; both date steps keep their result
    assert [(d.begin, d.end) for d in a.temporal_ranges] == [("1890", "1895")]
    assert [(d.begin, d.end) for d in a.date_ranges] == [("1920", "1929")]
    b = out["2--b"]
    assert b.type == ["text"]
    # '1950s; boats' is not wholly a date, so it stays a subject and is then split
    assert b.subject == ["1950s", "boats", "bridges"]
    assert b.temporal is None
    assert [(d.begin, d.end) for d in b.date_ranges] == [("1960", "1965")]
    assert b.skipped_steps == []
    c = out["3--c"]
    assert c.title == ["kept"] and c.date_ranges is None


def test_only_mime_types_fill_a_missing_type(spark):
    registry = spark.createDataFrame([(1, "One", None, None, None, [], [_step("enrich_format")])], REGISTRY_SCHEMA)
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    rows = [{"harvest_id": f"1--{i}", "collection_id": 1, "format": f} for i, f in enumerate((["text"], ["text/plain"], ["Audio"]))]
    records = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RECORD_SCHEMA)
    got = {r.harvest_id: r.type for r in enrichment.enrich_records(records, registry).collect()}
    assert got == {"1--0": None, "1--1": ["text"], "1--2": None}


def test_the_plan_does_not_grow_with_the_number_of_steps(spark):
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    row = {"harvest_id": "1--a", "collection_id": 1, "title": ["mill; dam"], "language": ["en"]}
    records = spark.createDataFrame([tuple(row.get(c) for c in columns)], RECORD_SCHEMA)

    def enriched(steps):
        registry = spark.createDataFrame([(1, "One", None, None, None, [], steps)], REGISTRY_SCHEMA)
        return enrichment.enrich_records(records, registry)

    few = enriched([_step("shred", field="title")])
    many = enriched([_step("enrich_language"), _step("shred", field="title"), _step("capitalize_value", field="title"),
                     *[_step("strip_html"), _step("copy_prop", src="title", dest="creator")] * 10])
    sizes = [len(df._jdf.queryExecution().analyzed().toString()) for df in (few, many)]
    assert sizes[1] < 1.01 * sizes[0]
    got = many.first()
    assert (got.title, got.language, got.creator) == (["Mill", "Dam"], ["English"], ["Mill", "Dam"] * 10)
