"""Mapping every collection by its own mapper in one projection, from rules kept as data.

A mapper is a handful of rules that differ from the plain copy of Dublin
Core elements.  All rules of a field become one CASE over the mapper named
on each record, so a job over all collections reads the records once, and a
new mapper is a few more rows, not code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import items, null_if_empty
from shelfmark.functions.text import utrim
from shelfmark.operators.mapping import harvest_id, local_id_of

# Elements that rules read beyond those every harvest keeps.
FURTHER_ELEMENTS = ["contributor", "publisher", "relation", "source", "temporal", "isShownAt", "object"]

# Elements collated into each mapped field, in order, unless a rule says otherwise.
PLAIN_FIELDS = {
    "title": ["title"], "creator": ["creator"], "contributor": ["contributor"], "subject": ["subject"],
    "date": ["created", "date"], "temporal": ["temporal"], "description": ["description"], "type": ["type"],
    "format": ["format"], "extent": ["extent"], "identifier": ["identifier"], "language": ["language"],
    "rights": ["rights"], "publisher": ["publisher"], "relation": ["relation"], "source": ["source"],
    "spatial": ["coverage", "spatial"],
}
LINK_FIELDS = ["is_shown_at", "is_shown_by"]


@dataclass(frozen=True)
class Rule:
    """Where ``field`` comes from in the records of ``mappers``.

    The values of ``elements`` (those of the field by default) are split on
    ``split`` and trimmed, kept if they match ``holding`` and not ``without``
    (regular expressions), and rewritten by ``replace`` (expression and
    replacement).  ``pick`` keeps all values, the first or the last.  With
    ``only_type``, records whose first type differs (ignoring case) get
    nothing.  Of several rules for a mapper and field, the last one holds.
    """

    mappers: tuple[str, ...]
    field: str
    elements: tuple[str, ...] | None = None
    split: str | None = None
    holding: str | None = None
    without: str | None = None
    replace: tuple[str, str] | None = None
    pick: str = "all"
    only_type: str | None = None


# Digital collections, repositories, exhibit platforms and digital libraries by platform; below them, variants that
# collections of several platforms share.
MAPPER_RULES = [
    *[Rule(("contentdm",), field, split=";") for field in ("creator", "contributor", "language", "subject", "type", "spatial")],
    *[Rule(("quartex",), field, split=";") for field in ("contributor", "language", "subject", "spatial")],
    Rule(("islandora",), "spatial", split=";"),
    Rule(("contentdm",), "is_shown_at", ("identifier",), holding="cdm/ref", pick="last"),
    Rule(("contentdm",), "is_shown_by", ("identifier",), holding="/cdm/ref/collection/", pick="first",
         replace=("/cdm/ref/collection/", "/utils/getthumbnail/collection/")),
    Rule(("islandora",), "is_shown_at", ("object_page",), pick="first"),
    Rule(("islandora",), "is_shown_by", ("object_page",), pick="first", replace=("$", "/datastream/TN/view")),
    Rule(("omeka",), "is_shown_at", ("identifier",), holding="items/show", pick="last"),
    Rule(("omeka",), "is_shown_by", ("identifier",), holding="/files/(thumbnails|original)/", pick="first",
         replace=(r"/original/(.*)\.[^./]*$", "/thumbnails/$1.jpg")),
    Rule(("omeka",), "identifier", without="files/original|items/show"),
    Rule(("quartex",), "is_shown_at", ("identifier",), holding="documents/detail", pick="last"),
    Rule(("quartex",), "is_shown_by", ("identifier",), holding="thumbnails/preview", pick="last"),
    Rule(("samvera",), "is_shown_at", ("isShownAt",), pick="first"),
    Rule(("samvera",), "is_shown_by", ("object",), pick="first"),
    # Dates given as periods.
    Rule(("temporal_dates",), "date", ("created", "temporal")),
    Rule(("temporal_dates",), "temporal", ()),
    Rule(("temporal_dates",), "is_shown_at", ("identifier",), holding="AssetDetail", pick="last"),
    Rule(("temporal_dates",), "is_shown_by", ("identifier",), holding="/$", pick="last"),
    # The item page comes first among the identifiers, and its preview lies beside it.
    Rule(("gallery_items",), "is_shown_at", ("identifier",), pick="first"),
    Rule(("gallery_items",), "is_shown_by", ("identifier",), pick="first", only_type="image",
         replace=("^(.*?)items(.*)$", "$1thumbs$2?gallery=preview")),
    # A description is the thumbnail's address; the preview has the same address but for that word.
    Rule(("described_thumbnails",), "is_shown_at", ("identifier",), without="context|viewcontent", pick="first"),
    Rule(("described_thumbnails",), "is_shown_by", ("description",), holding="thumbnail", pick="first",
         replace=("thumbnail", "preview")),
    Rule(("described_thumbnails",), "description", without="thumbnail"),
    Rule(("described_thumbnails",), "identifier", without="context"),
    Rule(("described_thumbnails",), "spatial", split=";"),
    # The image is named as a related resource.
    Rule(("related_images",), "is_shown_at", ("identifier",), pick="first"),
    Rule(("related_images",), "is_shown_by", ("relation",), pick="first"),
    Rule(("related_images",), "relation", ()),
    # Days of upload stand among the dates; what is left are the dates of the object.
    Rule(("undated_days",), "date", without=r"\d+[-/]\d+[-/]\d+"),
    # The archive's own record numbers stand among the titles.
    Rule(("numbered_titles",), "title", without="^ark:"),
]


def mapper_name(mapper_type: Column | str) -> Column:
    """The mapper that a registry's mapper type names: its text after the last dot."""
    return F.substring_index(mapper_type, ".", -1)


def rules_from_table(table: DataFrame) -> list[Rule]:
    """Rules kept as rows with the columns of ``Rule``; absent columns and nulls take its defaults."""
    return [
        Rule(**{k: tuple(v) if isinstance(v, list) else v for k, v in row.asDict().items() if v is not None})
        for row in table.collect()
    ]


def _object_page() -> Column:
    """Repository page of a record: the endpoint, then the object's id with its first '_' written as '%3A'."""
    number = F.regexp_replace(F.substring_index("local_id", ":", -1), "^([^_]*)_", "$1%3A")
    page = F.concat(F.substring_index("request_url", "/oai2", 1), F.lit("/islandora/object/"), number)
    return F.when(F.instr("local_id", ":") > 0, F.array(page))


def _values(rule: Rule, sources: dict[str, Column]) -> Column:
    own = PLAIN_FIELDS.get(rule.field, [rule.field])
    found = [sources[e] for e in (own if rule.elements is None else rule.elements) if e in sources]
    if not found:
        return F.lit(None).cast("array<string>")
    values = F.concat(*[items(c) for c in found])
    if rule.split:
        pieces = F.flatten(F.transform(values, lambda x: F.split(x, rule.split, -1)))
        values = F.filter(F.transform(pieces, lambda x: utrim(x)), lambda x: x != "")
    if rule.holding:
        values = F.filter(values, lambda x: x.rlike(rule.holding))
    if rule.without:
        values = F.filter(values, lambda x: ~x.rlike(rule.without))
    if rule.pick != "all":
        values = F.slice(values, 1 if rule.pick == "first" else -1, 1)
    if rule.replace:
        values = F.transform(values, lambda x: F.regexp_replace(x, *[F.lit(r) for r in rule.replace]))
    if rule.only_type:
        values = F.when(F.lower(F.get(items(sources["type"]), 0)) == rule.only_type.lower(), values)
    return null_if_empty(values)


def map_by_registry(parsed: DataFrame, registry: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Parsed OAI-PMH records, each mapped as its collection's ``mapper_type`` in the registry says.

    Returns collection_id, version, page_no, harvest_id, local_id, mapper_type, the
    fields of ``PLAIN_FIELDS`` as lists (empty ones null), and the links
    is_shown_at and is_shown_by.  Mappers without rules, and collections that
    the registry lacks, have their elements copied and no links.
    """
    rules = MAPPER_RULES if rules is None else rules
    types = registry.select(F.col("id").alias("collection_id"), "mapper_type")
    sources = {c: F.col(c) for c, kind in parsed.dtypes if kind == "array<string>"} | {"object_page": _object_page()}

    def field(name: str) -> Column:
        plain = F.lit(None).cast("array<string>") if name in LINK_FIELDS else _values(Rule((), name), sources)
        own = [r for r in rules if r.field == name]
        return reduce(lambda rest, r: F.when(mapper_name("mapper_type").isin(*r.mappers), _values(r, sources)).otherwise(rest), own, plain)

    key = harvest_id(F.col("collection_id"), F.col("local_id"))
    return parsed.join(types, "collection_id", "left").select(
        "collection_id", "version", "page_no", key.alias("harvest_id"), local_id_of(key).alias("local_id"), "mapper_type",
        *[field(name).alias(name) for name in PLAIN_FIELDS],
        *[F.get(field(name), 0).alias(name) for name in LINK_FIELDS],
    )


def unknown_mappers(mapped: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Collections whose mapper type is absent or has no rules, with their number of records."""
    known = sorted({m for r in (MAPPER_RULES if rules is None else rules) for m in r.mappers})
    unknown = F.col("mapper_type").isNull() | ~mapper_name("mapper_type").isin(known)
    return mapped.filter(unknown).groupBy("collection_id", "mapper_type").agg(F.count(F.lit(1)).alias("records"))
