"""Search documents: the published form of a record.

Every record becomes one flat document in a single projection (plus a join
to the small collection registry): list values unwrapped and cleaned, a
default title, folded resource types, decade facets, sort keys and dates,
registry fields and the public id.  Legacy index documents are rewritten
into the same form directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import first_item, null_if_empty
from shelfmark.functions.text import utrim
from shelfmark.operators.dates import RANGE_TYPE, decade_facets, normalize_dates, sort_dates_of_ranges
from shelfmark.operators.identity import public_id
from shelfmark.operators.registry import add_sort_keys, registry_fields, sort_key

DOCUMENT_LIST_FIELDS = [
    "title", "alternative_title", "creator", "contributor", "description", "date", "temporal", "type", "format",
    "extent", "language", "rights", "subject", "spatial", "identifier", "publisher", "relation",
]

DEFAULT_TITLE = "Title unknown"


def clean_list(c: Column) -> Column:
    """Values trimmed, blanks and nulls dropped; an empty list becomes null."""
    return null_if_empty(F.filter(F.transform(c, lambda x: utrim(x)), lambda x: x.isNotNull() & (x != "")))


def fold_type(t: Column) -> Column:
    """Lower-cased type; anything naming a physical object or a moving image folds to that type."""
    lo = F.lower(t)
    return F.when(F.instr(lo, "physical") > 0, F.lit("physical object")).when(
        F.instr(lo, "moving") > 0, F.lit("moving image")).otherwise(lo)


def to_search_documents(
    records: DataFrame,
    collections: DataFrame,
    item_url: str = "https://catalogue.example/item/",
    as_of_year: int = 2026,
) -> DataFrame:
    """Flatten mapped (or enriched) records into search documents.

    Values are trimmed and blanks dropped; ``coverage`` copies ``spatial``; an
    empty title becomes 'Title unknown'; types are lower-cased and folded.
    Sort dates come from parsed date ranges, so 'c. 1890-95' sorts under 1890.
    Adds ``id`` (public id), ``facet_decade`` (from the first date),
    ``sort_title``, ``sort_date_start``/``sort_date_end``, ``url_item`` and
    the registry's provider, collection, repository and campus fields.
    """
    present = [f for f in DOCUMENT_LIST_FIELDS if f in records.columns]
    reg = registry_fields(collections).join(
        collections.select(F.col("id").alias("collection_id"), F.col("harvest_type").alias("_harvest_type")),
        "collection_id",
    )
    df = records.join(reg, "collection_id", "left")
    cleaned = {f: clean_list(F.col(f)) for f in present}
    df = df.withColumns(cleaned)
    title = F.coalesce(F.col("title"), F.array(F.lit(DEFAULT_TITLE)))
    # Enrichment has parsed the dates of some collections; the others' are parsed here.
    parsed = F.col("date_ranges") if "date_ranges" in records.columns else F.lit(None).cast(f"array<{RANGE_TYPE}>")
    df = normalize_dates(df.withColumn("_unparsed", F.when(parsed.isNull(), F.col("date"))), "_unparsed", "_ranges")
    start, end = sort_dates_of_ranges(F.coalesce(parsed, "_ranges"))
    doc_id = public_id(F.col("identifier"), F.col("collection_id"), F.col("local_id"), F.col("_harvest_type"))
    extra = {
        "id": doc_id,
        "title": title,
        "type": null_if_empty(F.array_distinct(F.transform("type", fold_type))),
        "coverage": F.col("spatial"),
        "facet_decade": decade_facets(first_item("date"), as_of_year),
        "sort_title": sort_key(F.get(title, 0)),
        "sort_date_start": start,
        "sort_date_end": end,
        "url_item": F.concat(F.lit(item_url), doc_id, F.lit("/")),
    }
    return df.withColumns(extra).drop("_harvest_type", "_unparsed", "_ranges")


def with_registry_names(documents: DataFrame, collections: DataFrame) -> DataFrame:
    """Search documents with every registry field as a list, as a whole published document holds it.

    Adds the name and the id (``_url``) of the collection, its repositories
    and their campuses, and the collection's sort key.
    """
    keyed = add_sort_keys(documents, collections)

    def part(field: str, n: int) -> Column:
        return F.transform(field, lambda x: F.get(F.split(x, "::", -1), n))

    collection = F.when(F.col("collection_data").isNotNull(), F.array("collection_data"))
    return keyed.withColumn("collection_data", collection).withColumns({
        "collection_name": part("collection_data", 1), "collection_url": part("collection_data", 0),
        "sort_collection_data": F.when(F.col("sort_collection").isNotNull(), F.array("sort_collection")),
        "repository_name": F.col("repository_names"), "repository_url": F.col("repository_ids"),
        "campus_name": part("campus_data", 1), "campus_url": F.col("campus_ids"),
    })


REGISTRY_URL = r"^https?://[^/]+/api/v\d+/(?:collection|repository|campus)/(\d+)/?$"


def registry_id(url: Column) -> Column:
    """The numeric id at the end of a registry API URL; other text unchanged."""
    return F.when(url.rlike(REGISTRY_URL), F.regexp_extract(url, REGISTRY_URL, 1)).otherwise(url)


def double_colon_key(value: Column) -> Column:
    """A sort key written 'sortname:name:id' rewritten as 'sortname::name::id'.

    The first and last single colons separate the parts; colons inside the
    name are kept.  Values already using '::' are unchanged.
    """
    first = F.split_part(value, F.lit(":"), F.lit(1))
    last = F.substring_index(value, ":", -1)
    middle = F.regexp_extract(value, r"^[^:]*:(.*):[^:]*$", 1)
    return F.when(F.instr(value, "::") > 0, value).when(
        value.rlike(r"^[^:]*:.*:[^:]*$"), F.concat(first, F.lit("::"), middle, F.lit("::"), last)).otherwise(value)


def legacy_documents(docs: DataFrame) -> DataFrame:
    """Legacy index documents turned into search documents without re-mapping.

    Fields pass through; registry URL columns (``*_url`` holding lists of
    registry API URLs) become lists of ids in ``*_ids``; ``sort_collection_data``
    keys are rewritten to the '::' form.
    """
    out = docs
    for name in [c for c in docs.columns if c.endswith("_url") and c != "url_item"]:
        dtype = docs.schema[name].dataType.simpleString()
        ids = F.transform(name, registry_id) if dtype.startswith("array") else registry_id(F.col(name))
        out = out.withColumn(name.removesuffix("_url") + "_ids", ids).drop(name)
    if "sort_collection_data" in docs.columns:
        out = out.withColumn("sort_collection_data", F.transform("sort_collection_data", double_colon_key))
    return out


def unpack_json_fields(records: DataFrame, fields: list[str]) -> DataFrame:
    """Records whose list fields hold VARIANT values: JSON objects and arrays parsed, all other text as it is.

    A mapper reads inside them with ``variant_value``.  Text that only looks
    like JSON stays text; null items stay null.
    """
    def unpacked(x: Column) -> Column:
        parsed = F.when(F.ltrim(x).rlike(r"^[\[{]"), F.try_parse_json(x))
        return F.coalesce(parsed, x.cast("variant"))

    return records.withColumns({f: F.transform(f, unpacked) for f in fields})


def variant_value(value: Column, path: str = "$") -> Column:
    """Text at a path of an unpacked value, such as ``$.name``; null where there is none."""
    return F.try_variant_get(value, path, "string")


def list_json_values(records: DataFrame, fields: list[str]) -> DataFrame:
    """String values that look like JSON, with the parsed value.

    One row per (record, field, position) whose trimmed value starts with
    '{' or '['; ``parsed`` is the value as a VARIANT, or null when it is not
    valid JSON (the text stays in ``value``).
    """
    def entry(f: str):
        return lambda x, i: F.struct(F.lit(f).alias("field"), i.alias("pos"), x.alias("value"))

    entries = F.array(*[F.transform(F.coalesce(F.col(f), F.array().cast("array<string>")), entry(f)) for f in fields])
    rows = records.select("harvest_id", "collection_id", F.inline(F.flatten(entries)))
    looks = F.ltrim(F.col("value")).rlike(r"^[\[{]")
    return rows.filter(looks).withColumn("parsed", F.try_parse_json("value")).withColumn(
        "valid", F.col("parsed").isNotNull())
