"""Record-cleaning jobs over the mapped records.

Each job applies one cleaning or enrichment operator to every mapped record
(repeated rows stay) and returns harvest_id, mapped_at and the fields it
rewrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import cleaning, dates, documents, enrichment, identity, registry, summaries, vocabulary
from shelfmark.operators import structure
from shelfmark.session import run_dir
from shelfmark.sources.tables import read_table

KEY = ["harvest_id", "mapped_at"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mapped_records")


def split_values(spark: SparkSession, root: str, field: str = "subject", delimiter: str = ";") -> DataFrame:
    """Subjects split on ';', trimmed, blanks and repeats removed."""
    return cleaning.split_values(_records(spark, root), field, delimiter).select(*KEY, field)


def clean_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Spacing and edge punctuation tidied in the descriptive fields."""
    return cleaning.clean_punctuation(_records(spark, root)).select(*KEY, *cleaning.PUNCTUATION_FIELDS)


def capitalize_values(spark: SparkSession, root: str) -> DataFrame:
    """First character of each descriptive value upper-cased."""
    return cleaning.capitalize_values(_records(spark, root)).select(*KEY, *cleaning.CAPITALIZE_FIELDS)


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """Markup removed and entities decoded in titles, descriptions, subjects and creators."""
    return cleaning.strip_html(_records(spark, root)).select(*KEY, *cleaning.MARKUP_FIELDS)


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    """Bracketed text removed from titles (pattern) and '???' replaced by 'Untitled' (literal)."""
    df = _records(spark, root)
    df = cleaning.replace_values(df, "title", r"\[.*?\]", "", regex=True, target="title_regex")
    df = cleaning.replace_values(df, "title", "???", "Untitled", regex=False, target="title_literal")
    return df.select(*KEY, "title_regex", "title_literal")


def normalize_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subject headings normalised."""
    return cleaning.normalize_subjects(_records(spark, root)).select(*KEY, "subject")


def normalize_formats(spark: SparkSession, root: str) -> DataFrame:
    """Formats repaired and de-duplicated; a missing type filled from MIME prefixes."""
    return cleaning.normalize_formats(_records(spark, root)).select(*KEY, "format", "type")


def drop_long_values(spark: SparkSession, root: str, max_length: int = 150) -> DataFrame:
    """Descriptions longer than ``max_length`` and empty ones removed."""
    return cleaning.drop_long_values(_records(spark, root), "description", max_length).select(*KEY, "description")


def drop_empty_values(spark: SparkSession, root: str) -> DataFrame:
    """Null and empty items removed from list fields."""
    return cleaning.drop_empty_values(_records(spark, root)).select(*KEY, *cleaning.EMPTY_VALUE_FIELDS)


def dedupe_values(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder lists cleared and repeats removed."""
    return cleaning.dedupe_values(_records(spark, root)).select(*KEY, *cleaning.DEDUPE_FIELDS)


def edit_fields(spark: SparkSession, root: str) -> DataFrame:
    """Contributors copied into creators: appended always, or only when creators are absent."""
    df = _records(spark, root)
    df = cleaning.copy_values(df, "contributor", "creator", only_if_absent=False, into="creator_appended")
    df = cleaning.copy_values(df, "contributor", "creator", only_if_absent=True, into="creator_if_absent")
    return df.select(*KEY, "creator_appended", "creator_if_absent")


def extract_labelled_fields(spark: SparkSession, root: str) -> DataFrame:
    """Photographer and date passages lifted out of the first description."""
    return cleaning.extract_labelled_fields(_records(spark, root)).select(
        *KEY, "photographer", "date_found", F.col("description_rest")
    )


def move_date_values(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that are wholly a date moved into temporal."""
    return cleaning.move_date_values(_records(spark, root)).select(*KEY, "subject", "temporal")


def add_decade_facets(spark: SparkSession, root: str, as_of_year: int = 2026) -> DataFrame:
    """Decade facets from the first date."""
    return dates.add_decade_facets(_records(spark, root), "date", as_of_year).select(*KEY, "facet_decade")


def add_sort_dates(spark: SparkSession, root: str) -> DataFrame:
    """Start and end sort dates from date values."""
    return dates.add_sort_dates(_records(spark, root)).select(*KEY, "sort_date_start", "sort_date_end")


def add_sort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Title and collection sort keys."""
    return registry.add_sort_keys(_records(spark, root), read_table(spark, root, "collections")).select(
        *KEY, "sort_title", "sort_collection"
    )


def attach_registry(spark: SparkSession, root: str) -> DataFrame:
    """Collection, repositories, campuses and data provider from the registry."""
    out = registry.attach_registry(_records(spark, root), read_table(spark, root, "collections"))
    return out.select(
        *KEY, "data_provider", "collection_data", "repository_ids", "repository_names", "repository_data",
        "campus_ids", "campus_data",
    )


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Rights, type and title defaults from the registry."""
    out = registry.fill_defaults(_records(spark, root), read_table(spark, root, "collections"))
    return out.select(*KEY, "rights_filled", "type_overwritten", "title_filled")


def assign_public_id(spark: SparkSession, root: str) -> DataFrame:
    """Public id of every mapped record."""
    out = identity.assign_public_id(_records(spark, root), read_table(spark, root, "collections"))
    return out.select("harvest_id", "collection_id", "id")


def redirect_changed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Where the addresses of items whose public id has changed must lead."""
    return identity.redirect_changed_ids(*(read_table(spark, root, t) for t in ("legacy_docs", "mapped_records", "collections")))


def latest_record_per_id(spark: SparkSession, root: str) -> DataFrame:
    """One current row per harvest id with copy and variant counts."""
    return identity.latest_record_per_id(_records(spark, root))


def mapping_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, records, pages, component records and exact repeats per collection version."""
    return summaries.mapping_summary(_records(spark, root))


def content_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records by media type per collection with missing-thumbnail errors and warnings."""
    return summaries.content_summary(_records(spark, root))


def paginate_records(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Each collection's records numbered and cut into pages."""
    df = _records(spark, root).select("collection_id", "harvest_id", "mapped_at")
    return structure.paginate_records(df, size).select("collection_id", "harvest_id", "mapped_at", "row_no", "page", "slot")


def nest_children(spark: SparkSession, root: str) -> DataFrame:
    """Each parent's ordered children with their titles."""
    return structure.nest_children(_records(spark, root))


def select_collections(spark: SparkSession, root: str, harvest_type: str = "oai", offset: int = 2, limit: int = 100) -> DataFrame:
    """Ready collections of a harvest type, from an offset, up to a limit."""
    return registry.select_collections(read_table(spark, root, "collections"), harvest_type, offset, limit)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Free-text dates of every record parsed into sorted begin/end/display ranges."""
    return dates.normalize_dates(_records(spark, root), "date").select(*KEY, "date")


def classify_types(spark: SparkSession, root: str) -> DataFrame:
    """Controlled resource types from free-text types and formats."""
    return vocabulary.classify_types(_records(spark, root), target="resource_type").select(*KEY, "type", "format", "resource_type")


def resolve_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages resolved to ISO 639-3 code and name."""
    return vocabulary.resolve_languages(_records(spark, root), "language", "resolved_language").select(
        *KEY, "language", "resolved_language"
    )


def lookup_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Language codes substituted by their names through the shipped ISO 639 table; other values stay."""
    df = _records(spark, root).select(*KEY, "language")
    return vocabulary.lookup_vocabulary(df, "language", vocabulary.language_table(spark))


def enrich_collection_records(spark: SparkSession, root: str) -> DataFrame:
    """Every collection's ordered enrichment steps from the registry applied to its records."""
    # Steps cost far more than reading, and a large file may be read by a few tasks only, so rows are spread first.
    records = _records(spark, root).repartition("harvest_id", "version", "page_no")
    out = enrichment.enrich_records(records, read_table(spark, root, "collections"))
    return out.select(*KEY, "collection_id", *enrichment.LIST_FIELDS, "date_ranges", "temporal_ranges", "skipped_steps")


def unpack_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records with JSON in their descriptive fields parsed in place; the values found are listed in a side table."""
    records = _records(spark, root)
    documents.list_json_values(records, enrichment.LIST_FIELDS).write.parquet(run_dir(spark, "json_values"))
    return documents.unpack_json_fields(records, enrichment.LIST_FIELDS).select(*KEY, "collection_id", *enrichment.LIST_FIELDS)
