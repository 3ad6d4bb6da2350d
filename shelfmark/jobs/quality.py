"""Quality jobs: admission, constraint findings, missing fields and diffs
against the published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import document_checks, documents, publishing, quality, structure, summaries, validation
from shelfmark.session import run_dir
from shelfmark.sources.tables import read_table

REVIEW_BASE = "https://review.example/record/"


def admit_records(spark: SparkSession, root: str) -> DataFrame:
    """Admission decision and reason for every mapped record; rejects kept in a side table."""
    decided = quality.admit_records(read_table(spark, root, "mapped_records"))
    rejects = decided.filter(~F.col("admitted")).select("harvest_id", "collection_id", "version", "mapped_at", "reason")
    rejects.write.mode("overwrite").parquet(run_dir(spark, "rejected_records"))
    return decided.select("harvest_id", "collection_id", "admitted", "reason")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint findings of every mapped record, written as a findings table."""
    findings = quality.check_constraints(read_table(spark, root, "mapped_records"))
    path = run_dir(spark, "findings")
    findings.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("harvest_id", "mapped_at", "collection_id", "rule", "field", "level")


def export_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings with line numbers and review links, written as quoted CSV files in line order."""
    findings = quality.check_constraints(read_table(spark, root, "mapped_records"))
    out = publishing.findings_export(findings, REVIEW_BASE).select(
        "line_no", "harvest_id", "rule", "field", "level", "review_url"
    )
    publishing.write_csv(out, run_dir(spark, "findings_csv"), ["line_no"])
    return out


def missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records missing each required field per collection, with examples."""
    return quality.missing_fields(read_table(spark, root, "mapped_records"))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Public ids repeated in the index, most frequent first."""
    return summaries.duplicate_ids(read_table(spark, root, "index_docs"))


def index_facets(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top type values per collection in the published index."""
    return summaries.index_facets(read_table(spark, root, "index_docs"), "type", k)


def repository_type_decades(spark: SparkSession, root: str) -> DataFrame:
    """Published records per repository, resource type and decade."""
    return summaries.repository_type_decades(read_table(spark, root, "index_docs"), read_table(spark, root, "collections"))


def diff_ids(spark: SparkSession, root: str) -> DataFrame:
    """Records dropped since publication and records new in the candidate harvest."""
    return quality.diff_ids(read_table(spark, root, "mapped_records"), read_table(spark, root, "index_docs"))


def diff_records(spark: SparkSession, root: str) -> DataFrame:
    """Field-level changes between published records and their new mapping."""
    return quality.diff_records(read_table(spark, root, "mapped_records"), read_table(spark, root, "index_docs"))


def diff_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Field-level changes since the mapping behind each published record, found through the version table."""
    return quality.diff_mappings(*(read_table(spark, root, t) for t in ("mapped_records", "index_docs", "snapshots")))


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fields absent from the published schema with how many records carry them.

    The records with only the published fields, inside structs too, are written out.
    """
    records = read_table(spark, root, "mapped_records")
    target = read_table(spark, root, "index_docs").schema
    document_checks.conform_records(records, target).write.parquet(run_dir(spark, "conformed_records"))
    return document_checks.surplus_fields(records, target)


def check_published_documents(spark: SparkSession, root: str) -> DataFrame:
    """Published documents whose structure, id, address or rights are not as the search index expects."""
    index = read_table(spark, root, "index_docs")
    found = index.select("id", "harvest_id", "collection_id", F.parse_json(F.to_json(F.struct("*"))).alias("document"))
    return document_checks.check_documents(found)


def compare_to_baseline(spark: SparkSession, root: str, mode: str | None = None, min_level: str = "WARNING") -> DataFrame:
    """Field-by-field findings of the new mapping against the published index.

    Each field keeps its own comparison mode unless ``mode`` overrides it;
    findings below ``min_level`` are left out.
    """
    return validation.compare_to_baseline(
        read_table(spark, root, "mapped_records"), read_table(spark, root, "index_docs"), mode=mode, min_level=min_level
    )


def compare_to_legacy_index(spark: SparkSession, root: str, mode: str | None = None, min_level: str = "WARNING") -> DataFrame:
    """Findings of every document field against the index of the system before this one.

    Dates compare as instants and registry references by id, since the old
    index writes both differently.  Landing pages stand in for item addresses.
    """
    registry = read_table(spark, root, "collections")
    rows = structure.current_rows(read_table(spark, root, "mapped_records"))
    docs = documents.with_registry_names(documents.to_search_documents(rows, registry), registry)
    return validation.compare_documents(
        docs.withColumn("url_item", F.col("is_shown_at")), read_table(spark, root, "legacy_docs"), mode=mode, min_level=min_level
    )


def compare_with_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Baseline findings with known, accepted differences named in ``accepted_by``."""
    return validation.compare_with_tolerance(read_table(spark, root, "mapped_records"), read_table(spark, root, "index_docs"))


def _stored_field_changes(spark: SparkSession, records: DataFrame, index: DataFrame) -> DataFrame:
    """Field changes written once as a table in the shared folder and read back.

    The grouping reads the changes several times (pairs, totals,
    exceptions); the written table saves recomputing the join of records
    and index for each, and cuts the lineage.
    """
    path = run_dir(spark, "field_changes")
    validation.field_changes(records, index).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def change_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Changes between published and new records grouped by edit signature and classed."""
    changes = _stored_field_changes(spark, read_table(spark, root, "mapped_records"), read_table(spark, root, "index_docs"))
    return validation.change_patterns(changes)


def collection_qa_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: dropped and new ids, missing required fields and change patterns."""
    records = read_table(spark, root, "mapped_records")
    index = read_table(spark, root, "index_docs")
    totals = records.groupBy("collection_id").agg(F.countDistinct("harvest_id").cast("bigint").alias("records"))
    patterns = validation.change_patterns(_stored_field_changes(spark, records, index))
    return validation.qa_report(quality.diff_ids(records, index), quality.missing_fields(records), patterns, totals)


def validate_collections(spark: SparkSession, root: str, mapper_type: str | None = None) -> DataFrame:
    """Validate ready collections (of one mapper type, or all when None).

    Their records are checked against the required-field rules and compared
    with the published baseline.  The findings are written as quoted CSV
    files, one folder per mapper type and collection, sorted by harvest id,
    and returned.
    """
    collections = read_table(spark, root, "collections").filter(F.col("ready"))
    if mapper_type is not None:
        collections = collections.filter(F.col("mapper_type") == mapper_type)
    chosen = collections.select(F.col("id").alias("collection_id"), "mapper_type")
    records = read_table(spark, root, "mapped_records").join(chosen.select("collection_id"), "collection_id", "left_semi")
    constraint = quality.check_constraints(records).select(
        "harvest_id", "collection_id", "field", "level", F.col("rule").alias("kind"),
        F.lit("constraint").alias("check"), F.lit(None).cast("string").alias("detail"),
    )
    baseline = validation.compare_to_baseline(records, read_table(spark, root, "index_docs")).select(
        "harvest_id", "collection_id", "field", "level", "kind", F.lit("baseline").alias("check"),
        F.concat_ws(" != ", "candidate", "baseline").alias("detail"),
    )
    findings = constraint.unionByName(baseline).join(chosen, "collection_id")
    out = findings.select("mapper_type", "collection_id", "harvest_id", "check", "field", "level", "kind", "detail")
    # Range partitioning on (mapper type, collection, harvest id) splits a very large collection
    # over several tasks; its part files then hold consecutive harvest-id ranges, each sorted.
    (
        out.repartitionByRange("mapper_type", "collection_id", "harvest_id")
        .sortWithinPartitions("mapper_type", "collection_id", "harvest_id", "check", "field", "kind")
        .write.mode("overwrite").partitionBy("mapper_type", "collection_id")
        .option("header", True).option("quoteAll", True).option("escape", '"')
        .csv(run_dir(spark, "validation"))
    )
    return out
