"""Index jobs: publish and unpublish collections, backfill, bulk export,
component merging and the folder tree."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import documents, enrichment, publishing, structure, versions
from shelfmark.session import output_dir, run_dir, stored
from shelfmark.sources.tables import read_table

INDEX_COLUMNS = ["id", "harvest_id", "collection_id", "version", "indexed_at"]


def _index_version(spark: SparkSession, name: str, stamp: datetime) -> str:
    return output_dir(spark, "index", name, stamp.strftime("%Y%m%dT%H%M%S"))


def publish_collection_version(
    spark: SparkSession, root: str, collection_id: int = 285, now: datetime | None = None
) -> DataFrame:
    """Publish a collection's newest mapped version into the index.

    Writes the new index as a new table version and the rows removed per
    old version beside it; returns the new index.
    """
    now = now or datetime(2027, 1, 1, tzinfo=timezone.utc)
    docs = publishing.collection_documents(read_table(spark, root, "mapped_records"), collection_id)
    index = read_table(spark, root, "index_docs").select(*INDEX_COLUMNS)
    new_index, removed = publishing.publish_version(index, docs, collection_id, now)
    path = _index_version(spark, "published", now)
    new_index.select(*INDEX_COLUMNS).write.mode("overwrite").parquet(path + "/docs")
    removed.write.mode("overwrite").parquet(path + "/removed")
    return spark.read.parquet(path + "/docs")


def unpublish_collections(spark: SparkSession, root: str, collection_ids: list[int] | None = None) -> DataFrame:
    """Remove collections from the index; rows removed per collection version.

    The remaining index is written as a new table version.
    """
    collection_ids = [285, 322] if collection_ids is None else collection_ids
    remaining, removed = publishing.unpublish(read_table(spark, root, "index_docs"), collection_ids)
    remaining.write.mode("overwrite").parquet(run_dir(spark, "index/unpublished"))
    return removed


def backfill_index(spark: SparkSession, root: str) -> DataFrame:
    """Sort titles filled and initial lineage added; the rewritten index is written out."""
    out = publishing.backfill_index(read_table(spark, root, "index_docs"))
    path = run_dir(spark, "index/backfilled")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "indexed_at", "sort_title", "lineage_version", "lineage_page", "changed")


def export_bulk(spark: SparkSession, root: str, index_name: str = "records-stage") -> DataFrame:
    """Bulk-request line pairs of every index document, written as text files."""
    lines = publishing.bulk_lines(read_table(spark, root, "index_docs"), index_name)
    lines.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode("overwrite").text(
        output_dir(spark, "bulk", index_name)
    )
    return lines


def merge_component_records(spark: SparkSession, root: str, now: str = "2027-01-01T00:00:00") -> DataFrame:
    """Parents with ordered children and inherited thumbnails, stored as a merged version.

    Orphan children are counted per collection in a side table.
    """
    merged, orphans = structure.merge_component_records(read_table(spark, root, "mapped_records"))
    staged = merged.withColumnRenamed("version", "parent_version").withColumn(
        "version", versions.child_version(F.col("parent_version"), "merged", now)
    )
    path = run_dir(spark, "merged_records")
    back = versions.store_records(staged, f"{path}/records")
    orphans.write.parquet(f"{path}/orphan_children")
    lineage = back.groupBy("collection_id", "version", "parent_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("page_no").alias("pages")
    )
    created = datetime.fromisoformat(now).replace(tzinfo=timezone.utc)
    versions.record_lineage(
        lineage.withColumns({"stage": F.lit("merged"), "created_at": F.lit(created)}), output_dir(spark, "version_table"), f"{path}/records"
    )
    return back.select("harvest_id", "collection_id", "children", "thumbnail_url")


def flatten_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Every component record of the asset folder tree with its top record and position.

    Records whose parents run in a circle have no top record; they are listed in a side table.
    """
    nodes = read_table(spark, root, "nodes")
    folder = run_dir(spark, "hierarchy_report")
    placed = stored(structure.flatten_hierarchy(nodes), f"{folder}/placed")
    structure.components_without_top(nodes, placed).write.parquet(f"{folder}/without_top")
    return placed


def build_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Search documents of every current record, enriched by its collection's steps, written as the staged document table."""
    rows, registry = structure.current_rows(read_table(spark, root, "mapped_records")), read_table(spark, root, "collections")
    enriched = stored(enrichment.enrich_records(rows, registry), run_dir(spark, "documents/enriched"))
    docs = documents.to_search_documents(enriched, registry)
    cols = [
        "id", "harvest_id", "collection_id", "version", "title", "creator", "subject", "type", "date", "description",
        "rights", "language", "coverage", "facet_decade", "sort_title", "sort_date_start", "sort_date_end", "url_item",
        "data_provider", "collection_data", "repository_data", "campus_data",
    ]
    path = run_dir(spark, "documents/staged")
    docs.select(*cols).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
