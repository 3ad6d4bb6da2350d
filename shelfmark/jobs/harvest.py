"""Harvest jobs: read stored OAI-PMH pages, summarise harvests, map and snapshot.

Each job takes the Spark session and the folder holding the tables, reads
what it needs and returns a DataFrame.  Jobs that store a snapshot write it
under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import summaries, versions
from shelfmark.operators.mapper_rules import FURTHER_ELEMENTS, map_by_registry, unknown_mappers
from shelfmark.operators.mapping import map_oai_collection as map_oai
from shelfmark.session import output_dir, run_dir, stored
from shelfmark.sources import fetching
from shelfmark.sources.oai import HARVESTED_ELEMENTS, PAGE_KEY, distinct_pages, parse_oai_records, unparsed_pages
from shelfmark.sources.tables import read_table
from shelfmark.streaming import oai_sync

HARVESTED_COLUMNS = ["collection_id", "version", "page_no", "request_url", "local_id", "datestamp", *HARVESTED_ELEMENTS]


def _harvested_records(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "oai_pages")
    return parse_oai_records(distinct_pages(pages), HARVESTED_ELEMENTS).select(*HARVESTED_COLUMNS)


def harvest_oai_records(spark: SparkSession, root: str) -> DataFrame:
    """Live records of every stored OAI-PMH page, each page read once.

    The records are stored as a vernacular snapshot per collection and
    version, and the stored rows are returned.  Pages that cannot be parsed
    are listed in a side table with the number of records they hold.
    """
    records = _harvested_records(spark, root)
    path = run_dir(spark, "vernacular_records")
    back = versions.store_records(records, f"{path}/records")
    # Only pages without any stored record can be unreadable, so the others are not parsed again.
    silent = read_table(spark, root, "oai_pages").join(back.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_anti")
    unparsed_pages(distinct_pages(silent)).write.parquet(f"{path}/unparsed_pages")
    return back


def fetch_collection_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of every harvest job, following cursors to the end; a job that fails has one row saying why.

    The pages are stored, and the stored rows are returned.
    """
    pages = fetching.fetch_pages(read_table(spark, root, "harvest_jobs"), read_table(spark, root, "http_responses"))
    return stored(pages, run_dir(spark, "vernacular_pages"))


def sync_oai_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that every source holds now, after following all stored pages as a stream."""
    folder = run_dir(spark, "current_records")
    # A stream reads a single file only through a pattern; this one matches the table alone, be it a file or a folder.
    oai_sync.sync_records(spark, f"{root.rstrip('/')}/oai_pages.{{parquet}}", folder).awaitTermination()
    return oai_sync.current_records(spark, folder)


def harvest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pages, live and deleted records of each latest harvest against the expected count."""
    return summaries.harvest_summary(read_table(spark, root, "oai_pages"), read_table(spark, root, "collections"))


def scan_version_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages of each collection's most recent harvested version, once each."""
    return summaries.latest_version_page_list(read_table(spark, root, "oai_pages"))


def resume_interrupted_harvests(spark: SparkSession, root: str) -> DataFrame:
    """Harvests that stopped before their last page, with the cursor to resume from."""
    return summaries.interrupted_harvests(read_table(spark, root, "oai_pages"))


def _store_mapped(mapped: DataFrame, now: datetime | None) -> tuple[DataFrame, str]:
    """Store mapped rows as a mapped-stage version of each collection, child of the harvested version.

    A lineage row per collection records it.  Returns the stored rows, with
    the harvested version, and the run's folder.
    """
    now = now or datetime(2027, 1, 1, tzinfo=timezone.utc)
    stamp = now.strftime("%Y-%m-%dT%H:%M:%S")
    versioned = mapped.withColumnRenamed("version", "parent_version").withColumn(
        "version", versions.child_version(F.col("parent_version"), "mapped_metadata", stamp)
    )
    spark = mapped.sparkSession
    path = run_dir(spark, "mapped_records")
    back = versions.store_records(versioned, f"{path}/records")
    lineage = back.groupBy("collection_id", "version", "parent_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("pages")
    ).select(
        "collection_id", F.lit("mapped_metadata").alias("stage"), "version", "parent_version",
        F.lit(now).alias("created_at"), "rows", "pages",
    )
    versions.record_lineage(lineage, output_dir(spark, "version_table"), f"{path}/records")
    return back.drop("version").withColumnRenamed("parent_version", "version").select(*mapped.columns), path


def map_oai_collection(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Map every collection's harvested OAI records as plain Dublin Core and store the mapped snapshot."""
    return _store_mapped(map_oai(_harvested_records(spark, root)), now)[0]


REGISTRY_MAPPED = [
    "harvest_id", "collection_id", "version", "mapper_type", "title", "creator", "subject", "date", "description", "type",
    "language", "rights", "spatial", "is_shown_at", "is_shown_by",
]


def map_registry_collections(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Map the harvested records of all collections, each by the mapper that its registry entry names.

    The mapped rows are stored as a new version per collection.  Collections
    whose mapper is unknown are mapped as plain Dublin Core and listed in a
    side table, ``unknown_mappers``.
    """
    pages = distinct_pages(read_table(spark, root, "oai_pages"))
    parsed = parse_oai_records(pages, [*HARVESTED_ELEMENTS, *FURTHER_ELEMENTS])
    mapped, path = _store_mapped(map_by_registry(parsed, read_table(spark, root, "collections")), now)
    unknown_mappers(mapped).write.parquet(f"{path}/unknown_mappers")
    return mapped.select(*REGISTRY_MAPPED)


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's newest raw version and the newest mapped version made from it."""
    return versions.latest_versions(read_table(spark, root, "snapshots"))


def write_snapshot(spark: SparkSession, root: str, now: str = "2027-01-01T00:00:00") -> DataFrame:
    """Store each collection's latest mapped records as a content-stage child version.

    Records are stored in a folder of their own and lineage rows added to the
    version table; a rerun with the same ``now`` replaces the versions there.
    Returns one lineage row per collection.
    """
    records = read_table(spark, root, "mapped_records")
    staged, lineage = versions.snapshot_content_stage(records, now)
    records_path = run_dir(spark, "content_records")
    versions.store_records(staged, records_path)
    created = datetime.fromisoformat(now).replace(tzinfo=timezone.utc)
    lineage_rows = lineage.select(
        "collection_id", "stage", "version", "parent_version", F.lit(created).alias("created_at"), "rows", "pages"
    )
    path = output_dir(spark, "version_table")
    versions.record_lineage(lineage_rows, path, records_path)
    return versions.read_lineage(spark, path).filter(F.col("records_path") == records_path).select(
        "collection_id", "stage", "version", "parent_version", "rows", "pages"
    )
