"""Versioned snapshots of each collection and their lineage.

A version is path-like text; a child's version starts with its parent's,
e.g. ``<raw>/mapped_metadata/<time>/with_content_urls/<time>``.  Each run
stores the records of all its versions as one table in a folder of its own,
since a folder per version would take longer than the records themselves
where there are thousands of collections.  A version table says where the
records of each version are; recording a version again replaces it there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.session import stored

STAGES = ["vernacular_metadata", "mapped_metadata", "with_content_urls", "merged"]

LINEAGE_SCHEMA = (
    "collection_id bigint, stage string, version string, parent_version string, "
    "created_at timestamp, rows bigint, pages bigint, records_path string, recorded_at timestamp"
)


def child_version(parent_version, stage: str, stamp: str):
    """Version text of a child snapshot: parent, stage and time stamp joined by '/'."""
    return F.concat_ws("/", parent_version, F.lit(stage), F.lit(stamp))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], spread: str | None = None) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds.

    Rows are first range-partitioned on the partition columns (then
    ``spread``), so each task writes a few contiguous partition folders
    instead of a small file into every one; ``spread`` lets one very large
    partition value be split over several tasks.
    """
    keys = [*partition_cols, *([spread] if spread else [])]
    (
        df.repartitionByRange(*keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned table with its schema given, so partition values keep their types."""
    return spark.read.schema(schema).parquet(path)


def store_records(records: DataFrame, path: str) -> DataFrame:
    """Store records of any number of versions as one table in the new folder ``path``; returns the stored rows.

    Within each file, rows are sorted by collection and version, so that a
    reader of one version skips most others by their Parquet statistics.
    """
    return stored(records.sortWithinPartitions("collection_id", "version"), path)


def record_lineage(lineage: DataFrame, path: str, records_path: str) -> None:
    """Add lineage rows to the version table at ``path``, with the folder that holds the versions' records."""
    cols = [c.strip().split(" ")[0] for c in LINEAGE_SCHEMA.split(",")]
    added = {"records_path": F.lit(records_path), "recorded_at": F.current_timestamp()}
    lineage.withColumns(added).select(*cols).write.mode("append").parquet(path)


def read_lineage(spark: SparkSession, path: str) -> DataFrame:
    """One lineage row per version of the version table: the one recorded last."""
    rows = spark.read.schema(LINEAGE_SCHEMA).parquet(path)
    others = [c for c in rows.columns if c not in ("collection_id", "version")]
    last = rows.groupBy("collection_id", "version").agg(F.max_by(F.struct(*others), F.struct("recorded_at", "records_path")).alias("r"))
    return last.select("collection_id", "version", "r.*").select(*rows.columns)


def latest_versions(snapshots: DataFrame) -> DataFrame:
    """Newest raw version per collection and the newest mapped version made from it.

    No fallback: when the newest raw version was never mapped, mapped_version
    is null even if an older raw version was.
    """
    raw = (
        snapshots.filter(F.col("stage") == "vernacular_metadata")
        .groupBy("collection_id")
        .agg(F.max("version").alias("raw_version"))
    )
    mapped = (
        snapshots.filter(F.col("stage") == "mapped_metadata")
        .select("collection_id", F.col("parent_version").alias("raw_version"), "version")
        .join(raw, ["collection_id", "raw_version"], "left_semi")
        .groupBy("collection_id", "raw_version")
        .agg(F.max("version").alias("mapped_version"))
    )
    return raw.join(mapped, ["collection_id", "raw_version"], "left").select(
        "collection_id", "raw_version", "mapped_version"
    )


def snapshot_content_stage(records: DataFrame, stamp: str) -> tuple[DataFrame, DataFrame]:
    """Records of each collection's greatest version, re-labelled as a content-stage child.

    Returns (records with the new version and parent_version, one lineage
    row per collection with its row and page counts).
    """
    latest = records.groupBy("collection_id").agg(F.max("version").alias("parent_version"))
    rows = records.join(
        latest.withColumnRenamed("parent_version", "version"), ["collection_id", "version"], "left_semi"
    )
    new_version = child_version(F.col("parent_version"), "with_content_urls", stamp)
    staged = (
        rows.withColumnRenamed("version", "parent_version")
        .withColumn("version", new_version)
    )
    lineage = staged.groupBy("collection_id", "version", "parent_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("page_no").cast("bigint").alias("pages"),
    ).withColumn("stage", F.lit("with_content_urls"))
    return staged, lineage



def ancestors_at(snapshots: DataFrame, stage: str) -> DataFrame:
    """For every stored version, the version of ``stage`` that it was made from, itself included.

    Walks the parents of all versions together, one join per stage of the
    chain.  Returns collection_id, version and ancestor; versions whose chain
    has no such stage, or breaks off before it, are absent.
    """
    known = snapshots.select("collection_id", "version", "stage", "parent_version").dropDuplicates(["collection_id", "version"])
    parents = known.select("collection_id", F.col("version").alias("at"), F.col("stage").alias("at_stage"), F.col("parent_version").alias("up"))
    walk = known.select("collection_id", "version", F.col("version").alias("at"))
    found = []
    for _ in STAGES:
        here = walk.join(parents, ["collection_id", "at"])
        found.append(here.filter(F.col("at_stage") == stage).select("collection_id", "version", F.col("at").alias("ancestor")))
        walk = here.filter((F.col("at_stage") != stage) & F.col("up").isNotNull()).select("collection_id", "version", F.col("up").alias("at"))
    return reduce(DataFrame.union, found)
