"""A table of current source records, kept up to date while harvested OAI-PMH pages arrive.

The table holds the newest state of every record, deletions included, in a
fixed number of folders that share out the collections.  Each batch of pages
is reduced to the newest state per record, merged with the stored states of
the folders it touches, and only those are replaced.  The newest of two states is the same
whatever order they come in, so applying a batch again after a failure
changes nothing, and late or repeated pages do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.versions import read_partitioned, write_partitioned
from shelfmark.session import run_dir, stored
from shelfmark.sources.oai import parse_oai_records

STATE_SCHEMA = (
    "collection_id bigint, local_id string, version string, datestamp string, page_no int, record_pos int, "
    "deleted boolean, title array<string>"
)
STATE_COLUMNS = [c.split()[0] for c in STATE_SCHEMA.split(", ")]
FOLDERS = 64
_ORDER = ["version", "datestamp", "page_no", "record_pos"]


def newest_states(states: DataFrame) -> DataFrame:
    """Per record (collection_id, local_id), the state with the greatest version, datestamp, page and place in it."""
    newest = states.groupBy("collection_id", "local_id").agg(F.max(F.struct(*_ORDER, "deleted", "title")).alias("s"))
    return newest.select("collection_id", "local_id", "s.*").select(*STATE_COLUMNS)


def _folder() -> Column:
    return F.pmod(F.xxhash64("collection_id"), F.lit(FOLDERS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def merge_pages(pages: DataFrame, table: str) -> None:
    """Bring the states stored at ``table`` up to date with a batch of pages."""
    spark = pages.sparkSession
    parsed = parse_oai_records(pages, ["title"], keep_deleted=True).filter("local_id <> ''")
    changes = stored(newest_states(parsed.select(*STATE_COLUMNS)), run_dir(spark, "oai_changes"))
    if changes.isEmpty():
        return
    if _exists(spark, table):
        touched = [r[0] for r in changes.select(_folder()).distinct().collect()]
        before = read_partitioned(spark, table, f"{STATE_SCHEMA}, folder int").filter(F.col("folder").isin(touched)).drop("folder")
        changes = stored(newest_states(changes.unionByName(before)), run_dir(spark, "oai_changes"))
    write_partitioned(changes.withColumn("folder", _folder()), table, ["folder"], spread="local_id")


def sync_records(spark: SparkSession, pages: str, folder: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Start following the page files at ``pages`` (a Parquet file, folder or pattern) into the table ``folder``/records.

    Works through all files that are there, then stops; started again with the same
    ``folder``, it goes on with the files that have come since.
    """
    schema = spark.read.parquet(pages).schema
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pages)
    return (
        arriving.writeStream.foreachBatch(lambda batch, _: merge_pages(batch, f"{folder}/records"))
        .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    )


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the source holds now: collection_id, local_id, version, datestamp, title."""
    columns = ["collection_id", "local_id", "version", "datestamp", "title"]
    if not _exists(spark, f"{folder}/records"):
        return spark.createDataFrame([], STATE_SCHEMA).select(*columns)
    return read_partitioned(spark, f"{folder}/records", STATE_SCHEMA).filter("not deleted").select(*columns)
