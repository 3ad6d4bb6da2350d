"""Stored versions and their lineage, on made-up records."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shelfmark.jobs import harvest, index
from shelfmark.operators import versions

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def folders_below(path: str) -> int:
    return sum(len(names) for _, names, _ in os.walk(path))


def lineage_of(spark, rows):
    return spark.createDataFrame(
        [(c, "mapped_metadata", v, "raw", NOW, n, None) for c, v, n in rows],
        "collection_id long, stage string, version string, parent_version string, created_at timestamp, rows long, pages long",
    )


def test_many_versions_are_stored_as_one_table(spark, tmp_path):
    records = spark.range(3000).select(
        (F.col("id") % 300).alias("collection_id"), F.lit("v1").alias("version"), F.col("id").cast("string").alias("harvest_id")
    )
    back = versions.store_records(records, f"{tmp_path}/records")
    assert back.columns == records.columns and back.exceptAll(records).isEmpty() and back.count() == 3000
    versions.record_lineage(lineage_of(spark, [(c, "v1", 10) for c in range(300)]), f"{tmp_path}/versions", f"{tmp_path}/records")
    assert folders_below(str(tmp_path)) == 2


def test_a_version_recorded_again_replaces_only_itself(spark, tmp_path):
    path = f"{tmp_path}/versions"
    versions.record_lineage(lineage_of(spark, [(1, "a", 5), (2, "a", 6)]), path, "first")
    versions.record_lineage(lineage_of(spark, [(1, "a", 7)]), path, "second")
    found = {(r.collection_id, r.version, r.rows, r.records_path) for r in versions.read_lineage(spark, path).collect()}
    assert found == {(1, "a", 7, "second"), (2, "a", 6, "first")}


def stored_by(job, spark, root, folder, monkeypatch):
    """Rows that a job returns when it stores below ``folder``, and the number of folders it made."""
    for module in (harvest, index):
        monkeypatch.setattr(module, "run_dir", lambda _, name: f"{folder}/{name}")
        monkeypatch.setattr(module, "output_dir", lambda _, name: f"{folder}/{name}")
    return job(spark, root).count(), folders_below(folder)


def test_mapping_jobs_make_no_folder_per_collection(spark, data_dir, tmp_path, monkeypatch):
    for job in (harvest.map_oai_collection, harvest.map_registry_collections, index.merge_component_records):
        rows, folders = stored_by(job, spark, f"{data_dir}/sf0.001", f"{tmp_path}/{job.__name__}", monkeypatch)
        assert rows > 0 and folders < 6
