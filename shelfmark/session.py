"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_CHECKPOINT_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "shelfmark", **conf: str) -> SparkSession:
    """Return a session with the settings the operators assume.

    UTC session time, adaptive execution with skew-join handling, Arrow for
    pandas exchange and no web UI.  Extra settings override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
    }
    if master and master.startswith("local"):
        # In local mode every task runs inside the driver JVM; Spark's 1 GB default is too small.
        defaults["spark.driver.memory"] = "8g"
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _OWN_CHECKPOINT_DIRS:
        return _OWN_CHECKPOINT_DIRS[app]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfmark-")
    sc.setCheckpointDir(os.path.join(path, "checkpoints"))
    _OWN_CHECKPOINT_DIRS[app] = path
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables, under the shared folder."""
    return "/".join([shared_dir(spark), "shelfmark", *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder of its own for one run of ``name``, under the shared folder.

    Two runs never write to the same place, so the result of an earlier run
    stays readable while a later one runs.
    """
    return output_dir(spark, name, uuid.uuid4().hex)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back: computed once, lineage cut."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
