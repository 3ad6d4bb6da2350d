"""Reading the catalogue tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` (``<root>/<name>.parquet``).

    Column pruning and filters reach the Parquet scan through Catalyst, so
    callers select only what they use.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
