"""How many rows go to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_A_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python at most ``TEXTS_A_BATCH`` at a time.

    Spark's default of 10,000 rows suits numbers; of long texts, that many fill
    the memory of an executor outside its heap several times over.
    """
    rows = int(spark.conf.get(_ROWS))
    if not 0 < rows <= TEXTS_A_BATCH:
        spark.conf.set(_ROWS, str(TEXTS_A_BATCH))
