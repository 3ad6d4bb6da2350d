from pyspark.sql import functions as F

from shelfmark.functions.ordering import row_number_within


def test_numbers_stay_right_over_many_partitions(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        rows = spark.range(1_000_000).select(
            F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("g"), F.xxhash64("id").alias("h"),
            F.repeat(F.col("id").cast("string"), 4).alias("more"))
        found = row_number_within(rows, ["g"], ["h"]).groupBy("g").agg(
            F.count("row_no").alias("n"), F.countDistinct("row_no").alias("d"), F.max("row_no").alias("top"), F.min("row_no").alias("low"))
        assert all(r.n == r.d == r.top and r.low == 1 for r in found.collect())
        assert found.agg(F.sum("n")).first()[0] == 1_000_000
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
