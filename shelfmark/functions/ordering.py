"""Row numbers within groups that stay parallel when one group is huge.

A window partitioned by a hot key puts that whole group in one task.
Instead the rows are range-partitioned and sorted on (group, order), so a
large group spans many partitions.  ``monotonically_increasing_id`` then
encodes (partition, position in partition).  A per-(partition, group)
count, whose size is bounded by partitions + groups, gives each
partition's starting offset within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import run_dir, stored

_LOCAL_BITS = 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_number_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    name: str = "row_no",
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group by ``order_cols``.

    ``group_cols`` may be empty for one global numbering.  Rows equal in all
    order columns get distinct, arbitrary positions among themselves.
    """
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [_as_col(c) for c in order_cols]
    # Sorting again may cut the partitions elsewhere, so both uses below read one stored copy.
    ordered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    ordered = stored(ordered, run_dir(df.sparkSession, "row_numbers"))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ordered = ordered.withColumn("_part", part).withColumn("_local", local)
    blocks = ordered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    running = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    blocks = blocks.withColumnsRenamed(renamed).withColumnRenamed("_part", "_bpart")
    cond = [F.col("_part") == F.col("_bpart")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    joined = ordered.join(blocks, cond, "left")
    return joined.withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)).cast("bigint")
    ).drop("_mid", "_part", "_bpart", "_local", "_first", "_before", *renamed.values())
