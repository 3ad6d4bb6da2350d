"""Complex objects: folder trees, component records, child lists and pages.

Sibling order and page numbering use the range-partitioned row numbering
of ``functions.ordering``, so a parent with a very large number of
children, or a collection with most of the records, is numbered by many
tasks rather than one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import first_item
from shelfmark.functions.ordering import row_number_within
from shelfmark.session import run_dir, stored

FOLDER_KINDS = ["Organization", "Folder"]


def paginate_records(records: DataFrame, size: int = 100, by: str = "collection_id", order: list[str] | None = None) -> DataFrame:
    """Number each group's rows in order and cut them into pages of ``size``."""
    order = order or ["harvest_id", "mapped_at"]
    numbered = row_number_within(records, [by], order, "row_no")
    return numbered.withColumns(
        {
            "page": F.floor((F.col("row_no") - 1) / size).cast("bigint"),
            "slot": ((F.col("row_no") - 1) % size).cast("int"),
        }
    )


def current_rows(records: DataFrame) -> DataFrame:
    """Exact repeats once; per harvest_id the row with the latest mapped_at, then greatest title."""
    cols = [c for c in records.columns if c != "harvest_id"]
    best = F.max(F.struct(F.col("mapped_at").alias("_m"), F.col("title").alias("_t"), *[F.col(c) for c in cols]))
    return records.groupBy("harvest_id").agg(best.alias("_b")).select("harvest_id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def _child_links(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    parents = rows.select(
        F.col("harvest_id").alias("parent_harvest_id"),
        F.col("collection_id").alias("_pc"), F.col("version").alias("_pv"), F.col("local_id").alias("_pl"),
    )
    children = rows.filter(F.col("parent_id").isNotNull())
    cond = (
        (F.col("collection_id") == F.col("_pc")) & (F.col("version") == F.col("_pv")) & (F.col("parent_id") == F.col("_pl"))
    )
    linked = children.join(parents, cond, "left")
    return linked.filter(F.col("parent_harvest_id").isNotNull()).drop("_pc", "_pv", "_pl"), linked.filter(
        F.col("parent_harvest_id").isNull()
    ).drop("_pc", "_pv", "_pl")


def nest_children(records: DataFrame) -> DataFrame:
    """One row per (parent, child) with the child's position, order and first title.

    child_order ranks siblings by pos (nulls last), then harvest_id.
    """
    rows = current_rows(records)
    linked, _ = _child_links(rows)
    ranked = row_number_within(
        linked, ["parent_harvest_id"], [F.col("pos").asc_nulls_last(), F.col("harvest_id").asc()], "child_order"
    )
    return ranked.select(
        "parent_harvest_id",
        F.col("harvest_id").alias("child_harvest_id"),
        F.col("pos").alias("child_pos"),
        F.col("child_order").cast("int"),
        first_item("title").alias("child_title"),
    )


def merge_component_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parents with their ordered children; a parent without a thumbnail takes the first child's.

    Returns (one row per non-child record with ``children`` and
    ``thumbnail_url`` added, orphan children counted per collection).
    """
    rows = current_rows(records)
    linked, orphans = _child_links(rows)
    kids = linked.groupBy("parent_harvest_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos").isNull().alias("_pn"), F.col("pos").alias("_p"), F.col("harvest_id").alias("_h"),
                    F.col("thumbnail_source.url").alias("_t"),
                )
            )
        ).alias("_kids")
    )
    parents = rows.filter(F.col("parent_id").isNull())
    merged = parents.join(kids, F.col("harvest_id") == F.col("parent_harvest_id"), "left")
    first_thumb = F.get(F.filter(F.col("_kids"), lambda k: k["_t"].isNotNull()), 0)["_t"]
    merged = merged.withColumns(
        {
            "children": F.transform(F.col("_kids"), lambda k: k["_h"]),
            "thumbnail_url": F.coalesce(F.col("thumbnail_source.url"), first_thumb),
        }
    ).drop("parent_harvest_id", "_kids")
    orphan_counts = orphans.groupBy("collection_id").agg(F.count(F.lit(1)).cast("bigint").alias("orphans"))
    return merged, orphan_counts


def _tops_and_components(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Non-folders under a folder or nothing, and non-folders under a non-folder."""
    n = nodes.select("id", "parent_id", "kind", "pos", "collection_id")
    is_folder = F.col("kind").isin(*FOLDER_KINDS)
    ids = n.select(F.col("id").alias("_pid"), is_folder.alias("_pfolder"))
    tagged = n.join(ids, F.col("parent_id") == F.col("_pid"), "left").withColumn(
        "_parent_folder", F.col("parent_id").isNull() | F.col("_pid").isNull() | F.col("_pfolder")
    )
    non_folder = tagged.filter(~is_folder)
    return non_folder.filter("_parent_folder").select("id"), non_folder.filter("not _parent_folder").select(
        "id", "parent_id", "pos", "collection_id"
    )


def components_without_top(nodes: DataFrame, placed: DataFrame) -> DataFrame:
    """Component records that ``flatten_hierarchy`` did not place: their line of parents runs in a circle."""
    _, components = _tops_and_components(nodes)
    found = placed.select(F.col("component_id").alias("id"))
    return components.select("id", "parent_id", "collection_id").join(found, "id", "left_anti")


def flatten_hierarchy(nodes: DataFrame) -> DataFrame:
    """Assign every component record to its top record, in a fixed order.

    Folders are Organization and Folder nodes (and parent ids missing from
    the table).  A top record is a non-folder whose parent is a folder or
    none; a component is a non-folder under a non-folder.  A record's
    components are its children by (pos, id), then each child's components
    in the same way.  The tree is walked one level per iteration with a
    join, however deep it is, and every level is stored; each component
    carries its path of sibling ranks, which becomes the sort key of its
    position.  A record never appears below itself.
    """
    folder = run_dir(nodes.sparkSession, "hierarchy")
    tops, components = _tops_and_components(nodes)
    ranked = row_number_within(components, ["parent_id"], [F.col("pos").asc_nulls_last(), F.col("id").asc()], "_rank")
    ranked = stored(ranked, f"{folder}/ranked")
    level = tops.select(
        F.col("id").alias("_nid"), F.col("id").alias("top_id"), F.array().cast("array<bigint>").alias("path"),
        F.array("id").alias("_line"),
    )
    levels: list[DataFrame] = []
    while True:
        below = ranked.join(level, F.col("parent_id") == F.col("_nid")).filter(~F.array_contains("_line", F.col("id")))
        below = below.select(
            F.col("id").alias("_nid"), "top_id", F.concat("path", F.array("_rank")).alias("path"),
            F.concat("_line", F.array("id")).alias("_line"), "collection_id",
        )
        below = stored(below, f"{folder}/level{len(levels)}")
        levels.append(below)
        if below.isEmpty():
            break
        level = below.drop("collection_id")
    found = reduce(DataFrame.union, levels).drop("_line")
    depth = F.size("path")
    key = F.flatten(
        F.transform(
            F.col("path"),
            lambda r, i: F.array(F.when(i == depth - 1, F.lit(0)).otherwise(F.lit(1)).cast("bigint"), r),
        )
    )
    keyed = found.withColumns({"_key": key, "depth": depth.cast("int")})
    positioned = row_number_within(keyed, ["top_id"], ["_key"], "_position")
    return positioned.select(
        F.col("_nid").alias("component_id"), "top_id", "collection_id",
        (F.col("_position") - 1).cast("int").alias("position"), "depth",
    )
