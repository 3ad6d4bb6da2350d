"""Folder trees of any depth, and records whose parents run in a circle."""

from __future__ import annotations

from shelfmark.operators.structure import components_without_top, flatten_hierarchy

SCHEMA = "id string, parent_id string, kind string, pos int, collection_id bigint"


def test_deep_tree_is_placed_whole(spark):
    chain = [(f"r{i}", f"r{i - 1}" if i else "folder", "File", 0, 1) for i in range(71)]
    circle = [("x", "y", "File", 0, 1), ("y", "x", "File", 0, 1)]
    nodes = spark.createDataFrame([("folder", None, "Folder", 0, 1), *chain, *circle], SCHEMA)
    placed = flatten_hierarchy(nodes)
    found = {r.component_id: (r.top_id, r.position, r.depth) for r in placed.collect()}
    assert found == {f"r{i}": ("r0", i - 1, i) for i in range(1, 71)}
    assert {r.id for r in components_without_top(nodes, placed).collect()} == {"x", "y"}


def test_no_components(spark):
    nodes = spark.createDataFrame([("a", None, "File", 0, 1)], SCHEMA)
    assert flatten_hierarchy(nodes).collect() == []
