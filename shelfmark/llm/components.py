"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every linked node: (node, label), equal labels for connected nodes.

    ``links`` holds pairs ``a``, ``b``.  Each round gives every node its
    neighbour of lowest random rank (or itself) as parent and contracts the
    links to parents, until none is left.  Minima are combined before the
    shuffle, so a node with very many links costs no more than its rows.
    Every round is stored under ``folder``: a lost executor repeats one round.
    """
    def rank(c: str) -> Column:
        return F.struct(F.xxhash64(c, F.lit(17)).alias("rank"), F.col(c).alias("id"))

    current = stored(links.select("a", "b").filter("a <> b").distinct(), f"{folder}/links0")
    rounds: list[DataFrame] = []
    while not current.isEmpty():
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        parents = stored(
            lowest.select(F.col("a").alias("node"), F.least("low", rank("a"))["id"].alias("label")),
            f"{folder}/parents{len(rounds)}",
        )
        rounds.append(parents)
        of_a = parents.select(F.col("node").alias("a"), F.col("label").alias("pa"))
        of_b = parents.select(F.col("node").alias("b"), F.col("label").alias("pb"))
        contracted = (
            current.join(of_a, "a").join(of_b, "b").filter("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()
        )
        current = stored(contracted, f"{folder}/links{len(rounds)}")
    if not rounds:
        return current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = rounds.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return stored(labels, f"{folder}/labels")
