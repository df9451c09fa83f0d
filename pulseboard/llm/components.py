"""Connected components of a graph given as a table of links.

Every node with a smaller neighbour hooks onto the smallest one, pointers are followed to
the roots, and links between different roots are carried to the next turn. At least half
of the linked roots disappear in each turn. All steps are joins and grouped minima, so
neither the links nor a component ever meet in one task, and each step is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.io import materialize


def follow(parents: DataFrame) -> DataFrame:
    """(node, root) from (node, parent): jump pointers until none changes."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumped = materialize(parents.drop("_moved").join(up, "parent", "left").select(
            "node", F.coalesce("_next", "parent").alias("parent"),
            F.col("_next").isNotNull().alias("_moved")))
        if jumped.where("_moved").isEmpty():
            return jumped.select("node", F.col("parent").alias("root"))
        parents = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose two columns are node ids.

    `component` is the smallest node id that can be reached. Links of a node with itself,
    repeated links and either direction are fine; links with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    labels = None
    while not links.isEmpty():
        roots = follow(links.groupBy("node").agg(F.min("to").alias("parent")))
        hooked = roots.select("node", F.col("root").alias("component"))
        if labels is None:
            labels = hooked
        else:
            moved = roots.select(F.col("node").alias("component"), "root")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component"))
                      .unionByName(hooked.join(labels.select("node"), "node", "left_anti")))
            labels = materialize(labels)
        left = links.join(roots, "node").select(F.col("root").alias("_a"), F.col("to").alias("node"))
        left = left.join(roots, "node", "left").select("_a", F.coalesce("root", "node").alias("_b"))
        links = materialize(left.where("_a != _b").select(
            F.greatest("_a", "_b").alias("node"), F.least("_a", "_b").alias("to")).distinct())
    if labels is None:
        return links.select("node", F.col("to").alias("component"))
    smallest = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(smallest)
