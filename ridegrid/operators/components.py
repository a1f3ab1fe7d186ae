"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component is named by its least node.

    Each round points every node to its least neighbour, follows the pointers to
    their ends and merges each tree into one node. Pointers double their reach
    each time, so long chains take few steps.
    """
    links = links.where("a != b")
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    found = None
    while not links.isEmpty():
        trees = stored(links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")))
        while True:
            up = trees.select(F.col("node").alias("root"), F.col("root").alias("next"))
            further = stored(trees.join(up, "root").select("node", "root", "next"))
            trees = further.select("node", F.col("next").alias("root"))
            if further.where("root != next").isEmpty():
                break
        if found is None:
            found = trees.withColumnRenamed("root", "component")
        else:
            merged = trees.toDF("component", "root")
            found = found.join(merged, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        ends = links.join(trees.toDF("a", "root_a"), "a").join(trees.toDF("b", "root_b"), "b").where("root_a != root_b")
        links = stored(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    return found if found is not None else links.toDF("node", "component")
