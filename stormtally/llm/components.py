"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``links`` (a, b); the root is a node of the same component.

    In each round every node joins its smallest neighbour if that is smaller than
    itself, and the links are redrawn between what the nodes have joined.  Only
    local minima remain, so the graph shrinks until no link is left.  Every round
    is one written table per step; the driver sees none but its row count.
    """
    links = stored(links.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    roots = None
    while links.limit(1).count():
        joined = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "joined")
        # Chains of joins are shortened once: a node's choice is followed by one more step.
        further = joined.withColumnsRenamed({"node": "next", "root": "next_root"})
        joined = joined.join(further, F.col("root") == F.col("next"), "left").select(
            "node", F.coalesce("next_root", "root").alias("root"))
        if roots is None:
            seeds = links.select(F.col("a").alias("node")).distinct().join(joined, "node", "left_anti")
            roots = stored(joined.unionByName(seeds.withColumn("root", F.col("node"))), "roots")
        else:
            moved = joined.withColumnsRenamed({"node": "old", "root": "new"})
            roots = stored(roots.join(moved, F.col("root") == F.col("old"), "left").select(
                "node", F.coalesce("new", "root").alias("root")), "roots")
        for end in ("a", "b"):
            moved = joined.withColumnsRenamed({"node": "old", "root": "new"})
            links = links.join(moved, F.col(end) == F.col("old"), "left").withColumn(
                end, F.coalesce("new", end)).select("a", "b")
        links = stored(links.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    if roots is None:
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
