"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Returns ``node, component`` for each node that has an edge to another
    one; nulls and loops are ignored. Each round links all neighbours of a
    node to the smallest of them and then replaces every parent by its own
    parent, so paths shorten by half or more; rounds go on until all nodes
    point at a root. Only two totals per round reach the driver.
    """
    pairs = (edges.dropna(subset=["a", "b"]).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .filter("node <> parent").distinct())
    pairs = stored(pairs, "edges")
    while True:
        lowest = stored(pairs.groupBy("node").agg(F.min("parent").alias("root")), "roots")
        linked = pairs.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("root").alias("parent")),
                              F.struct(F.col("parent").alias("node"), F.col("root").alias("parent")))).alias("e"))
        linked = linked.select("e.*").filter("node <> parent").distinct()
        above = lowest.select(F.col("node").alias("parent"), F.col("root").alias("upper"))
        pairs = stored(linked.join(above, "parent", "left")
                       .select("node", F.coalesce("upper", "parent").alias("parent")).distinct(), "edges")
        if _totals(pairs, "parent") == _totals(lowest, "root"):
            break
    roots = pairs.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return pairs.select("node", F.col("parent").alias("component")).unionByName(roots)


def _totals(frame: DataFrame, parent: str) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("node", parent).cast("decimal(38,0)"))).first())
