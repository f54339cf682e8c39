"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbook.llm.common import cut


def _towards_least(edges: DataFrame, below: bool) -> DataFrame:
    """Link each node's neighbours (those below it, or those above it) to its least one."""
    pairs = edges if below else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    linked = pairs.join(least, "a")
    if below:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Neighbours are linked to the least node near them, in turn above and below each node,
    until every node has one edge, to its component.  That takes a number of steps in the
    order of the logarithm of the largest component's width.  Repeated edges, loops and
    both directions are allowed; no edges give no rows.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = cut(_towards_least(_towards_least(edges, below=False), below=True))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
