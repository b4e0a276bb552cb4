"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.session import checkpointed


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    The large star moves the neighbours above the node, the small star the
    node itself and those below it.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    around = both.join(lowest, "u")
    if large:
        return around.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    moved = around.select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lowest.select("u", F.col("low").alias("v"))
    return moved.unionByName(own).where("u <> v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: every node of an edge, with the smallest node it is linked to.

    Both columns hold longs.  Edges are only ever moved towards smaller nodes,
    so a node with many neighbours needs no more memory than one with few, and
    the number of steps grows with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest(left, right).cast("long").alias("u"), F.least(left, right).cast("long").alias("v"))
    edges = checkpointed(edges.where("u <> v").distinct())
    before = None
    while True:
        edges = checkpointed(_stars(_stars(edges, large=True), large=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
