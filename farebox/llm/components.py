"""Connected components of a link table, by alternating star contractions.

Each round links every node's neighbours to the smallest id among them, first
the larger neighbours, then the smaller ones, until nothing changes. The
number of rounds grows with the logarithm of the longest path. Only minimums
are gathered by node, so a node with very many links is never held in one
task; its link rows meet the minimum in a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace links (a > b) by links of the same nodes to the least neighbour."""
    if larger:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    else:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = links.join(least, "u")
    moved = joined.where("v > u" if larger else "v <> m").select(
        F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b")
    )
    if not larger:
        moved = moved.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component_id` (least id reachable) of every node of `links` (columns a, b).

    Links with a null end and links of a node to itself are ignored; nodes
    without any other link have no row.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        state = tuple(row)
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
