"""Connected components of an undirected graph held as an edge table.

Alternates two star steps until the edges stay as they are.  The first step
links the larger neighbours of each node to the smallest one, the second the
smaller ones, so that each component ends as a star around its smallest node.
A node's smallest neighbour is found with a combining aggregation; no node's
edges are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``least``, the smallest neighbour of ``a`` or ``a`` itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``(a, b)``; ``component`` is the smallest node reachable."""
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        both = stars.union(stars.select("b", "a"))
        larger = _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = _linked_to_least(larger.where("a > b").distinct())
        smaller = down.select(F.col("b").alias("a"), F.col("least").alias("b")).union(down.select("a", F.col("least").alias("b")))
        stars = cut_lineage(smaller.where("a > b").distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
