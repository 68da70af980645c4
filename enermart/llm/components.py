"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of ``node`` and ``root``, the smallest node of its component, for all nodes of edges ``a``, ``b``.

    Alternates two steps until nothing changes: neighbours above a node move to its smallest
    neighbour, then neighbours below it do.  The edges stay as many as the nodes, and the number
    of rounds grows with the logarithm of the longest path.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.where("a != b").union(pairs.where("a != b").select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a != b").distinct()
        below = above.groupBy("a").agg(F.min("b").alias("least"))
        linked = above.join(below, "a")
        nearer = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(linked.select("a", F.col("least").alias("b")))
        pairs = stored(nearer.where("a != b").distinct())
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select(F.col("b"), F.col("b")).distinct())
