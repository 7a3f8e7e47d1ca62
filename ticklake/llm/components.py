"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.batches import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``(a, b)``; a component is named
    by its smallest node.

    Union-find as alternating star contractions: every node hands its larger, then
    its smaller neighbours to the smallest node it knows, until only stars are left.
    A pass costs a few shuffles of the edges, and the number of passes grows with
    the logarithm of the graph. Nothing is collected.
    """
    edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                   .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.filter("other > node").join(nearest, "node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        # Here every neighbour is smaller than its node.
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(nearest, "high")
                 .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                 .filter("low != high").distinct())
        smaller = stored(small, "edges")
        discard(edges)
        edges = smaller
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
