"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); root is the smallest node reachable.

    Alternating star steps: each node first hands its smallest neighbour to its
    larger ones, then joins its smaller neighbours to the smallest of them.  The
    links shrink to stars around the roots in a number of steps that grows with
    the logarithm of the longest path.  An empty graph has no nodes.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = stored(edges.distinct(), job), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", F.col("v").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct(), job)
