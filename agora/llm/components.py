"""Connected components of a graph given as an edge table, without bringing it to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for each end of an edge ``(a, b)``.

    Every node is tied to the smallest of its neighbours, in turn for its larger and its
    smaller ones, until each component is a star around its smallest node.  A node's
    neighbours are never gathered: the smallest is an aggregate that is joined back.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return (df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = cut_lineage(pairs(edges))
    before, after = None, state(now)
    while after != before:
        both = now.union(now.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = pairs(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        now = cut_lineage(pairs(small))
        before, after = after, state(now)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
