"""Connected components of an edge table, without gathering any node's edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import durable


def _smallest(edges: DataFrame) -> DataFrame:
    """For each ``u`` the smallest id among itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is the smallest node id reachable.  Each round links larger
    neighbours, then smaller ones, to the smallest neighbour of a node, until
    every node points straight at its component's smallest one; the number of
    rounds grows with the logarithm of the longest path.  A node's neighbours
    are only reduced to a minimum and joined, so hubs need no memory.
    """
    now = durable(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u <> v")
            .distinct()
        )
        low = _smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = durable(small.unionByName(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if found == state:
            break
        state = found
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
