"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` (equal, comparable types, never
    null); the result has ``node`` and ``root``, one row per linked node but
    for the roots themselves.

    Every pass hangs each node's larger neighbours, then its smaller ones, on
    the smallest of them, until all nodes of a component hang on its minimum.
    The number of passes grows with the logarithm of the longest chain.  Minima
    come from aggregations that combine before the shuffle, so a node with
    millions of neighbours is no group in one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free digest: equal for two passes only when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
