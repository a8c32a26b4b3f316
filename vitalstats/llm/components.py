"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each round hangs the neighbours of every node under the smallest of them, first
    the larger ones, then the smaller ones. The number of rounds grows with the
    logarithm of the longest chain. No neighbourhood is ever gathered: each round joins
    links with one minimum per node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .filter("high != low").distinct(), "components")
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        edges = (both.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        joined = edges.join(least, "high")
        edges = stored(joined.select("high", "least")
                       .union(joined.filter("low != least").select("low", "least"))
                       .toDF("high", "low").distinct(), "components")
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())
