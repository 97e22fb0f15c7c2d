"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchkit.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Every step hangs the neighbours of a node on the smallest of them, first
    the larger neighbours and then the smaller ones, until each component is a
    star. Long chains shrink geometrically, and no step gathers the neighbours
    of a node in one place: minima are combined before the shuffle and joined
    back. Links of a node to itself count for nothing.
    """
    stars = written(_downward(links), "links")
    before = None
    while before != (state := _state(stars)):
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("a"), F.least("least", "node").alias("b")))
        large = _downward(large)
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("a"),
            F.col("least").alias("b"))
        stars = written(_downward(small), "links")
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                        F.least("a", "b").alias("low")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())
