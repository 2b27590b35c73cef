"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node of ``links`` (``a, b``) can reach: ``node, component``.

    A component's smallest node itself has no row.

    Each round moves every node's larger neighbours, then its smaller ones, to the
    smallest node next to it, until each component is a star. Rounds grow with the
    logarithm of a component's width, and no node's links meet in one place.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.where("low < a").select("a", F.col("low").alias("b"))
        pairs = stored(larger.unionByName(own).distinct())
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        moved = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        pairs = stored(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
