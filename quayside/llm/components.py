"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.stages import staged


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(lowest.withColumnRenamed("m", "b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that isn't its component's smallest.

    ``edges`` has long columns ``a`` and ``b``; order, repeats and loops don't
    matter. Rounds end when every edge leads to the smallest node of its
    component; their number grows with the logarithm of the longest path. No
    round gathers a node's neighbours in one place.
    """
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    seen = _digest(now)
    while seen[0]:
        now = staged(_stars(now), "edges")
        before, seen = seen, _digest(now)
        if before == seen:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
