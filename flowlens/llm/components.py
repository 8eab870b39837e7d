"""Connected components of a large edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import discard, stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each row's ``far`` end to the smallest neighbour of its ``near`` end, or to that end."""
    smallest = edges.groupBy(F.col("near").alias("node")).agg(F.min("far").alias("low"))
    return edges.join(smallest, F.col("near") == F.col("node")).select(
        "near", "far", F.least("near", "low").alias("low"))


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node
    it knows, until the edges are stars.  Rounds grow with the logarithm of the longest path.
    Every round is written to shared storage, so that a lost executor costs a re-read, and replaces
    the one before.  Minima
    are combined before the shuffle and joined back, so a hub's edges needn't meet in one task.
    """
    spark = edges.sparkSession
    current = stored(spark, edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("near"), F.least(a, b).alias("far")).distinct(), "edges")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("far").alias("near"),
                                                  F.col("near").alias("far")))
        large = _toward_smallest(both).where(F.col("far") > F.col("near")).select(
            F.col("far").alias("near"), F.col("low").alias("far")).distinct()
        large = stored(spark, large, "edges")
        small = _toward_smallest(large)
        earlier, current = current, stored(spark, small.select(F.col("far").alias("near"), F.col("low").alias("far"))
                         .unionByName(small.select("near", F.col("low").alias("far")))
                         .where(F.col("near") != F.col("far")).distinct(), "edges")
        discard(earlier, large)
        # An order-free digest of the edge set: unchanged edges are the fixed point.
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("near", "far")),
                            F.sum(F.xxhash64("far", "near") % 1000003)).first()
        if state == before or state[0] == 0:
            break
        before = state
    return current.select(F.col("near").alias("node"), F.col("far").alias("component")).unionByName(
        current.select(F.col("far").alias("node"), F.col("far").alias("component")).distinct())
