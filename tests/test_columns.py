"""Global positions over several partitions and files."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.functions.columns import global_position


def test_positions_are_dense_with_a_wide_column(spark):
    rows = spark.range(3_000_000, numPartitions=16).select(
        F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("wide"))
    found = global_position(rows, [F.asc("k")])
    state = found.agg(F.count("*"), F.count_distinct("position"), F.min("position"),
                      F.max("position")).first()
    assert tuple(state) == (3_000_000, 3_000_000, 1, 3_000_000)
