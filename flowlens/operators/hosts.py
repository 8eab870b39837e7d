"""Host fan-out / fan-in degrees and the reports built on them.

Degrees are exact distinct counts over all flows.  Every distinct count is written as two
aggregations: first the distinct (address, peer) pairs, which shuffle on the pair and so spread
a hot address over many tasks, then a per-address count that is combined map-side before its
shuffle.  A single address that appears in a third of all flows therefore never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fan_out(flows: DataFrame) -> DataFrame:
    """``ip_src, fan_out``: distinct non-NULL destinations per non-NULL source, over all flows."""
    pairs = flows.where(F.col("ip_src").isNotNull()).select("ip_src", "ip_dst").distinct()
    return pairs.groupBy("ip_src").agg(F.count("ip_dst").alias("fan_out"))


def fan_in(flows: DataFrame) -> DataFrame:
    """``ip_dst, fan_in``: distinct non-NULL sources per non-NULL destination, over all flows."""
    pairs = flows.where(F.col("ip_dst").isNotNull()).select("ip_src", "ip_dst").distinct()
    return pairs.groupBy("ip_dst").agg(F.count("ip_src").alias("fan_in"))


def with_fan(flows: DataFrame, degrees_from: DataFrame | None = None) -> DataFrame:
    """Add ``fan_out_src`` and ``fan_in_dst`` to every flow; a NULL or unseen address gives 0.

    Degrees are computed over ``degrees_from`` (default: the flows themselves), across all
    applications and all time.  The row count is unchanged.  Degree tables grow with the number
    of addresses, so no broadcast is forced: adaptive execution measures the materialised degree
    table and broadcasts it only when it is small, else keeps the shuffle join and splits the
    partition of a hot destination (skew join).
    """
    # A flow without both addresses counts for neither degree; without it, both use the same distinct pairs.
    base = (flows if degrees_from is None else degrees_from).where("ip_src IS NOT NULL AND ip_dst IS NOT NULL")
    out_deg = fan_out(base).withColumnRenamed("fan_out", "fan_out_src")
    in_deg = fan_in(base).withColumnRenamed("fan_in", "fan_in_dst")
    return (flows.join(out_deg, "ip_src", "left").join(in_deg, "ip_dst", "left")
            .withColumn("fan_out_src", F.coalesce(F.col("fan_out_src"), F.lit(0)).cast("bigint"))
            .withColumn("fan_in_dst", F.coalesce(F.col("fan_in_dst"), F.lit(0)).cast("bigint"))
            .select(*flows.columns, "fan_out_src", "fan_in_dst"))


def fan_ranges(flows_with_fan: DataFrame) -> DataFrame:
    """One row: the smallest and largest fan-out and fan-in carried by flows."""
    return flows_with_fan.agg(
        F.min("fan_out_src").alias("min_fan_out_src"),
        F.max("fan_out_src").alias("max_fan_out_src"),
        F.min("fan_in_dst").alias("min_fan_in_dst"),
        F.max("fan_in_dst").alias("max_fan_in_dst"),
    )


def _roles(flows: DataFrame) -> DataFrame:
    """Each flow seen from both ends: (address, outgoing flag, peer)."""
    out_side = flows.where(F.col("ip_src").isNotNull()).select(
        F.col("ip_src").alias("address"), F.lit(True).alias("outgoing"),
        F.col("ip_dst").alias("peer"))
    in_side = flows.where(F.col("ip_dst").isNotNull()).select(
        F.col("ip_dst").alias("address"), F.lit(False).alias("outgoing"),
        F.col("ip_src").alias("peer"))
    return out_side.unionByName(in_side)


def host_degrees(flows: DataFrame) -> DataFrame:
    """One profile per address: distinct peers and flow counts in each direction.

    Pairs are first counted per (address, direction, peer), which both removes repeats for the
    distinct counts and keeps the flow counts; the second aggregation is partial-combined.
    """
    pairs = _roles(flows).groupBy("address", "outgoing", "peer").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("address").agg(
        F.count(F.when(F.col("outgoing"), F.col("peer"))).alias("fan_out"),
        F.count(F.when(~F.col("outgoing"), F.col("peer"))).alias("fan_in"),
        F.coalesce(F.sum(F.when(F.col("outgoing"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("flows_out"),
        F.coalesce(F.sum(F.when(~F.col("outgoing"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("flows_in"),
    )


def approx_host_degrees(flows: DataFrame, precision: int = 13) -> DataFrame:
    """Estimated fan-out and fan-in per address with HyperLogLog sketches.

    One pass and no distinct shuffle: sketches are built map-side and merged, so the cost grows
    with the number of addresses, not of pairs.  A sketch lists its peers while they are few and
    grows to at most 2 ** ``precision`` registers, whose standard error is about 1 %.  The address
    set itself is exact, and an address that never has a role gets exactly 0.
    """
    def estimate(role: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
            F.when(role, F.col("peer")), F.lit(precision))), F.lit(0)).cast("bigint")

    return _roles(flows).groupBy("address").agg(
        estimate(F.col("outgoing")).alias("approx_fan_out"),
        estimate(~F.col("outgoing")).alias("approx_fan_in"))


def top_fan_out_sources(flows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sources with the most distinct destinations; ties by address, binary order.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of n rows per partition,
    so the ranking window only ever sees n rows.
    """
    top = fan_out(flows).orderBy(F.desc("fan_out"), F.asc("ip_src")).limit(n)
    w = Window.orderBy(F.desc("fan_out"), F.asc("ip_src"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip_src", "fan_out")


def windowed_fan_out(flows: DataFrame, window_s: int = 300) -> DataFrame:
    """Distinct destinations and flow count per source in epoch-aligned windows of flow start.

    A flow belongs to the window holding its ``first_timestamp``, late rows included.
    """
    start = (F.floor(F.col("first_timestamp") / window_s) * window_s).cast("bigint")
    per_pair = (flows.where(F.col("ip_src").isNotNull() & F.col("first_timestamp").isNotNull())
                .select(F.timestamp_seconds(start).alias("window_start"), "ip_src", "ip_dst")
                .groupBy("window_start", "ip_src", "ip_dst").agg(F.count(F.lit(1)).alias("n")))
    return per_pair.groupBy("window_start", "ip_src").agg(
        F.count("ip_dst").alias("fan_out"), F.sum("n").cast("bigint").alias("flows"))
