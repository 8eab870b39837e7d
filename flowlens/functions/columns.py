"""Reusable column expressions and small DataFrame helpers.

Everything here is a built-in Spark expression so that it stays inside whole-stage code
generation; nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import stored


def nan_to_zero(col: Column | str) -> Column:
    """Double value with both NULL and NaN replaced by 0."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def parse_double_text(text: Column) -> Column:
    """Parse text as a double; empty or unparsable text gives NULL."""
    return F.when(text == "", F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def parse_integer_text(text: Column, data_type: T.DataType) -> Column:
    """Parse integer text, also accepting decimals with a zero fraction such as ``443.0``.

    Empty text, a non-zero fraction, or a value out of range gives NULL.  ``text`` should be
    a column reference: it is used a few times.
    """
    as_double = text.try_cast("double")
    whole = F.when((F.abs(as_double) < F.lit(9.0e18)) & (as_double == F.floor(as_double)),
                   as_double.cast("bigint"))
    value = F.coalesce(text.try_cast("bigint"), whole)
    return value.try_cast(data_type)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a dense 1-based position in the given global order, without a single-task window.

    The rows are range-partitioned and sorted by ``order``; each row then gets
    ``monotonically_increasing_id`` (partition index in the high bits, row index within the
    partition in the low bits).  The numbered rows are stored once: counts and positions must
    come from the same partitions, which two evaluations of a range partitioning needn't give.
    Per-partition counts (one row per partition) are summed up in a tiny window and broadcast.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    tagged = stored(df.sparkSession, tagged, "positions")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_mid", "_part", "_local", "_offset"))
