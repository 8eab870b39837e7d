"""Distance between the feature values of known and new flows.

The distance is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov): 0 where
they are equal, 1 where they don't overlap.  Cumulative counts need an order over all values of a feature,
which may be as many as there are flows.  So values are first counted, then cut into stretches by a fixed
monotone function; a small table of stretch totals says what lies before each, and every stretch is summed
up on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import stored

GROUP = ["application_name", "feature"]
#: Stretches for each unit of a value's logarithm: values in one differ by less than 2 %.
STRETCHES = 64


def feature_drift(spark: SparkSession, flows: DataFrame, features: list[str]) -> DataFrame:
    """One row per application with flows on both sides, and feature.

    ``flows`` hold ``application_name``, ``known`` (boolean) and the features.  Returns both numbers of
    flows, the shares of missing values (NULL or NaN, compared as 0) and ``distance``.
    """
    value = F.col("one.value")
    each = flows.select("application_name", "known", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
        for name in features])).alias("one"))
    sides = {"known": F.col("known"), "new": ~F.col("known")}
    counts = each.select("application_name", "known", "one.feature", F.nanvl(
        F.coalesce(value, F.lit(0.0)), F.lit(0.0)).alias("value"),
        (value.isNull() | F.isnan(value)).alias("missing")).groupBy(*GROUP, "value").agg(
        *[F.count_if(side).alias(name) for name, side in sides.items()],
        *[F.count_if(side & F.col("missing")).alias(f"{name}_missing") for name, side in sides.items()])
    counts = stored(spark, counts.withColumn("stretch", F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * STRETCHES)), "value-counts")

    earlier = Window.partitionBy(*GROUP).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy(*GROUP, "stretch").agg(F.sum("known").alias("k"), F.sum("new").alias("n")).select(
        *GROUP, "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "kn"])
    totals = counts.groupBy(*GROUP).agg(
        F.sum("known").alias("known_flows"), F.sum("new").alias("new_flows"),
        *[F.sum(f"{name}_missing").alias(f"{name}_missing") for name in sides]).where(
        "known_flows > 0 AND new_flows > 0")

    up_to = Window.partitionBy(*GROUP, "stretch").orderBy("value")
    gaps = counts.drop("known_missing", "new_missing").join(before, [*GROUP, "stretch"]).join(
        totals.select(*GROUP, "known_flows", "new_flows"), GROUP).withColumn("gap", F.abs(
            (F.col("k_before") + F.sum("known").over(up_to)) / F.col("known_flows")
            - (F.col("n_before") + F.sum("new").over(up_to)) / F.col("new_flows")))
    return totals.join(gaps.groupBy(*GROUP).agg(F.max("gap").alias("distance")), GROUP).select(
        *GROUP, "known_flows", "new_flows", (F.col("known_missing") / F.col("known_flows")).alias("known_missing"),
        (F.col("new_missing") / F.col("new_flows")).alias("new_missing"), "distance")
