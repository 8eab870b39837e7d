"""Application filter, group-size check, exact stratified split and stratified folds.

Sizes are exact and follow the usual stratified-shuffle rule: for an application with ``n``
flows, ``n_test = ceil(test_percent / 100 * n)`` and class ``c`` gets
``floor(n_c * n_train / n)`` training rows, leftover places going to the largest fractional
remainders (ties to the lower label).  Training rows are dealt round-robin into folds class by
class, label 0 first, the count continuing across the class boundary.

Which rows are chosen follows a seeded hash order, ``md5(seed ':' flow_id)`` then ``flow_id``,
so assignments do not depend on partitioning or on the run.  Ranking a whole class in one
window would put the class in one task; instead rows are bucketed by a hash prefix, bucket
counts give running offsets (a table of at most applications x classes x buckets rows), and
each bucket is ranked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.schemas import DEFAULT_FOLDS, DEFAULT_SEED, MODELLED_APPLICATIONS

APP = "application_name"


def filter_applications(flows: DataFrame, apps: list[str] | None = None) -> DataFrame:
    """Flows whose application name is exactly one of ``apps`` (case and spaces count)."""
    return flows.where(F.col(APP).isin(apps or MODELLED_APPLICATIONS))


def application_sizes(spark: SparkSession, flows: DataFrame, apps: list[str] | None = None,
                      min_flows: int = 2) -> DataFrame:
    """One row per modelled application, absent ones included: ``flows`` and ``kept``."""
    names = spark.createDataFrame([(a,) for a in (apps or MODELLED_APPLICATIONS)], f"{APP} string")
    counts = filter_applications(flows, apps).groupBy(APP).agg(F.count(F.lit(1)).alias("flows"))
    return (names.join(counts, APP, "left")
            .select(APP, F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"))
            .withColumn("kept", F.col("flows") >= min_flows))


def kept_flows(spark: SparkSession, flows: DataFrame, apps: list[str] | None = None,
               min_flows: int = 2) -> DataFrame:
    """Flows of modelled applications that have at least ``min_flows`` flows."""
    eligible = application_sizes(spark, flows, apps, min_flows).where("kept").select(APP)
    # One row per modelled application: bounded by the application list.
    return filter_applications(flows, apps).join(F.broadcast(eligible), APP, "left_semi")


def _order_hash(seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("flow_id").cast("string")))


def class_quotas(class_counts: DataFrame, test_percent: int = 20,
                 folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Exact per-class training sizes from ``application_name, label, n_c``.

    Adds ``n``, ``n_train``, ``n_test``, ``train_c`` (training rows of the class) and
    ``fold_offset`` (training rows of lower labels, where round-robin dealing resumes).
    The input has one row per application and class, so the windows here are tiny.
    """
    app_w = Window.partitionBy(APP)
    q = (class_counts
         .withColumn("n", F.sum("n_c").over(app_w))
         .withColumn("n_test", F.expr(f"(n * {test_percent} + 99) div 100"))
         .withColumn("n_train", F.col("n") - F.col("n_test"))
         .withColumn("base", F.expr("(n_c * n_train) div n"))
         .withColumn("remainder", F.expr("(n_c * n_train) % n"))
         .withColumn("leftover", F.col("n_train") - F.sum("base").over(app_w))
         .withColumn("remainder_rank", F.row_number().over(
             app_w.orderBy(F.desc("remainder"), F.asc("label"))))
         .withColumn("train_c", F.col("base") + F.when(
             F.col("remainder_rank") <= F.col("leftover"), 1).otherwise(0)))
    offset_w = app_w.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    return q.withColumn("fold_offset", F.coalesce(F.sum("train_c").over(offset_w), F.lit(0))) \
        .select(APP, "label", "n_c", "n", "n_train", "n_test", "train_c", "fold_offset")


def stratified_split(labelled: DataFrame, test_percent: int = 20, folds: int = DEFAULT_FOLDS,
                     seed: int = DEFAULT_SEED, bucket_hex_digits: int = 3) -> DataFrame:
    """Add ``split`` ('train' / 'test') and ``fold`` (1..folds, NULL for test rows).

    ``labelled`` holds the kept applications' flows with ``flow_id``, ``application_name`` and
    ``label``; every other column is carried along.  ``bucket_hex_digits`` sets how many hash
    buckets (16^digits) a class is ranked in; raise it when one class holds billions of rows.
    """
    h = _order_hash(seed)
    tagged = (labelled.withColumn("_h", h)
              .withColumn("_bucket", F.conv(F.substring("_h", 1, bucket_hex_digits), 16, 10)
                          .cast("int")))
    bucket_counts = tagged.groupBy(APP, "label", "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    class_w = Window.partitionBy(APP, "label")
    offsets = bucket_counts.withColumn(
        "_bucket_offset",
        F.coalesce(F.sum("_nb").over(class_w.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    quotas = class_quotas(
        bucket_counts.groupBy(APP, "label").agg(F.sum("_nb").alias("n_c")), test_percent, folds)
    # Both tables have at most applications x classes x 16^digits rows.
    plan = F.broadcast(offsets.join(quotas, [APP, "label"]).select(
        APP, "label", "_bucket", "_bucket_offset", "train_c", "fold_offset"))
    rank_w = Window.partitionBy(APP, "label", "_bucket").orderBy("_h", "flow_id")
    ranked = (tagged.join(plan, [APP, "label", "_bucket"])
              .withColumn("_rank", F.col("_bucket_offset") + F.row_number().over(rank_w) - 1))
    is_train = F.col("_rank") < F.col("train_c")
    return (ranked
            .withColumn("split", F.when(is_train, "train").otherwise("test"))
            .withColumn("fold", F.when(
                is_train, (F.pmod(F.col("fold_offset") + F.col("_rank"), F.lit(folds)) + 1)
                .cast("int")))
            .drop("_h", "_bucket", "_bucket_offset", "train_c", "fold_offset", "_rank"))


def split_summary(splits: DataFrame) -> DataFrame:
    """Per application: flows, train and test sizes, attacks in each split."""
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    return splits.groupBy(APP).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(train).alias("train_rows"), F.count_if(test).alias("test_rows"),
        F.count_if(train & (F.col("label") == 1)).alias("train_attacks"),
        F.count_if(test & (F.col("label") == 1)).alias("test_attacks"))


def class_distribution(splits: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Rows per class in train, test, and each fold's validation and training parts.

    Per-fold counts are one small aggregate; a fold's training part is the class's training
    total minus its own validation count, so rows are read once.
    """
    base = splits.groupBy(APP, "split", "fold", "label").agg(F.count(F.lit(1)).alias("rows"))
    parts = base.groupBy(APP, "split", "label").agg(F.sum("rows").alias("rows")) \
        .select(APP, F.col("split").alias("part"), F.lit(None).cast("int").alias("fold"),
                "label", "rows")
    val = base.where(F.col("split") == "train").select(
        APP, F.lit("fold_validation").alias("part"), "fold", "label", "rows")
    train_totals = base.where(F.col("split") == "train").groupBy(APP, "label") \
        .agg(F.sum("rows").alias("total"))
    grid = train_totals.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    fold_train = (grid.join(val.select(APP, "fold", "label", F.col("rows").alias("own")),
                            [APP, "fold", "label"], "left")
                  .select(APP, F.lit("fold_train").alias("part"), "fold", "label",
                          (F.col("total") - F.coalesce("own", F.lit(0))).alias("rows"))
                  .where(F.col("rows") > 0))
    return parts.unionByName(val).unionByName(fold_train).select(
        APP, "part", F.col("fold").cast("int"), F.col("label").cast("int"),
        F.col("rows").cast("bigint"))


def split_audit(splits: DataFrame) -> DataFrame:
    """Per application and split: rows, attacks, attack ratio and a no-attack flag."""
    return (splits.groupBy(APP, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("attacks"))
        .withColumn("attack_ratio",
                    F.coalesce(F.try_divide(F.col("attacks").cast("double"), F.col("rows")),
                               F.lit(0.0)))
        .withColumn("no_attacks", F.col("attacks") == 0))


def single_class_fallback(splits: DataFrame) -> DataFrame:
    """Per application: distinct training labels, and that label when there is only one."""
    return (splits.where(F.col("split") == "train").groupBy(APP).agg(
        F.count_distinct("label").cast("int").alias("train_classes"),
        F.min("label").alias("_lo"))
        .select(APP, "train_classes",
                F.when(F.col("train_classes") == 1, F.col("_lo")).cast("int")
                .alias("fallback_label")))
