"""Min-max rescaling and multinomial Naive Bayes, fitted for many model groups in one plan.

A model group is an application and a task: task 0 is the holdout model (all training rows),
task f >= 1 the cross-validation model that leaves fold f out.  Nothing is fitted per row:
per-fold minima, maxima, class counts and feature sums are one aggregation over the training
rows (combined map-side), and each task's parameters are derived from those few rows.  Since
rescaling is affine, a class's sum of rescaled values is ``(sum z - n * lo) / range``, so rows
are read once for all tasks.

Formulas, with ``d`` slots, ``S_cj`` the sum of rescaled slot j over class c:
``log_prior_c = ln(n_c / n)`` (unsmoothed), ``log_theta_cj = ln((S_cj + 1) / (sum_j S_cj + d))``,
prediction ``argmax_c log_prior_c + sum_j x_j log_theta_cj``, ties to the lower label.  A
constant slot has range 1, so it rescales to ``z - lo``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schemas import FEATURE_COLUMNS

APP = "application_name"
GROUP = [APP, "task"]


def holdout_task() -> Column:
    """Task list of a training row when only the holdout model is fitted."""
    return F.array(F.lit(0))


def all_tasks(folds: int, fold_col: str = "fold") -> Column:
    """Holdout (0) plus every cross-validation task that keeps this row's fold for training."""
    return F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda f: f != F.col(fold_col))


def _z(i: int) -> Column:
    return F.col("features")[i].cast("double")


def feature_ranges(train: DataFrame, tasks: Column, width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """``application_name, task, lo, rng``: per-slot training minimum and range (0 -> 1)."""
    per_fold = train.groupBy(APP, "fold").agg(
        *[F.min(_z(i)).alias(f"lo{i}") for i in range(width)],
        *[F.max(_z(i)).alias(f"hi{i}") for i in range(width)])
    per_task = per_fold.withColumn("task", F.explode(tasks)).groupBy(*GROUP).agg(
        *[F.min(f"lo{i}").alias(f"lo{i}") for i in range(width)],
        *[F.max(f"hi{i}").alias(f"hi{i}") for i in range(width)])
    rng = [F.when(F.col(f"hi{i}") - F.col(f"lo{i}") == 0, F.lit(1.0))
           .otherwise(F.col(f"hi{i}") - F.col(f"lo{i}")) for i in range(width)]
    return per_task.select(*GROUP, F.array(*[F.col(f"lo{i}") for i in range(width)]).alias("lo"),
                           F.array(*rng).alias("rng"))


def rescale(rows: DataFrame, ranges: DataFrame, width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Replace ``features`` by ``(z - lo) / rng`` of the row's model group, unclipped.

    ``ranges`` has one row per model group (applications x tasks), so it is broadcast.
    """
    joined = rows.join(F.broadcast(ranges), GROUP)
    scaled = F.array(*[(_z(i) - F.col("lo")[i]) / F.col("rng")[i] for i in range(width)])
    return joined.withColumn("features", scaled).drop("lo", "rng")


def nb_parameters(train: DataFrame, tasks: Column, width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """One row per model group and class present: ``rows, log_prior, log_theta``.

    ``train`` holds ``application_name, fold, label, features`` (standardised, before min-max).
    """
    ranges = feature_ranges(train, tasks, width)
    per_fold = train.groupBy(APP, "fold", "label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(_z(i)).alias(f"s{i}") for i in range(width)])
    per_task = per_fold.withColumn("task", F.explode(tasks)).groupBy(*GROUP, "label").agg(
        F.sum("n").alias("rows"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)])
    with_rng = per_task.join(F.broadcast(ranges), GROUP)
    sums = [(F.col(f"s{i}") - F.col("rows") * F.col("lo")[i]) / F.col("rng")[i]
            for i in range(width)]
    total = sum(sums[1:], sums[0])
    theta = F.array(*[F.log((s + 1.0) / (total + float(width))) for s in sums])
    group_w = Window.partitionBy(*GROUP)
    return with_rng.select(
        *GROUP, F.col("label").cast("int"), F.col("rows").cast("bigint"),
        F.log(F.col("rows") / F.sum("rows").over(group_w)).alias("log_prior"),
        theta.alias("log_theta"))


def nb_predict(rows: DataFrame, ranges: DataFrame, params: DataFrame,
               width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Add ``prediction`` to ``rows`` (``application_name, task, features`` standardised).

    Parameters have one row per model group and class, so both are broadcast.  A class absent
    from a group's training rows is never predicted; a group without training rows gives NULL.
    """
    def side(label: int) -> DataFrame:
        return params.where(F.col("label") == label).select(
            *GROUP, F.col("log_prior").alias(f"p{label}"), F.col("log_theta").alias(f"t{label}"))

    scaled = rescale(rows, ranges, width)
    joined = (scaled.join(F.broadcast(side(0)), GROUP, "left")
              .join(F.broadcast(side(1)), GROUP, "left"))
    x = [F.col("features")[i] for i in range(width)]

    def jll(label: int) -> Column:
        terms = [x[i] * F.col(f"t{label}")[i] for i in range(width)]
        return F.col(f"p{label}") + sum(terms[1:], terms[0])

    pred = (F.when(F.col("p0").isNull() & F.col("p1").isNull(), F.lit(None))
            .when(F.col("p1").isNull(), 0).when(F.col("p0").isNull(), 1)
            .when(jll(1) > jll(0), 1).otherwise(0))
    return joined.withColumn("prediction", pred.cast("int")).drop("p0", "t0", "p1", "t1")
