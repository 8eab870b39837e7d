"""Detector preparation, prediction, scoring and model selection.

Applications, cross-validation folds and models are columns, never driver loops: every model
group of every application is fitted and scored in one plan.  ``task`` 0 is the holdout model
(trained on the training split, scored on the test split); task ``f`` is the cross-validation
model trained on the training split without fold ``f`` and scored on fold ``f``.  Scaling is
fitted once over all flows and not refitted per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import safe_ratio
from flowlens.operators.bayes import all_tasks, feature_ranges, holdout_task, nb_parameters, \
    nb_predict
from flowlens.operators.features import apply_standard_scaler, feature_vector, \
    fit_standard_scaler
from flowlens.operators.hosts import with_fan
from flowlens.operators.knn import BLOCK_ROWS, majority_vote, nearest_neighbours
from flowlens.operators.labels import truth_keys, with_labels
from flowlens.operators.splits import kept_flows, stratified_split
from flowlens.schemas import CLASS_NAMES, DEFAULT_FOLDS, DEFAULT_K, DEFAULT_SEED
from flowlens.session import stored

APP = "application_name"
MODELS = ("knn", "nb")
SCHEMES = ("holdout", "cv")


def scaled_vectors(labelled_with_fan: DataFrame, keep: tuple[str, ...] = ("flow_id", APP, "label")
                   ) -> DataFrame:
    """``keep`` columns and standardised ``features``, fitted over all the given flows."""
    vec = labelled_with_fan.select(*keep, feature_vector().alias("features"))
    means, sds = fit_standard_scaler(vec)
    return apply_standard_scaler(vec, means, sds)


def detector_rows(spark: SparkSession, flows: DataFrame, truth: DataFrame | None,
                  apps: list[str] | None = None) -> DataFrame:
    """Labelled, standardised flows of the kept applications.

    Fan degrees and scaling use all flows, before the application filter, as the detectors
    were designed.  ``truth`` is a normalised attack list (``ground_truth_scan``); None if the
    flows have their fan degrees and labels already.  The unscaled vectors are stored once, so
    fitting the scaler and later steps read the same table instead of recomputing the degree and
    label joins.
    """
    enriched = flows if truth is None else with_labels(with_fan(flows), truth_keys(truth))
    vec = stored(spark, enriched.select("flow_id", APP, "label", feature_vector()
                                        .alias("features")), "feature_vectors")
    means, sds = fit_standard_scaler(vec)
    return kept_flows(spark, apply_standard_scaler(vec, means, sds), apps)


def detector_splits(spark: SparkSession, flows: DataFrame, truth: DataFrame | None,
                    apps: list[str] | None = None, test_percent: int = 20,
                    folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``detector_rows`` with ``split`` and ``fold``."""
    return stratified_split(detector_rows(spark, flows, truth, apps), test_percent, folds, seed)


def alarm_curve(neighbours: DataFrame, rows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Counts and metrics per application when ``min_votes`` attack neighbours raise an alarm.

    ``neighbours`` holds up to ``k`` neighbours of every row of ``rows``.  Rows are first counted
    by application, label and votes, so the thresholds multiply only that small table.
    """
    votes = neighbours.groupBy(F.col("qid").alias("flow_id")).agg(
        F.count_if(F.col("neighbour_label") == 1).alias("votes"))
    counted = rows.join(votes, "flow_id", "left").groupBy(
        APP, "label", F.coalesce("votes", F.lit(0)).alias("votes")).agg(F.count(F.lit(1)).alias("n"))
    alarm, attack = F.col("votes") >= F.col("min_votes"), F.col("label") == 1
    cells = {"tp": attack & alarm, "fp": ~attack & alarm, "fn": attack & ~alarm,
             "tn": ~attack & ~alarm}
    return with_metrics(counted.withColumn(
        "min_votes", F.explode(F.sequence(F.lit(1), F.lit(k)))).groupBy(APP, "min_votes").agg(
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in cells.items()])
    ).drop("accuracy")


def evaluation_rows(splits: DataFrame, schemes: tuple[str, ...] = SCHEMES) -> DataFrame:
    """Rows to score, each with its model group: test rows under task 0, training rows under
    their own fold."""
    task = F.when(F.col("split") == "test", 0).otherwise(F.col("fold")).cast("int")
    wanted = F.lit(False)
    if "holdout" in schemes:
        wanted = wanted | (F.col("split") == "test")
    if "cv" in schemes:
        wanted = wanted | (F.col("split") == "train")
    return splits.where(wanted).select("flow_id", APP, "label", "features", task.alias("task"))


def predict(splits: DataFrame, models: tuple[str, ...] = MODELS, k: int = DEFAULT_K,
            folds: int = DEFAULT_FOLDS, schemes: tuple[str, ...] = SCHEMES,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per scored row and model: ``application_name, scheme, fold, model, flow_id, label,
    prediction``.  A model group without training rows predicts 0."""
    train = splits.where(F.col("split") == "train").select(
        "flow_id", APP, "label", "fold", "features")
    evals = evaluation_rows(splits, schemes)
    tasks = all_tasks(folds) if "cv" in schemes else holdout_task()
    out = []
    if "nb" in models:
        ranges = feature_ranges(train, tasks)
        params = nb_parameters(train, tasks)
        nb = nb_predict(evals, ranges, params).select(
            "flow_id", APP, "label", "task", F.lit("nb").alias("model"), "prediction")
        out.append(nb)
    if "knn" in models:
        neighbours = nearest_neighbours(
            evals.select(F.col("flow_id").alias("qid"), APP, "features", F.col("task")
                         .alias("excl")),
            train.select(F.col("flow_id").alias("tid"), APP, "features", "label",
                         F.col("fold").alias("excl")),
            k=k, block_rows=block_rows, exclude_col="excl")
        votes = majority_vote(neighbours).withColumnRenamed("qid", "flow_id")
        knn = evals.join(votes, "flow_id", "left").select(
            "flow_id", APP, "label", "task", F.lit("knn").alias("model"), "prediction")
        out.append(knn)
    result = out[0]
    for extra in out[1:]:
        result = result.unionByName(extra)
    return result.select(
        APP, F.when(F.col("task") == 0, "holdout").otherwise("cv").alias("scheme"),
        F.when(F.col("task") > 0, F.col("task")).cast("int").alias("fold"), "model",
        "flow_id", F.col("label").cast("int"),
        F.coalesce(F.col("prediction"), F.lit(0)).cast("int").alias("prediction"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and the attack class's precision, recall and F1; 0 on a zero divisor."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_counts(predictions: DataFrame, by: list[str]) -> DataFrame:
    """True / false positives and negatives per group (attack is the positive class)."""
    y, p = F.col("label"), F.col("prediction")
    return predictions.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def score(predictions: DataFrame) -> DataFrame:
    """Counts and metrics per application, scheme, fold and model."""
    return with_metrics(confusion_counts(predictions, [APP, "scheme", "fold", "model"]))


def holdout_scores(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("scheme") == "holdout").drop("scheme", "fold")


def cv_scores(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("scheme") == "cv").drop("scheme")


def _class_name(c: Column) -> Column:
    return F.when(c == 1, CLASS_NAMES[1]).when(c == 0, CLASS_NAMES[0])


def confusion_report(holdout_predictions: DataFrame) -> DataFrame:
    """Holdout confusion cells per application and model over the classes present in truth or
    prediction, with the group's accuracy and F1."""
    group = [APP, "model"]
    present = holdout_predictions.select(
        *group, F.explode(F.array("label", "prediction")).alias("c")).distinct()
    cells = (present.withColumnRenamed("c", "t")
             .join(present.withColumnRenamed("c", "p"), group))
    counts = holdout_predictions.groupBy(*group, F.col("label").alias("t"),
                                         F.col("prediction").alias("p")).agg(
        F.count(F.lit(1)).alias("rows"))
    metrics = with_metrics(confusion_counts(holdout_predictions, group)).select(
        *group, "accuracy", "f1")
    return (cells.join(counts, [*group, "t", "p"], "left").join(metrics, group)
            .select(*group, _class_name(F.col("t")).alias("true_class"),
                    _class_name(F.col("p")).alias("predicted_class"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "accuracy", "f1"))


def model_comparison(holdout: DataFrame) -> DataFrame:
    """Both detectors' holdout accuracy and F1 side by side per application."""
    wide = holdout.groupBy(APP).pivot("model", list(MODELS)).agg(
        F.first("accuracy").alias("accuracy"), F.first("f1").alias("f1"))
    return wide.select(APP, F.col("knn_accuracy"), F.col("nb_accuracy"), F.col("knn_f1"),
                       F.col("nb_f1"))


def macro_average(holdout: DataFrame) -> DataFrame:
    """Per model: mean holdout accuracy and F1 over applications whose test split has an
    attack."""
    return holdout.where(F.col("tp") + F.col("fn") > 0).groupBy("model").agg(
        F.count(F.lit(1)).alias("applications"), F.avg("accuracy").alias("avg_accuracy"),
        F.avg("f1").alias("avg_f1"))


def recommend(macro: DataFrame) -> DataFrame:
    """k-NN only when its mean F1 is strictly higher than Naive Bayes's, else Naive Bayes.

    Descending model name puts 'nb' first on a tie; the input has one row per model.
    """
    return macro.orderBy(F.desc("avg_f1"), F.desc("model")).limit(1).select(
        "model", "avg_accuracy", "avg_f1")


def cv_fold_summary(cv: DataFrame) -> DataFrame:
    """Per application and model: fold count, mean accuracy and F1, F1 spread and range."""
    return cv.groupBy(APP, "model").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("accuracy").alias("mean_accuracy"),
        F.avg("f1").alias("mean_f1"),
        F.coalesce(F.stddev_samp("f1"), F.lit(0.0)).alias("sd_f1"),
        F.min("f1").alias("min_f1"), F.max("f1").alias("max_f1"))
