"""Detector jobs: features, splits, k-NN and Naive Bayes models, scores and the
recommendation, over exported flows labelled by the headed attack list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import evaluate as ev
from flowlens.operators import features as feat
from flowlens.operators import splits as sp
from flowlens.operators.drift import feature_drift
from flowlens.operators.bayes import feature_ranges, holdout_task, nb_parameters, nb_predict, \
    rescale
from flowlens.operators.hosts import with_fan
from flowlens.operators.knn import majority_vote, nearest_neighbours
from flowlens.operators.labels import ground_truth_scan, truth_keys, with_labels
from flowlens.plans.extraction import extract_flows
from flowlens.schemas import DEFAULT_K, FEATURE_COLUMNS
from flowlens.session import discard, intermediates, run_folder, stored
from flowlens.sources.flow_csv import flow_csv_scan
from flowlens.sources.tables import read_table

APP = "application_name"


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_records")


def _truth(spark: SparkSession, folder: str) -> DataFrame:
    return ground_truth_scan(read_table(spark, folder, "attack_records"))


def _label_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Kept applications' flow ids and labels with split and fold; needs no features."""
    labelled = with_labels(_flows(spark, folder), truth_keys(_truth(spark, folder)))
    return sp.stratified_split(sp.kept_flows(spark, labelled.select("flow_id", APP, "label")))


def _splits(spark: SparkSession, folder: str) -> DataFrame:
    """Kept applications' labelled, standardised flows with split and fold, stored once for
    the stages of one job."""
    with intermediates(spark) as keep:
        return keep(stored(spark, ev.detector_splits(spark, _flows(spark, folder), _truth(spark, folder)),
                           "splits"))


def _predictions(spark: SparkSession, folder: str, schemes: tuple[str, ...],
                 models: tuple[str, ...] = ev.MODELS) -> DataFrame:
    """Stored predictions of the given schemes and models."""
    with intermediates(spark) as keep:
        return keep(stored(spark, ev.predict(_splits(spark, folder), models=models, schemes=schemes),
                           "predictions"))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen model features of every flow, values unchanged."""
    return feat.select_features(with_fan(_flows(spark, folder)))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen features as double with NULL and NaN as 0."""
    return feat.fill_missing(select_features(spark, folder))


def assemble_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow's filled features packed into a single-precision vector."""
    return feat.assemble_vectors(with_fan(_flows(spark, folder)))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors standardised over all flows."""
    return feat.standard_scale(assemble_vectors(spark, folder))


def filter_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of the modelled applications, by exact name."""
    return sp.filter_applications(_flows(spark, folder)).select("flow_id", APP)


def drop_small_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flow count per modelled application and whether it is kept."""
    return sp.application_sizes(spark, _flows(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact stratified 80/20 split per kept application."""
    return _label_splits(spark, folder).select("flow_id", APP, "label", "split")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced fold (1..5) of every training flow."""
    return _label_splits(spark, folder).where(F.col("split") == "train").select(
        "flow_id", APP, "label", "fold")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept application: flows, split sizes and attacks per split."""
    return sp.split_summary(stratified_split(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class in train, test and each fold's parts."""
    return sp.class_distribution(_label_splits(spark, folder))


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attack ratio per application and split."""
    return sp.split_audit(stratified_split(spark, folder))


def single_class_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose training split holds one class."""
    return sp.single_class_fallback(stratified_split(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised features rescaled by each application's training range."""
    splits = _splits(spark, folder)
    train = splits.where(F.col("split") == "train")
    ranges = feature_ranges(train, holdout_task())
    rows = splits.withColumn("task", F.lit(0))
    return rescale(rows, ranges).select("flow_id", APP, "split", "features")


def nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes parameters per application and class, fitted on all its flows."""
    splits = _splits(spark, folder).withColumn("fold", F.lit(1))
    params = nb_parameters(splits, holdout_task())
    return params.select(APP, "label", "rows", "log_prior", "log_theta")


def _holdout_predictions(spark: SparkSession, folder: str, models: tuple[str, ...]) -> DataFrame:
    return _predictions(spark, folder, ("holdout",), models)


def nb_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes prediction of every test flow."""
    return _holdout_predictions(spark, folder, ("nb",)).select(
        "flow_id", APP, "label", "prediction")


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """k-NN majority-vote prediction of every test flow."""
    return _holdout_predictions(spark, folder, ("knn",)).select(
        "flow_id", APP, "label", "prediction")


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest training flows of every test flow, same application."""
    splits = _splits(spark, folder)
    queries = splits.where(F.col("split") == "test").select(
        F.col("flow_id").alias("qid"), APP, "features")
    train = splits.where(F.col("split") == "train").select(
        F.col("flow_id").alias("tid"), APP, "features", "label")
    return nearest_neighbours(queries, train).select(
        F.col("qid").alias("flow_id"), "neighbour_rank",
        F.col("tid").alias("neighbour_flow_id"), "distance", "neighbour_label")


def alarm_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Missed attacks against false alarms per number of attack neighbours that raise an alarm."""
    with intermediates(spark) as keep:
        rows = keep(stored(spark, ev.detector_rows(spark, _flows(spark, folder), _truth(spark, folder)),
                           "detector_rows"))
    with intermediates(spark) as keep:
        # A flow is among its own nearest, so one more is searched and the flow itself left out.
        near = nearest_neighbours(
            rows.select(F.col("flow_id").alias("qid"), APP, "features"),
            rows.select(F.col("flow_id").alias("tid"), APP, "features", "label"), k=DEFAULT_K + 1)
        order = Window.partitionBy("qid").orderBy("neighbour_rank")
        others = near.where(F.col("qid") != F.col("tid")).withColumn(
            "nth", F.row_number().over(order)).where(F.col("nth") <= DEFAULT_K)
        curve = keep(stored(spark, ev.alarm_curve(others, rows), "alarm_curve"))
    discard(rows)
    return curve


def _holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return ev.holdout_scores(ev.score(_predictions(spark, folder, ("holdout",))))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout TP, FP, FN, TN per application and model."""
    return _holdout_scores(spark, folder).select(APP, "model", "tp", "fp", "fn", "tn")


def holdout_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout counts and metrics per application and model; predictions are stored."""
    return _holdout_scores(spark, folder)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation counts and metrics per application, fold and model."""
    preds = _predictions(spark, folder, ("cv",))
    return ev.cv_scores(ev.score(preds)).select(
        APP, "fold", "model", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout confusion cells with class names, accuracy and F1."""
    return ev.confusion_report(_predictions(spark, folder, ("holdout",)))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both detectors' holdout accuracy and F1 per application."""
    return ev.model_comparison(_holdout_scores(spark, folder))


def macro_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean holdout accuracy and F1 per model over applications with a test attack."""
    return ev.macro_average(_holdout_scores(spark, folder))


def recommend_model(spark: SparkSession, folder: str) -> DataFrame:
    """The recommended detector."""
    return ev.recommend(ev.macro_average(_holdout_scores(spark, folder)))


def cv_fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, spread and range of fold scores per application and model."""
    return ev.cv_fold_summary(cross_validate(spark, folder))


def run_detector_benchmark(spark: SparkSession, flows: DataFrame, truth: DataFrame | None,
                           out: str) -> DataFrame:
    """Split, cross-validate, hold out, rank and recommend; every stage is written to ``out``.

    ``truth`` is None if the flows have their fan degrees and labels already.
    Writes ``sizes`` (every modelled application and whether it was kept or skipped),
    ``splits``, ``predictions``, ``scores``, ``confusion_report``, ``model_comparison`` and
    ``recommendation``.  Each written table is read back, so later stages start from stored
    data rather than from the whole lineage.  Returns the stored scores.
    """
    sp.application_sizes(spark, flows).write.mode("overwrite").parquet(f"{out}/sizes")
    with intermediates(spark):
        ev.detector_splits(spark, flows, truth).write.mode("overwrite").parquet(f"{out}/splits")
    splits = spark.read.parquet(f"{out}/splits")
    with intermediates(spark):
        ev.predict(splits).write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    ev.score(preds).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    holdout = ev.holdout_scores(scores)
    ev.confusion_report(preds.where(F.col("scheme") == "holdout")).write.mode("overwrite") \
        .parquet(f"{out}/confusion_report")
    ev.model_comparison(holdout).write.mode("overwrite").parquet(f"{out}/model_comparison")
    ev.recommend(ev.macro_average(holdout)).write.mode("overwrite") \
        .parquet(f"{out}/recommendation")
    return scores.select(APP, "scheme", "fold", "model", "tp", "fp", "fn", "tn", "accuracy",
                         "precision", "recall", "f1")


def detector_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The full detector benchmark over exported flows; results written to a new run folder."""
    return run_detector_benchmark(spark, _flows(spark, folder), _truth(spark, folder),
                                  run_folder(spark, "detector_benchmark"))


def score_flows(spark: SparkSession, train_flows: DataFrame, new_flows: DataFrame,
                truth: DataFrame, apps: list[str] | None = None) -> DataFrame:
    """Predict new flows with both detectors trained on all labelled ``train_flows``.

    ``new_flows`` carry ``source_file`` and ``line_no``.  Fan degrees use both tables
    together; scaling statistics and models use the training flows.  Returns
    ``source_file, line_no, application_name, knn_prediction, nb_prediction``.
    """
    cols = ["flow_id", "source_file", "line_no", APP, "ip_src", "ip_dst", "protocol", *[
        c for c in FEATURE_COLUMNS if c not in ("fan_out_src", "fan_in_dst")]]
    old = train_flows.withColumn("line_no", F.lit(None).cast("bigint")).select(*cols)
    new = new_flows.withColumn("flow_id", F.lit(None).cast("bigint")).select(*cols)
    both = old.unionByName(new)
    # Training rows, scaler and new rows all read this copy, so lines are parsed once.
    with_deg = stored(spark, with_fan(both), "scored_flows")
    train_rows = with_labels(sp.filter_applications(with_deg.where(F.col("flow_id").isNotNull()),
                                                    apps), truth_keys(truth))
    means, sds = feat.fit_standard_scaler(
        feat.assemble_vectors(with_deg.where(F.col("flow_id").isNotNull())))
    train_vec = feat.apply_standard_scaler(
        feat.assemble_vectors(train_rows, keep=("flow_id", APP, "label")), means, sds) \
        .withColumn("fold", F.lit(1))
    train_vec = stored(spark, train_vec, "training_vectors")
    new_rows = sp.filter_applications(with_deg.where(F.col("flow_id").isNull()), apps)
    new_vec = feat.apply_standard_scaler(
        feat.assemble_vectors(new_rows, keep=("source_file", "line_no", APP)), means, sds)
    # Any unique number serves as row id once it is stored with the row.
    new_vec = stored(spark, new_vec.withColumn("qid", F.monotonically_increasing_id())
                     .withColumn("task", F.lit(0)), "new_vectors")
    ranges = feature_ranges(train_vec, holdout_task())
    params = nb_parameters(train_vec, holdout_task())
    nb = nb_predict(new_vec, ranges, params).select("qid", F.col("prediction")
                                                       .alias("nb_prediction"))
    neighbours = nearest_neighbours(
        new_vec.select("qid", APP, "features"),
        train_vec.select(F.col("flow_id").alias("tid"), APP, "features", "label"))
    knn = majority_vote(neighbours).withColumnRenamed("prediction", "knn_prediction")
    return (new_vec.select("qid", "source_file", "line_no", APP)
            .join(knn, "qid", "left").join(nb, "qid", "left")
            .select("source_file", "line_no", APP, "knn_prediction", "nb_prediction"))


def score_new_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Classify newly parsed CSV flows with detectors trained on all exported flows."""
    new = flow_csv_scan(read_table(spark, folder, "flow_lines"))
    return score_flows(spark, _flows(spark, folder), new, _truth(spark, folder))


def sensor_drift(spark: SparkSession, known_flows: DataFrame, new_flows: DataFrame,
                 apps: list[str] | None = None) -> DataFrame:
    """How far each feature of a new sensor's flows lies from the flows that detectors were trained on.

    Fan values count both tables together, whatever the application.  See ``feature_drift``.
    """
    columns = [APP, "ip_src", "ip_dst", *[
        c for c in FEATURE_COLUMNS if c not in ("fan_out_src", "fan_in_dst")]]
    both = known_flows.select(F.lit(True).alias("known"), *columns).unionByName(
        new_flows.select(F.lit(False).alias("known"), *columns))
    return feature_drift(spark, sp.filter_applications(with_fan(both), apps), FEATURE_COLUMNS)


def sensor_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Newly parsed CSV flows compared with all exported flows, by application and feature."""
    return sensor_drift(spark, _flows(spark, folder), flow_csv_scan(read_table(spark, folder, "flow_lines")))


def run_capture_detection(spark: SparkSession, train_flows: DataFrame, captured: DataFrame,
                          truth: DataFrame, out: str) -> DataFrame:
    """Score captured flows, write ``out/alerts``, and measure each detector.

    ``captured`` holds ``capture_file`` and the flow columns.  An alert is a flow that either
    detector calls an attack.  The result has one row per application and model; where an
    application has no training flows, all columns after ``flows`` are NULL.
    """
    new = stored(spark, with_labels(captured.withColumnRenamed("capture_file", "source_file")
                                    .withColumn("line_no", F.monotonically_increasing_id()),
                                    truth_keys(truth)), "captured_flows")
    scored = stored(spark, score_flows(spark, train_flows, new, truth).join(
        new.drop(APP), ["source_file", "line_no"]), "scored_captures")
    scored.where("knn_prediction = 1 OR nb_prediction = 1").drop("line_no").write.parquet(
        f"{out}/alerts")
    each = scored.select(APP, "label", F.explode(F.create_map(
        F.lit("knn"), F.col("knn_prediction"), F.lit("nb"), F.col("nb_prediction"))).alias(
        "model", "prediction"))
    flows = each.groupBy(APP, "model").agg(F.count(F.lit(1)).alias("flows"))
    measured = ev.with_metrics(ev.confusion_counts(
        each.where(F.col("prediction").isNotNull()), [APP, "model"]))
    return flows.join(measured, [APP, "model"], "left")


def detect_attacks_in_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Detectors trained on exported flows, applied to flows assembled from captures."""
    return run_capture_detection(spark, _flows(spark, folder), extract_flows(spark, folder),
                                 _truth(spark, folder), run_folder(spark, "capture_detection"))


# Reference SQL (DuckDB dialect) over the input tables registered as views.  Split sizes are
# fixed by the class counts, so they can be stated without choosing rows.
FILTER_APPLICATIONS_SQL = """
SELECT flow_id, application_name FROM flow_records
WHERE application_name IN ('HTTP', 'IMAP', 'DNS', 'SMTP', 'ICMP', 'SSH', 'FTP')
"""

DROP_SMALL_GROUPS_SQL = """
WITH apps(application_name) AS (VALUES ('HTTP'), ('IMAP'), ('DNS'), ('SMTP'), ('ICMP'),
  ('SSH'), ('FTP'))
SELECT a.application_name, count(f.flow_id) AS flows, count(f.flow_id) >= 2 AS kept
FROM apps a LEFT JOIN flow_records f USING (application_name)
GROUP BY a.application_name
"""

SPLIT_SIZES_SQL = """
WITH keys AS (
  SELECT DISTINCT src_ip, src_port, dst_ip, dst_port, protocol FROM attack_records
  WHERE src_ip IS NOT NULL AND src_port IS NOT NULL AND dst_ip IS NOT NULL
    AND dst_port IS NOT NULL AND protocol IS NOT NULL),
labelled AS (
  SELECT f.application_name, CASE WHEN k.src_ip IS NULL THEN 0 ELSE 1 END AS label
  FROM flow_records f LEFT JOIN keys k ON f.ip_src = k.src_ip AND f.port_src = k.src_port
   AND f.ip_dst = k.dst_ip AND f.port_dst = k.dst_port AND f.protocol = k.protocol
  WHERE f.application_name IN ('HTTP', 'IMAP', 'DNS', 'SMTP', 'ICMP', 'SSH', 'FTP')),
counts AS (SELECT application_name, label, count(*) AS n_c FROM labelled GROUP BY ALL),
sized AS (
  SELECT *, sum(n_c) OVER w AS n,
    sum(n_c) OVER w - (sum(n_c) OVER w * 20 + 99) // 100 AS n_train
  FROM counts WINDOW w AS (PARTITION BY application_name)),
based AS (
  SELECT *, (n_c * n_train) // n AS base, (n_c * n_train) % n AS rem FROM sized),
ranked AS (
  SELECT *, n_train - sum(base) OVER (PARTITION BY application_name) AS leftover,
    row_number() OVER (PARTITION BY application_name ORDER BY rem DESC, label) AS rr
  FROM based),
quota AS (
  SELECT application_name, label, n_c, n,
    base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS train_c FROM ranked WHERE n >= 2)
"""

SPLIT_SUMMARY_SQL = SPLIT_SIZES_SQL + """
SELECT application_name, max(n) AS flows, sum(train_c) AS train_rows,
  max(n) - sum(train_c) AS test_rows,
  coalesce(sum(train_c) FILTER (WHERE label = 1), 0) AS train_attacks,
  coalesce(sum(n_c - train_c) FILTER (WHERE label = 1), 0) AS test_attacks
FROM quota GROUP BY application_name
"""

SINGLE_CLASS_FALLBACK_SQL = SPLIT_SIZES_SQL + """
SELECT application_name, CAST(count(*) FILTER (WHERE train_c > 0) AS INTEGER) AS train_classes,
  CASE WHEN count(*) FILTER (WHERE train_c > 0) = 1
       THEN CAST(min(label) FILTER (WHERE train_c > 0) AS INTEGER) END AS fallback_label
FROM quota GROUP BY application_name
"""
