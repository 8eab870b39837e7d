"""Reports and small operators on made-up rows with expected results written out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowlens.operators import evaluate as ev
from flowlens.operators import features, hosts, splits
from flowlens.operators.hosts import with_fan
from flowlens.operators.knn import majority_vote
from flowlens.operators.labels import ground_truth_scan, truth_keys, with_labels
from flowlens.plans.enrichment import vectorised_export
from flowlens.sources.ground_truth import read_attack_files
from flowlens.sources.tables import read_table

SCORES = ("application_name string, model string, tp long, fp long, fn long, tn long, "
          "accuracy double, f1 double")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_averages_leave_out_applications_without_attacks(spark):
    scores = spark.createDataFrame([
        ("A", "knn", 1, 0, 1, 8, 0.9, 0.6), ("B", "knn", 0, 0, 0, 9, 1.0, 0.0),
        ("A", "nb", 2, 1, 0, 7, 0.8, 0.6), ("B", "nb", 0, 1, 0, 8, 0.9, 0.0)], SCORES)
    macro = ev.macro_average(scores)
    assert _rows(macro, "model", "applications", "avg_accuracy", "avg_f1") == [
        ("knn", 1, 0.9, 0.6), ("nb", 1, 0.8, 0.6)]
    # Equal F1: Naive Bayes is recommended.
    assert ev.recommend(macro).first()["model"] == "nb"
    assert _rows(ev.model_comparison(scores), "application_name", "knn_f1", "nb_accuracy") == [
        ("A", 0.6, 0.8), ("B", 0.0, 0.9)]


def test_confusion_report_names_present_classes_only(spark):
    rows = spark.createDataFrame([("A", "nb", 0, 0), ("A", "nb", 0, 1), ("B", "nb", 0, 0)],
                                 "application_name string, model string, label int, prediction int")
    assert _rows(ev.confusion_report(rows), "application_name", "true_class", "predicted_class",
                 "rows") == [("A", "Attack", "Attack", 0), ("A", "Attack", "Normal", 0),
                             ("A", "Normal", "Attack", 1), ("A", "Normal", "Normal", 1),
                             ("B", "Normal", "Normal", 1)]


def _scans(df):
    """Times that a collected result read files."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].count("FileScan")


def test_confusion_report_reads_predictions_once_for_each_figure(spark, tmp_path):
    spark.createDataFrame([("A", "nb", 0, 0), ("A", "nb", None, 1), ("B", "nb", 1, 1)],
                          "application_name string, model string, label int, prediction int").write.parquet(
        f"{tmp_path}/predictions")
    report = ev.confusion_report(spark.read.parquet(f"{tmp_path}/predictions"))
    assert _scans(report) == 3  # classes, cells and metrics
    assert report.where("application_name = 'A' AND true_class IS NULL").count() == 3


def test_fan_values_share_the_distinct_pairs(spark, tmp_path):
    spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "a", "y"), (4, "b", "y"), (5, "c", None),
                           (6, None, "x"), (7, "a", None), (8, None, None), (4, "b", "y")],
                          "flow_id long, ip_src string, ip_dst string").write.parquet(f"{tmp_path}/flows")
    found = with_fan(spark.read.parquet(f"{tmp_path}/flows"))
    assert _scans(found) == 2
    assert _rows(found, "flow_id", "fan_out_src", "fan_in_dst") == [
        (1, 2, 1), (2, 2, 2), (3, 2, 2), (4, 1, 2), (4, 1, 2), (5, 0, 0), (6, 0, 1), (7, 2, 0), (8, 0, 0)]


def test_detector_rows_take_fan_values_and_labels_that_flows_have(spark, folder):
    flows, truth = read_table(spark, folder, "flow_records"), ground_truth_scan(
        read_table(spark, folder, "attack_records"))
    known = with_labels(with_fan(flows), truth_keys(truth))
    found, expected = (_rows(ev.detector_rows(spark, *given), "flow_id", "application_name", "label", "features")
                       for given in ((known, None), (flows, truth)))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], atol=1e-5)


def test_votes_and_alarm_thresholds(spark):
    near = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (2, 1), (2, 0), (3, 0)],
                                 "qid long, neighbour_label int")
    assert _rows(majority_vote(near), "qid", "prediction") == [(1, 0), (2, 1), (3, 0)]
    rows = spark.createDataFrame([(1, "A", 1), (2, "A", 0), (3, "A", 0), (4, "A", 1)],
                                 "flow_id long, application_name string, label int")
    assert _rows(ev.alarm_curve(near, rows, k=2), "min_votes", "tp", "fp", "fn", "tn") == [
        (1, 1, 1, 1, 1), (2, 0, 1, 2, 1)]


def test_class_distribution_and_audit(spark):
    rows = spark.createDataFrame(
        [("A", "train", 1, 0), ("A", "train", 2, 0), ("A", "train", 2, 1), ("A", "test", None, 0)],
        "application_name string, split string, fold int, label int")
    assert sorted((r.part, r.fold or 0, r.label, r.rows)
                  for r in splits.class_distribution(rows, folds=2).collect()) == [
        ("fold_train", 1, 0, 1), ("fold_train", 1, 1, 1), ("fold_train", 2, 0, 1),
        ("fold_validation", 1, 0, 1), ("fold_validation", 2, 0, 1), ("fold_validation", 2, 1, 1),
        ("test", 0, 0, 1), ("train", 0, 0, 2), ("train", 0, 1, 1)]
    assert _rows(splits.split_audit(rows), "split", "rows", "attacks", "no_attacks") == [
        ("test", 1, 0, True), ("train", 3, 1, False)]


def test_missing_values_become_zero_and_are_counted(spark):
    rows = spark.createDataFrame([(1, None, 2.5), (2, 7, float("nan"))],
                                 "flow_id long, packets long, mean_ps double")
    filled = features.fill_missing(features.select_features(rows))
    assert _rows(filled, "flow_id", "packets", "mean_ps") == [(1, 0.0, 2.5), (2, 7.0, 0.0)]
    assert _rows(features.feature_null_report(rows, ["packets", "mean_ps"]), "column_name", "nulls",
                 "nans") == [("mean_ps", 0, 1), ("packets", 1, 0)]


def test_estimated_degrees_are_close(spark):
    pairs = spark.range(30_000).select(F.concat(F.lit("s"), F.col("id") % 3).alias("ip_src"),
                                       F.concat(F.lit("d"), F.col("id")).alias("ip_dst"))
    found = {r.address: r for r in hosts.approx_host_degrees(pairs).where(
        "address like 's%'").collect()}
    assert set(found) == {"s0", "s1", "s2"}
    assert all(abs(r.approx_fan_out - 10_000) < 500 and r.approx_fan_in == 0 for r in found.values())


FLOW = ("flow_id long, ip_src string, port_src int, ip_dst string, port_dst int, protocol int, "
        "first_timestamp double, last_timestamp double, bytes long")


def test_exports_use_the_columns_they_have(spark):
    rows = [(1, "a", "b", 5.0, 30), (2, "a", "c", None, 10), (3, "b", "c", 4.0, 20)]
    names = "flow_id long, ip_src string, ip_dst string, timestamp double, bidirectional_packets long"
    found = vectorised_export(spark.createDataFrame(rows, names))
    assert _rows(found, "flow_id", "position") == [(1, 2), (2, 3), (3, 1)]
    assert {len(r.features) for r in found.collect()} == {3}
    unsorted = vectorised_export(spark.createDataFrame(rows, names).drop("timestamp"))
    assert unsorted.where("position is null").count() == 3


def test_attack_files_of_both_layouts(spark, tmp_path):
    # Made-up lists: one headed by name, one positional with a header, both with blank lines.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\nprotocol,src_ip,src_port,dst_ip,dst_port\n6,10.0.0.1,5,10.0.0.2,80\n\n17,10.0.0.1,,x,53\n")
    (tmp_path / "in" / "b.gt").write_text(
        "\nstart end src dst sport dport proto\n\n1 2 10.0.0.3 10.0.0.4 7 80 6\n")
    rows, layouts = read_attack_files(spark, str(tmp_path / "in"))
    assert sorted((r.source_file, r.first_timestamp, r.ip_src, r.port_src or 0, r.ip_dst, r.port_dst)
                  for r in rows.collect()) == [
        ("a.csv", None, "10.0.0.1", 0, "x", 53), ("a.csv", None, "10.0.0.1", 5, "10.0.0.2", 80),
        ("b.gt", 1.0, "10.0.0.3", 7, "10.0.0.4", 80)]
    assert _rows(layouts, "source_file", "layout") == [("a.csv", "headed"), ("b.gt", "positional")]
