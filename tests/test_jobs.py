"""Whole jobs and their steps on made-up flows with expected results written out."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flowlens.operators import bayes, features
from flowlens.operators import evaluate as ev
from flowlens.operators import flows as fl
from flowlens.operators.labels import ground_truth_scan
from flowlens.plans.detectors import run_detector_benchmark
from flowlens.schemas import FLOW_COLUMNS, flow_schema
from flowlens.session import run_folder

ATTACKS = ("first_timestamp_ms double, last_timestamp_ms double, src_ip string, src_port int, "
           "dst_ip string, dst_port int, protocol int, label int")
FRAMES = ("capture_file string, packet_no long, ts timestamp, ip_src string, ip_dst string, "
          "port_src int, port_dst int, protocol int, length long, tcp_flags int")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_features_keep_their_order(spark):
    names = ("duration packets bytes bytes_rev fan_out_src fan_in_dst port_src port_dst "
             "packets_src2dst packets_dst2src mean_ps stddev_ps mean_piat_ms stddev_piat_ms "
             "syn_packets ack_packets fin_packets rst_packets").split()
    flows = spark.createDataFrame([(*range(18), 99, "x")], [*reversed(names), "flow_id", "other"])
    found = features.select_features(flows)
    assert found.columns == ["flow_id", *names]
    assert tuple(found.first()) == (99, *reversed(range(18)))


def test_features_are_rescaled_by_the_training_range(spark):
    train = spark.createDataFrame([("A", 1, [1.0, 5.0]), ("A", 2, [3.0, 5.0])],
                                  "application_name string, fold int, features array<double>")
    rows = spark.createDataFrame([("A", 0, 1, [2.0, 5.0]), ("A", 0, 2, [5.0, 7.0])],
                                 "application_name string, task int, flow_id long, "
                                 "features array<double>")
    ranges = bayes.feature_ranges(train, bayes.holdout_task(), width=2)
    # The second feature is constant in training, so only its minimum is subtracted.
    assert _rows(bayes.rescale(rows, ranges, width=2), "flow_id", "features") == [
        (1, [0.5, 0.0]), (2, [2.0, 2.0])]


def test_fold_summary(spark):
    folds = spark.createDataFrame(
        [("A", "nb", 1, 1.0, 0.2), ("A", "nb", 2, 0.5, 0.4), ("A", "nb", 3, 0.0, 0.6),
         ("B", "nb", 1, 0.9, 0.8)],
        "application_name string, model string, fold int, accuracy double, f1 double")
    a, b = ev.cv_fold_summary(folds).orderBy("application_name").collect()
    assert tuple(a)[2:] == pytest.approx((3, 0.5, 0.4, 0.2, 0.2, 0.6))
    assert tuple(b)[2:] == pytest.approx((1, 0.9, 0.8, 0.0, 0.8, 0.8))


def _frames(spark, rows):
    start = datetime.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(name, i, start + datetime.timedelta(seconds=at), *ends, 6, 60, 16)
         for i, (name, at, *ends) in enumerate(rows)], FRAMES)


def test_both_directions_share_a_conversation_key(spark):
    frames = _frames(spark, [("c", 0, "10.0.0.9", "10.0.0.10", 5, 80), ("c", 1, "10.0.0.10", "10.0.0.9", 80, 5),
                             ("c", 2, "10.0.0.9", "10.0.0.9", 7, 6)])
    # Addresses are ordered as text, so ...10 comes before ...9.
    assert _rows(fl.with_conversation_key(frames), "packet_no", "end_a_ip", "end_a_port", "end_b_ip",
                 "end_b_port", "from_a") == [
        (0, "10.0.0.10", 80, "10.0.0.9", 5, False), (1, "10.0.0.10", 80, "10.0.0.9", 5, True),
        (2, "10.0.0.9", 6, "10.0.0.9", 7, False)]


def test_cuts_are_counted_by_their_cause(spark):
    # One conversation pauses for 60 s, then runs for over 120 s; another has a single frame.
    times = [0, 10, 70, 110, 150, 190]
    frames = _frames(spark, [("c", t, "a", "b", 1, 2) for t in times] + [("c", 0, "a", "z", 1, 2)])
    assert _rows(fl.flow_cut_summary(fl.assign_flows(frames)), "capture_file", "conversations",
                 "idle_cuts", "active_cuts", "flows") == [("c", 2, 1, 1, 4)]


def _flow(**known):
    return tuple(known.get(name) for name in FLOW_COLUMNS)


def test_benchmark_separates_distinct_attacks(spark):
    # Made-up flows: every fifth one is an attack and far larger than all others.
    attack = F.col("id") % 5 == 0
    known = {"ip_src": F.when(attack, "evil").otherwise("good"), "ip_dst": F.lit("server"),
             "port_src": F.lit(5), "port_dst": F.lit(22), "protocol": F.lit(6),
             "application_name": F.lit("SSH"),
             "packets": F.when(attack, 900).otherwise(1) + F.col("id") % 3,
             "bytes": F.when(attack, 90_000).otherwise(10) + F.col("id") % 7}
    flows = spark.range(200).select(F.col("id").alias("flow_id"), F.lit("x.csv").alias("source_file"), *[
        known.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in flow_schema()])
    truth = ground_truth_scan(spark.createDataFrame(
        [(0.0, 1.0, "evil", 5, "server", 22, 6, 1)], ATTACKS))
    out = run_folder(spark, "benchmark")
    scores = run_detector_benchmark(spark, flows, truth, out).where("model = 'knn'")
    by_scheme = scores.groupBy("scheme").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    assert _rows(by_scheme, "scheme", "tp", "fp", "fn", "tn") == [
        ("cv", 32, 0, 0, 128), ("holdout", 8, 0, 0, 32)]
    sizes = spark.read.parquet(f"{out}/sizes")
    assert _rows(sizes.where("kept"), "application_name", "flows") == [("SSH", 200)]
    assert sizes.where("NOT kept").count() == 6
    assert spark.read.parquet(f"{out}/recommendation").count() == 1
