"""Streaming jobs end with exactly the batch results, also after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import hosts, labels
from flowlens.session import run_folder
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs
from tests.conftest import assert_same_rows, collect_pandas


def _keys(spark, folder):
    return labels.truth_keys(labels.ground_truth_scan(read_table(spark, folder, "attack_records")))


def test_alerts_equal_labelled_flows_even_when_rerun(spark, folder):
    out = run_folder(spark, "alerts")
    keys = _keys(spark, folder)
    jobs.run_attack_alerts(jobs.flow_stream(spark, folder), keys, out)
    # A second start over the same checkpoint finds nothing new and appends nothing.
    jobs.run_attack_alerts(jobs.flow_stream(spark, folder), keys, out)
    alerts = spark.read.parquet(f"{out}/alerts").select(*jobs.ALERT_COLUMNS)
    flows = read_table(spark, folder, "flow_records")
    expected = labels.with_labels(flows, keys).where("label = 1").select(*jobs.ALERT_COLUMNS)
    assert_same_rows(collect_pandas(alerts), collect_pandas(expected))


def test_running_fan_out_equals_batch(spark, folder):
    got = jobs.streaming_fan_out(spark, folder)
    assert_same_rows(collect_pandas(got),
                     collect_pandas(hosts.fan_out(read_table(spark, folder, "flow_records"))))


def test_many_small_files_are_streamed_in_one_batch(spark, tmp_path):
    # Made-up flows between a few addresses, in twelve files.
    flows = spark.range(60).select((F.col("id") % 3).cast("string").alias("ip_src"),
                                   (F.col("id") % 7).cast("string").alias("ip_dst"))
    flows.repartition(12).write.parquet(str(tmp_path / "flow_records.parquet"))
    batches = []

    def seen(stream, out):
        run(stream, out)
        batches.extend(spark.read.parquet(f"{out}/updates").select("batch_id").distinct().collect())

    run = jobs.run_fan_out
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "run_fan_out", seen)
        got = jobs.streaming_fan_out(spark, str(tmp_path)).collect()
    assert len(batches) == 1
    assert sorted(map(tuple, got)) == [("0", 7), ("1", 7), ("2", 7)]


def test_running_label_balance_equals_batch(spark, folder):
    got = jobs.streaming_label_balance(spark, folder)
    flows = read_table(spark, folder, "flow_records")
    expected = labels.label_balance(labels.with_labels(flows, _keys(spark, folder)))
    assert_same_rows(collect_pandas(got), collect_pandas(expected))


def test_attack_keys_are_not_broadcast_for_each_batch(spark, folder):
    flows = read_table(spark, folder, "flow_records")
    joined = flows.join(jobs._joined_keys(_keys(spark, folder)), jobs.KEY_COLUMNS, "left_semi")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
