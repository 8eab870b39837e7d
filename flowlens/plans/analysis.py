"""From a folder of raw captures and an attack list to flows, labels, scores and a recommended model.

Each run writes to a folder of its own below the output folder, ``runs/<id>``.  Only when everything is
there does the small file ``current`` name it, so readers see the earlier results or the new ones, never
a mixture, and a stopped run changes nothing.  Folders of earlier runs are left for the user to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import flows as fl
from flowlens.operators.hosts import with_fan
from flowlens.operators.labels import label_balance, truth_keys, with_labels
from flowlens.plans.detectors import run_detector_benchmark
from flowlens.plans.extraction import capture_status, write_flow_files
from flowlens.schemas import FLOW_COLUMNS
from flowlens.session import current, intermediates, new_run_id, stored, switch_to
from flowlens.sources.captures import read_capture_folder
from flowlens.sources.flow_csv import read_flow_folder
from flowlens.sources.ground_truth import read_attack_files

#: Where the attack list and the application rules stand in an input folder, unless told otherwise.
ATTACK_FILE, RULE_FILE = "attack_records.csv", "app_rules.csv"


def current_run(out: str) -> str:
    """The folder with the current results of ``out``."""
    return f"{out}/runs/{current(out)}"


def run_capture_load(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load every capture below ``source`` into ``out/frames``; ``out/report`` has a row for each
    capture, with the reason where it couldn't be read or not to its end.  Returns the frames."""
    frames, report = read_capture_folder(spark, source)
    frames.write.parquet(f"{out}/frames")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/frames")


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Application rules from a headed CSV file: ``rule_id, protocol, port, application_name``."""
    return spark.read.option("header", "true").csv(path).select(
        F.col("rule_id").cast("bigint"), F.col("protocol").cast("int"), F.col("port").cast("int"),
        "application_name")


def _extracted(spark: SparkSession, source: str, rules: str, run: str) -> DataFrame:
    """Flows of all captures: ``flows/<capture>.csv``, ``extracted`` and ``manifest`` below ``run``."""
    frames, report = read_capture_folder(spark, source)
    # Frames without a time (pcapng's simple packets) belong to no flow.
    frames = stored(spark, frames.where(F.col("ts").isNotNull()), "frames")
    fl.export_columns(fl.build_flows(frames, read_rules(spark, rules))).write.parquet(f"{run}/extracted")
    flows = spark.read.parquet(f"{run}/extracted")
    write_flow_files(flows, run)
    capture_status(report, flows).join(report.select("capture_file", "problem"), "capture_file", "left") \
        .write.parquet(f"{run}/manifest")
    return flows


def _judged(spark: SparkSession, flows: DataFrame, attacks: str, run: str) -> None:
    """Labelled flows, ``label_totals`` and the detectors' results below ``run``."""
    truth = stored(spark, read_attack_files(spark, attacks)[0], "attacks")
    with_labels(with_fan(flows), truth_keys(truth)).write.parquet(f"{run}/labelled_flows")
    labelled = spark.read.parquet(f"{run}/labelled_flows")
    label_balance(labelled).write.parquet(f"{run}/label_totals")
    name = flows.columns[0]
    known = labelled.withColumn("flow_id", F.xxhash64(
        name, "protocol", "ip_src", "port_src", "ip_dst", "port_dst", "first_timestamp")).withColumnRenamed(
        name, "source_file")
    run_detector_benchmark(spark, known, None, f"{run}/detectors")


def run_capture_extraction(spark: SparkSession, source: str, out: str, rules: str | None = None) -> DataFrame:
    """First half: captures below ``source`` to one flow CSV each, with a manifest."""
    run_id = new_run_id()
    run = f"{out}/runs/{run_id}"
    with intermediates(spark):
        flows = _extracted(spark, source, rules or f"{source}/{RULE_FILE}", run)
    switch_to(out, run_id)
    return flows


def run_flow_analysis(spark: SparkSession, source: str, out: str, attacks: str | None = None) -> DataFrame:
    """Second half: flow CSV files below ``source`` to labelled flows, scores and a recommended model."""
    run_id = new_run_id()
    run = f"{out}/runs/{run_id}"
    with intermediates(spark):
        rows = read_flow_folder(spark, source)[0].where(~F.col("source_file").isin(ATTACK_FILE, RULE_FILE))
        _judged(spark, stored(spark, rows.select("source_file", *FLOW_COLUMNS), "flows"),
                attacks or f"{source}/{ATTACK_FILE}", run)
    switch_to(out, run_id)
    return spark.read.parquet(f"{run}/labelled_flows")


def run_analysis(spark: SparkSession, source: str, out: str, attacks: str | None = None,
                 rules: str | None = None) -> DataFrame:
    """Both halves; returns the labelled flow table."""
    run_id = new_run_id()
    run = f"{out}/runs/{run_id}"
    with intermediates(spark):
        flows = _extracted(spark, source, rules or f"{source}/{RULE_FILE}", run)
        _judged(spark, flows, attacks or f"{source}/{ATTACK_FILE}", run)
    switch_to(out, run_id)
    return spark.read.parquet(f"{run}/labelled_flows")
