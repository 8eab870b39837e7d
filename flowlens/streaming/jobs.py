"""Structured Streaming jobs: attack alerts, running fan-out and running label balance.

Flows are read as a file stream; attack keys are a static table joined to each micro-batch.
Every job keeps its progress in a checkpoint under the session's shared folder and writes
through an idempotent sink, so a restart resumes without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import safe_ratio
from flowlens.operators.labels import ground_truth_scan, truth_keys
from flowlens.schemas import KEY_COLUMNS
from flowlens.session import run_folder
from flowlens.sources.tables import BATCH_BYTES, read_table, table_stream

ALERT_COLUMNS = ["flow_id", "source_file", "first_timestamp", "ip_src", "port_src", "ip_dst",
                 "port_dst", "protocol", "application_name"]


def flow_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """``flow_records`` as a file stream; see ``table_stream``."""
    return table_stream(spark, folder, "flow_records", files_per_trigger, bytes_per_trigger)


def _joined_keys(keys: DataFrame) -> DataFrame:
    """Attack keys for a join in every micro-batch.

    Broadcasting them would send the whole list through the driver once for each micro-batch.
    """
    return keys.hint("shuffle_hash")


def run_attack_alerts(flows: DataFrame, keys: DataFrame, out: str) -> None:
    """Append one alert per flow whose directed 5-tuple is a key; runs until the input is
    drained.  The file sink with its checkpoint makes alerts exactly-once across restarts."""
    alerts = flows.join(_joined_keys(keys.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi").select(
        *ALERT_COLUMNS)
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start(f"{out}/alerts"))
    query.awaitTermination()


def streaming_attack_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for exported flows matching a known attack key, from a stream of flows."""
    out = run_folder(spark, "streaming_attack_alerts")
    keys = truth_keys(ground_truth_scan(read_table(spark, folder, "attack_records")))
    run_attack_alerts(flow_stream(spark, folder, bytes_per_trigger=BATCH_BYTES), keys, out)
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def _batch_writer(path: str):
    """Write each micro-batch to its own folder, replacing it on replay (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id}")
    return write


def run_fan_out(flows: DataFrame, out: str) -> None:
    """Running distinct-destination counts per source.

    The stream keeps one state entry per distinct (source, destination) pair, so repeated
    and late flows change nothing; each micro-batch emits the sources whose count changed.
    """
    pairs = flows.where(F.col("ip_src").isNotNull()).select("ip_src", "ip_dst") \
        .dropDuplicates(["ip_src", "ip_dst"])
    counts = pairs.groupBy("ip_src").agg(F.count("ip_dst").alias("fan_out"))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(_batch_writer(f"{out}/updates"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_fan_out(spark: SparkSession, out: str) -> DataFrame:
    """The newest count of every source from the stored update batches."""
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("ip_src").agg(
        F.max_by("fan_out", "batch_id").cast("bigint").alias("fan_out"))


def streaming_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Running fan-out per source from a stream of flows; returns the final counts."""
    out = run_folder(spark, "streaming_fan_out")
    run_fan_out(flow_stream(spark, folder, bytes_per_trigger=BATCH_BYTES), out)
    return latest_fan_out(spark, out)


def run_label_balance(flows: DataFrame, keys: DataFrame, out: str) -> None:
    """Running attack and normal counts; each micro-batch replaces the stored totals."""
    marked = keys.select(*KEY_COLUMNS, F.lit(1).alias("label"))
    labelled = flows.join(_joined_keys(marked), KEY_COLUMNS, "left").select(
        F.coalesce("label", F.lit(0)).alias("label"))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("flows"))
    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(_batch_writer(f"{out}/totals"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def balance_from_totals(spark: SparkSession, out: str) -> DataFrame:
    """Two rows, Normal and Attack, from the newest stored totals."""
    totals = spark.read.parquet(f"{out}/totals")
    newest = totals.agg(F.max("batch_id").alias("batch_id"))
    latest = totals.join(newest, "batch_id")
    wide = latest.agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("flows"))), F.lit(0)).alias("n0"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("flows"))), F.lit(0)).alias("n1"))
    rows = wide.select((F.col("n0") + F.col("n1")).alias("n"), F.expr(
        "stack(2, 0, 'Normal', n0, 1, 'Attack', n1) as (label, label_name, flows)"))
    return rows.select(F.col("label").cast("int"), "label_name", F.col("flows").cast("bigint"),
                       (safe_ratio(F.col("flows"), F.col("n")) * 100.0).alias("percent"))


def streaming_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running label balance from a stream of flows; returns the final two rows."""
    out = run_folder(spark, "streaming_label_balance")
    keys = truth_keys(ground_truth_scan(read_table(spark, folder, "attack_records")))
    run_label_balance(flow_stream(spark, folder, bytes_per_trigger=BATCH_BYTES), keys, out)
    return balance_from_totals(spark, out)
