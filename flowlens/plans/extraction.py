"""Capture jobs: admitted frames to flow records, flow files, manifests and capture reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowlens.operators import flows as fl
from flowlens.schemas import CONVERSATION_KEY, FLOW_COLUMNS, FLOW_KEY, FLOW_TYPES
from flowlens.session import file_system, new_run_id, run_folder, stored
from flowlens.sources.tables import read_table


def _frames(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return fl.capture_scan(read_table(spark, folder, "packet_records"),
                           read_table(spark, folder, "capture_files"), dedupe)


def _assigned(spark: SparkSession, folder: str) -> DataFrame:
    # The sorted walk drops copies itself, so no separate de-duplication shuffle.
    return fl.assign_flows(_frames(spark, folder, dedupe=False))


def _aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return fl.assemble_flows(_frames(spark, folder, dedupe=False))


def capture_scan(spark: SparkSession, folder: str) -> DataFrame:
    """IP frames of admitted captures, repeats removed, NULL ports as 0."""
    return _frames(spark, folder)


def flow_key(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation key of every admitted frame."""
    keyed = fl.with_conversation_key(_frames(spark, folder))
    return keyed.select("capture_file", "packet_no", *CONVERSATION_KEY[1:])


def flow_idle_split(spark: SparkSession, folder: str) -> DataFrame:
    """Session number of every frame within its conversation (60 s idle cuts)."""
    return fl.idle_sessions(_frames(spark, folder, dedupe=False))


def flow_active_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flow number of every frame within its conversation (idle and 120 s active cuts)."""
    return _assigned(spark, folder).select("capture_file", "packet_no", "flow_no")


def flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: first and last time, duration, frames and bytes."""
    return _aggregates(spark, folder).select(
        *FLOW_KEY, "first_timestamp", "last_timestamp", "duration", "packets", "bytes")


def flow_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: orientation by its first frame and counts each way."""
    return _aggregates(spark, folder).select(
        *FLOW_KEY, "ip_src", "port_src", "ip_dst", "port_dst", "packets_src2dst",
        "packets_dst2src", "bytes_src2dst", "bytes_dst2src")


def flow_packet_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: mean and sample deviation of frame length."""
    return _aggregates(spark, folder).select(*FLOW_KEY, "mean_ps", "stddev_ps")


def flow_interarrival_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: mean and sample deviation of gaps between frames, ms."""
    return _aggregates(spark, folder).select(*FLOW_KEY, "mean_piat_ms", "stddev_piat_ms")


def flow_tcp_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: frames carrying SYN, ACK, FIN, RST and PSH."""
    return _aggregates(spark, folder).select(
        *FLOW_KEY, "syn_packets", "ack_packets", "fin_packets", "rst_packets", "psh_packets")


def flow_application(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow: application named by the port and protocol rules."""
    named = fl.name_applications(_aggregates(spark, folder),
                                 read_table(spark, folder, "app_rules"))
    return named.select(*FLOW_KEY, "application_name")


def extract_flows(spark: SparkSession, folder: str) -> DataFrame:
    """All admitted frames assembled into 25-column flow records."""
    flows = fl.build_flows(_frames(spark, folder, dedupe=False),
                           read_table(spark, folder, "app_rules"))
    return fl.export_columns(flows)


def manifest(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """``capture_status`` of the capture-named files in a capture list, told by their magic number."""
    return capture_status(captures.where(fl.is_capture_name(F.col("capture_file"))).select(
        "capture_file", F.col("magic").isin(*fl.CAPTURE_MAGICS).alias("readable")), flows)


def capture_status(files: DataFrame, flows: DataFrame) -> DataFrame:
    """Per file (``capture_file, readable``): status, flow count and output file name, plus a total.

    ``flows`` are extracted flows with ``capture_file``; they are counted per capture
    (combined map-side) before the join with the capture list.
    """
    counts = flows.groupBy("capture_file").agg(F.count(F.lit(1)).alias("_n"))
    rows = files.join(counts, "capture_file", "left").select(
        "capture_file",
        F.when(~F.col("readable"), "error").when(F.coalesce("_n", F.lit(0)) == 0, "empty")
        .otherwise("done").alias("status"),
        F.when(F.col("readable"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("flow_count"))
    rows = rows.withColumn("csv_file", F.when(
        F.col("status") == "done", F.regexp_replace("capture_file", r"\.[^./]*$", ".csv")))
    total = rows.agg(F.coalesce(F.sum("flow_count"), F.lit(0)).cast("bigint")
                     .alias("flow_count")).select(
        F.lit(None).cast("string").alias("capture_file"), F.lit("total").alias("status"),
        "flow_count", F.lit(None).cast("string").alias("csv_file"))
    return rows.unionByName(total)


def extraction_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: done, empty or error, its flow count and CSV name, plus a total."""
    return manifest(read_table(spark, folder, "capture_files"), extract_flows(spark, folder))


def write_flow_files(flows: DataFrame, out: str) -> None:
    """One headed CSV per capture with flows, under ``out/flows`` and its manifest name.

    Rows are partitioned and sorted by file name and written as they stream by.  A file appears
    under its name only when complete, so a repeated task or a later run replaces it.
    """
    columns = [F.col(c) for c in FLOW_COLUMNS]
    rows = flows.select(F.regexp_replace("capture_file", r"\.[^./]*$", ".csv").alias("csv_file"),
                        *columns).repartition("csv_file").sortWithinPartitions("csv_file")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(out)
        name = partial = writer = None

        def finish() -> None:
            writer.close()
            system.move(partial, f"{root}/flows/{name}")

        for batch in batches:
            names = batch.column(0).to_pylist()
            starts = [i for i, n in enumerate(names) if i == 0 or n != names[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                part = batch.slice(start, end - start).drop_columns(["csv_file"])
                if names[start] != name:
                    if writer is not None:
                        finish()
                    name = names[start]
                    partial = f"{root}/flows/{name}.{uuid.uuid4().hex}.partial"
                    system.create_dir(partial.rsplit("/", 1)[0], recursive=True)
                    writer = csv.CSVWriter(system.open_output_stream(partial), part.schema)
                writer.write_batch(part)
        if writer is not None:
            finish()
        yield from ()

    rows.mapInArrow(save, "csv_file string").count()


def run_extraction(spark: SparkSession, packets: DataFrame, captures: DataFrame,
                   rules: DataFrame, out: str) -> DataFrame:
    """Extract every capture: flow CSVs and a manifest under ``out``; returns the flows.

    Flows are written once as Parquet (``out/flow_table/run=<id>``) and everything else reads that,
    so the assembly runs a single time and later steps do not depend on its lineage.  An
    unreadable capture only shows up as 'error' in the manifest (``out/manifest/run=<id>``).  A later
    run into the same folder replaces the captures' CSV files and returns its own flows only; ids of
    runs sort by time.
    """
    run = f"run={new_run_id()}"
    flows = fl.export_columns(fl.build_flows(fl.capture_scan(packets, captures, dedupe=False),
                                             rules))
    flows.write.parquet(f"{out}/flow_table/{run}")
    table = spark.read.parquet(f"{out}/flow_table/{run}")
    write_flow_files(table, out)
    manifest(captures, table).write.parquet(f"{out}/manifest/{run}")
    return table


def extract_flow_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all captures into per-capture CSV files and a manifest in a new folder."""
    return run_extraction(spark, read_table(spark, folder, "packet_records"),
                          read_table(spark, folder, "capture_files"),
                          read_table(spark, folder, "app_rules"),
                          run_folder(spark, "extract_flow_files"))


def capture_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: repeats, non-IP frames and clock steps back."""
    return fl.capture_quality_report(read_table(spark, folder, "packet_records"))


def flow_cut_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture: conversations, idle cuts, active cuts and flows."""
    return fl.flow_cut_summary(_assigned(spark, folder))


COMPLETED = ("capture_file string, byte_size bigint, modified_at timestamp, "
             "finished_at timestamp, run string")


def _read_state(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A state table with its declared schema; empty before the first run has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _completed(spark: SparkSession, out: str) -> DataFrame:
    """Latest completion record per capture, with the run that holds its flows."""
    latest = F.max_by(F.struct("byte_size", "modified_at", "run"), F.struct("finished_at", "run"))
    return _read_state(spark, f"{out}/completed", COMPLETED).groupBy("capture_file").agg(
        latest.alias("_s")).select("capture_file", "_s.*")


def extract_incrementally(spark: SparkSession, packets: DataFrame, captures: DataFrame,
                          rules: DataFrame, out: str) -> DataFrame:
    """Extract only captures not yet completed (or changed since); safe to stop and rerun.

    State lives under ``out`` and only grows.  Each run writes the flows of the pending captures
    to ``flows/run=<id>`` and then appends the captures it completed, with their size and
    modification time, to ``completed``.  A capture's flows are those of its latest completed
    run, so a changed capture is replaced whole, even by no flows at all, and what a stopped run
    left behind is never read.  Each run's manifest goes to ``manifests/run=<id>``.  Returns the
    full flow output.
    """
    admitted = fl.admitted_captures(captures).select("capture_file", "byte_size", "modified_at")
    run = f"r{uuid.uuid4().hex[:12]}"
    pending = stored(spark, admitted.join(
        _completed(spark, out).drop("run"), ["capture_file", "byte_size", "modified_at"],
        "left_anti"), "pending")
    if not pending.isEmpty():
        names = pending.select("capture_file")
        frames = fl.capture_scan(packets.join(names, "capture_file", "left_semi"), captures,
                                 dedupe=False)
        flows = fl.export_columns(fl.build_flows(frames, rules))
        flows.write.parquet(f"{out}/flows/run={run}")
        written = spark.read.schema(flows.schema).parquet(f"{out}/flows/run={run}")
        manifest(captures.join(names, "capture_file", "left_semi"), written) \
            .write.parquet(f"{out}/manifests/run={run}")
        pending.withColumn("finished_at", F.current_timestamp()) \
            .write.parquet(f"{out}/completed/run={run}")
    return read_flow_output(spark, out)


def read_flow_output(spark: SparkSession, out: str) -> DataFrame:
    """The incremental flow output with ``capture_file`` first and the 25 flow columns."""
    schema = StructType([StructField("capture_file", StringType()),
                         *[StructField(c, FLOW_TYPES[c]) for c in FLOW_COLUMNS],
                         StructField("run", StringType())])
    current = _completed(spark, out).select("capture_file", "run")
    return _read_state(spark, f"{out}/flows", schema).join(
        current, ["capture_file", "run"]).select("capture_file", *FLOW_COLUMNS)


def incremental_capture_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental extraction twice into a new folder; the second run finds nothing
    pending, and the output holds every capture's flows once."""
    out = run_folder(spark, "incremental_capture_extraction")
    args = (read_table(spark, folder, "packet_records"), read_table(spark, folder, "capture_files"),
            read_table(spark, folder, "app_rules"))
    extract_incrementally(spark, *args, out)
    return extract_incrementally(spark, *args, out)


# Reference SQL (DuckDB dialect) over the input tables registered as views.
CAPTURE_SCAN_SQL = """
SELECT DISTINCT ON (p.capture_file, p.packet_no) p.capture_file, p.packet_no, p.ts, p.ip_src,
  p.ip_dst, coalesce(p.port_src, 0) AS port_src, coalesce(p.port_dst, 0) AS port_dst,
  p.protocol, p.length, p.tcp_flags
FROM packet_records p JOIN capture_files c USING (capture_file)
WHERE (c.capture_file LIKE '%.pcap' OR c.capture_file LIKE '%.pcapng')
  AND c.magic IN ('a1b2c3d4', 'd4c3b2a1', '0a0d0d0a')
  AND p.protocol IS NOT NULL AND p.ip_src IS NOT NULL AND p.ip_dst IS NOT NULL
"""

CAPTURE_QUALITY_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (capture_file, packet_no) * FROM packet_records),
o AS (SELECT *, lag(ts) OVER (PARTITION BY capture_file ORDER BY packet_no) AS prev_ts FROM f)
SELECT capture_file,
  (SELECT count(*) FROM packet_records r WHERE r.capture_file = o.capture_file) AS rows,
  count(*) AS frames,
  (SELECT count(*) FROM packet_records r WHERE r.capture_file = o.capture_file) - count(*)
    AS repeated_rows,
  count(*) FILTER (WHERE protocol IS NULL OR ip_src IS NULL OR ip_dst IS NULL) AS non_ip_frames,
  count(*) FILTER (WHERE ts < prev_ts) AS out_of_order, min(ts) AS first_ts, max(ts) AS last_ts
FROM o GROUP BY capture_file
"""
