"""Parsers of flow CSV lines and positional attack lists, and written-file round trips."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from flowlens.plans import extraction
from flowlens.session import checkpoint_root, discard, intermediates, run_folder, stored
from flowlens.sources import ground_truth
from flowlens.sources.tables import read_table

LINES = "source_file string, line_no bigint, text string"


def test_flow_csv_is_parsed_as_a_session_s_first_query(spark, tmp_path):
    # Made-up lines; how Spark numbers columns differs in a fresh session.
    spark.createDataFrame([("a.csv", 1, "ip_src,packets"), ("a.csv", 2, "10.0.0.1,3")], LINES).write.parquet(
        str(tmp_path / "lines"))
    code = ("import sys; from flowlens.session import build_session; "
            "from flowlens.sources.flow_csv import flow_csv_scan; "
            "print('rows', flow_csv_scan(build_session('local[1]').read.parquet(sys.argv[1])).count())")
    run = subprocess.run([sys.executable, "-c", code, str(tmp_path / "lines")], capture_output=True, text=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), timeout=300)
    assert "rows 1" in run.stdout, run.stderr[-2000:]


def test_positional_attack_lists(spark):
    # Made-up attack lines: tab file with a header, space-run file without, short line.
    rows = [
        ("t.gt", 1, "Stime\tLtime\tsrcip\tdstip\tsport\tdsport\tproto\tlabel"),
        ("t.gt", 2, "1000\t2000\t1.1.1.1\t2.2.2.2\t10\t80\t6\t1"),
        ("s.gt", 1, "  3000   4000   1.1.1.1   3.3.3.3   11   25   6   1   Generic "),
        ("s.gt", 2, "5000 6000 1.1.1.1 3.3.3.3 x 25 6"),
        ("s.gt", 3, "5000 6000 1.1.1.1"),
        ("s.gt", 4, ""),
        ("r.gt", 1, "\r"), ("r.gt", 2, "start end source destination port port protocol\r"),
    ]
    got = {(r.source_file, r.line_no): r for r in
           ground_truth.ground_truth_scan_delimited(spark.createDataFrame(rows, LINES)).collect()}
    assert sorted(got) == [("s.gt", 1), ("s.gt", 2), ("t.gt", 2)]
    assert got[("s.gt", 1)].port_dst == 25 and got[("s.gt", 1)].ip_dst == "3.3.3.3"
    assert got[("s.gt", 2)].port_src is None
    assert got[("t.gt", 2)].first_timestamp == 1000.0


def test_changed_capture_without_flows_replaces_the_old_ones(spark, folder):
    out = run_folder(spark, "emptied")
    packets, captures, rules = (read_table(spark, folder, t) for t in (
        "packet_records", "capture_files", "app_rules"))
    name = extraction.extract_flows(spark, folder).first().capture_file
    one = captures.where(F.col("capture_file") == name)
    none = packets.limit(0)
    assert extraction.extract_incrementally(spark, none, one, rules, out).count() == 0
    changed = one.withColumn("byte_size", F.col("byte_size") + 1)
    assert extraction.extract_incrementally(spark, packets, changed, rules, out).count() > 0
    again = one.withColumn("byte_size", F.col("byte_size") + 2)
    assert extraction.extract_incrementally(spark, none, again, rules, out).count() == 0


def test_incremental_extraction_resumes(spark, folder):
    out = run_folder(spark, "incremental")
    packets = read_table(spark, folder, "packet_records")
    captures = read_table(spark, folder, "capture_files")
    rules = read_table(spark, folder, "app_rules")
    names = sorted(r.capture_file for r in captures.collect())
    half = captures.where(F.col("capture_file").isin(names[: len(names) // 2]))
    extraction.extract_incrementally(spark, packets, half, rules, out)
    extraction.extract_incrementally(spark, packets, captures, rules, out)
    final = extraction.extract_incrementally(spark, packets, captures, rules, out)
    full = extraction.extract_flows(spark, folder)
    assert final.count() == full.count()
    assert final.exceptAll(full).count() == 0


def test_intermediate_tables_are_removed(spark):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    with intermediates(spark):
        first = stored(spark, spark.range(5), "first")
        second = stored(spark, first.where("id > 1"), "second")
        discard(first)
        assert second.count() == 3 and len(set(os.listdir(root)) - before) == 1
    assert set(os.listdir(root)) == before
