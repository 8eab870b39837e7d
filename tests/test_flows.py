"""Flow assembly against a plain per-frame loop, plus the timeout boundary cases."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from flowlens.operators import cuts
from flowlens.operators import flows as fl
from flowlens.sources.tables import read_table

PACKET_SCHEMA = ("capture_file string, packet_no bigint, ts timestamp, ip_src string, "
                 "ip_dst string, port_src int, port_dst int, protocol int, length bigint, "
                 "tcp_flags int")
CAPTURE_SCHEMA = ("capture_file string, magic string, link_type int, snaplen int, "
                  "byte_size bigint, modified_at timestamp")
EPOCH = datetime.datetime(2026, 3, 2)


def _frames(spark, rows, captures=None):
    captures = captures or [("c.pcap", "a1b2c3d4", 1, 65535, 100, EPOCH)]
    return fl.capture_scan(spark.createDataFrame(rows, PACKET_SCHEMA),
                           spark.createDataFrame(captures, CAPTURE_SCHEMA))


def _at(ms):
    return EPOCH + datetime.timedelta(milliseconds=ms)


def _rules(spark, folder):
    return read_table(spark, folder, "app_rules")


def test_idle_cut_is_inclusive_and_active_clock_restarts(spark, folder):
    # Made-up conversation: gaps of 59,999 ms and exactly 60,000 ms, then frames every 50 s.
    times = [0, 59_999, 119_999, 1_000_000, 1_050_000, 1_100_000, 1_150_000, 1_200_000,
             1_250_000, 1_300_000]
    rows = [("c.pcap", i + 1, _at(t), "10.0.0.1", "10.0.0.2", 1234, 80, 6, 60, 16)
            for i, t in enumerate(times)]
    rows.append(("c.pcap", 99, _at(179_999), "10.0.0.2", "10.0.0.1", 80, 1234, 6, 60, 16))
    flows = fl.build_flows(_frames(spark, rows), _rules(spark, folder)).orderBy(
        "first_timestamp").collect()
    starts = [round(f.first_timestamp * 1000) - round(EPOCH.replace(
        tzinfo=datetime.timezone.utc).timestamp() * 1000) for f in flows]
    # 59,999 ms does not cut; 60,000 ms (at 119,999 and again at 179,999) does; frames every
    # 50 s from 1,000,000 start flows at 0, 150 and 300 s of that session.
    assert starts == [0, 119_999, 179_999, 1_000_000, 1_150_000, 1_300_000]
    assert all(f.duration < 120 for f in flows)
    # The flow opened by the server's frame is oriented from the server.
    assert flows[2].ip_src == "10.0.0.2" and flows[2].port_src == 80


def test_captures_admitted_and_repeats_removed(spark):
    # Made-up capture list: two admitted captures, an unknown magic and a partial download.
    captures = [("a.pcap", "a1b2c3d4", 1, 1, 1, EPOCH), ("b.pcapng", "0a0d0d0a", 1, 1, 1, EPOCH),
                ("c.pcap", "ffffffff", 1, 1, 1, EPOCH), ("d.pcap.partial", "a1b2c3d4", 1, 1, 1, EPOCH)]
    rows = []
    for name in ("a.pcap", "b.pcapng", "c.pcap", "d.pcap.partial"):
        rows.append((name, 1, _at(0), "10.0.0.1", "10.0.0.2", None, None, 1, 60, None))
        rows.append((name, 1, _at(0), "10.0.0.1", "10.0.0.2", None, None, 1, 60, None))
        rows.append((name, 2, _at(5), None, None, None, None, None, 42, None))
    out = _frames(spark, rows, captures).collect()
    assert sorted((r.capture_file, r.packet_no) for r in out) == [("a.pcap", 1), ("b.pcapng", 1)]
    assert all(r.port_src == 0 and r.port_dst == 0 for r in out)


def test_extract_flows_matches_frame_loop(spark, folder):
    frames = fl.capture_scan(read_table(spark, folder, "packet_records"),
                             read_table(spark, folder, "capture_files"))
    got = fl.build_flows(frames, _rules(spark, folder)).toPandas()
    fr = fl.with_conversation_key(frames).toPandas().sort_values(
        ["capture_file", "protocol", "end_a_ip", "end_a_port", "end_b_ip", "end_b_port",
         "ts_ms", "packet_no"])
    expect = []
    keys = ["capture_file", "protocol", "end_a_ip", "end_a_port", "end_b_ip", "end_b_port"]
    for _, g in fr.groupby(keys, sort=False):
        ts = g.ts_ms.to_numpy()
        groups, prev, start = [], None, None
        for i, t in enumerate(ts):
            if prev is None or t - prev >= 60_000 or t - start >= 120_000:
                groups.append([])
                start = t
            groups[-1].append(i)
            prev = t
        for idx in groups:
            sub = g.iloc[idx]
            gaps = np.diff(sub.ts_ms.to_numpy()).astype(float)
            src = sub.ip_src.iloc[0]
            fwd = sub.ip_src == src
            expect.append({
                "capture_file": sub.capture_file.iloc[0], "ip_src": src,
                "port_src": sub.port_src.iloc[0], "first_timestamp": sub.ts_ms.iloc[0] / 1000,
                "packets": len(sub), "bytes": sub.length.sum(),
                "packets_src2dst": int((fwd & (sub.port_src == sub.port_src.iloc[0])).sum()),
                "mean_ps": sub.length.mean(),
                "stddev_ps": sub.length.std(ddof=1) if len(sub) > 1 else 0.0,
                "mean_piat_ms": gaps.mean() if len(gaps) else 0.0,
                "stddev_piat_ms": gaps.std(ddof=1) if len(gaps) > 1 else 0.0,
                "syn_packets": int(((sub.tcp_flags.fillna(0).astype(int) & 2) != 0).sum()),
            })
    exp = pd.DataFrame(expect)
    key = ["capture_file", "ip_src", "port_src", "first_timestamp"]
    merged = got.merge(exp, on=key, suffixes=("", "_x"))
    assert len(merged) == len(got) == len(exp)
    for c in ["packets", "bytes", "packets_src2dst", "syn_packets"]:
        assert (merged[c] == merged[c + "_x"]).all(), c
    for c in ["mean_ps", "stddev_ps", "mean_piat_ms", "stddev_piat_ms"]:
        assert np.allclose(merged[c], merged[c + "_x"]), c
    assert (got.packets == got.packets_src2dst + got.packets_dst2src).all()
    assert (got.bytes_rev == got.bytes_dst2src).all()
    assert got.packets.sum() == len(fr)


def test_application_rules_order(spark):
    # Made-up rules and flows covering destination port, source port and protocol-only rules.
    rules = spark.createDataFrame(
        [(1, 6, 80, "HTTP"), (2, 17, 53, "DNS"), (3, 1, None, "ICMP")],
        "rule_id bigint, protocol int, port int, application_name string")
    flows = spark.createDataFrame(
        [(6, 5555, 80), (6, 80, 5555), (17, 53, 53), (1, 0, 0), (6, 1, 2)],
        "protocol int, port_src int, port_dst int")
    got = [r.application_name for r in fl.name_applications(flows, rules).orderBy(
        "protocol", "port_src").collect()]
    assert got == ["ICMP", "Unknown", "HTTP", "HTTP", "DNS"]


def test_assembly_drops_copies_itself(spark, folder):
    packets = read_table(spark, folder, "packet_records")
    captures = read_table(spark, folder, "capture_files")
    rules = _rules(spark, folder)
    raw = fl.build_flows(fl.capture_scan(packets, captures, dedupe=False), rules)
    clean = fl.build_flows(fl.capture_scan(packets, captures), rules)
    assert raw.count() == clean.count()
    assert raw.exceptAll(clean).count() == 0


def test_per_flow_pass_equals_per_frame_aggregation(spark, folder):
    frames = fl.capture_scan(read_table(spark, folder, "packet_records"),
                             read_table(spark, folder, "capture_files"))
    a = fl.assemble_flows(frames).toPandas()
    b = fl.flow_aggregates(fl.assign_flows(frames)).toPandas()
    key = ["capture_file", "protocol", "end_a_ip", "end_a_port", "end_b_ip", "end_b_port",
           "flow_no"]
    m = a.merge(b, on=key, suffixes=("", "_agg"))
    assert len(m) == len(a) == len(b)
    for c in [c for c in a.columns if c not in key]:
        if a[c].dtype.kind == "f":
            assert np.allclose(m[c], m[c + "_agg"], rtol=1e-9, atol=1e-9), c
        else:
            assert (m[c] == m[c + "_agg"]).all(), c


def test_a_flow_over_many_batches_has_the_same_figures():
    # Made-up frames of two conversations; the first one's flow lasts through many batches.
    rng = np.random.default_rng(3)
    n = 400
    frames = pd.DataFrame({
        "capture_file": "c.pcap", "protocol": np.repeat([6, 17], n // 2), "end_a_ip": "a", "end_a_port": 1,
        "end_b_ip": "b", "end_b_port": 2, "slab": 0, "packet_no": range(n),
        "ts_ms": np.concatenate([np.sort(rng.integers(0, 300_000, n // 2)) for _ in range(2)]),
        "from_a": rng.random(n) < 0.5, "length": rng.integers(60, 1500, n),
        "tcp_flags": rng.integers(0, 32, n)})

    def run(size):
        parts = [frames.iloc[i:i + size].reset_index(drop=True) for i in range(0, n, size)]
        return pd.concat(fl._flow_assembler(60_000, 120_000)(parts), ignore_index=True)

    whole = run(n)
    assert len(whole) == 6 and whole["packets"].sum() == n
    first = frames.iloc[:whole["packets"][0]]
    assert whole["squared_bytes"][0] == (first["length"] ** 2).sum()
    assert whole["squared_gaps"][0] == (first["ts_ms"].diff().dropna() ** 2).sum()
    for size in (1, 7, 64):
        pd.testing.assert_frame_equal(run(size)[whole.columns], whole, check_dtype=False)


def _session(kind: str, seed: int) -> list[int]:
    """Made-up frame times in ms of one long session: never silent for 60 s, or hardly ever."""
    rng = np.random.default_rng(seed)
    if kind == "regular":
        return list(range(0, 4_000_000, 7_919))
    top = 59_999 if kind == "unbroken" else 62_000
    return np.cumsum(rng.choice([0, 1, 3_000, 20_000, top], 900)).tolist()


@pytest.mark.parametrize("slab_ms", [50_000, 400_000])
def test_long_sessions_are_cut_alike_in_many_slabs(spark, monkeypatch, slab_ms):
    monkeypatch.setattr(cuts, "FAN_IN", 10)
    rows, expected, kinds = [], [], {80: "regular", 81: "unbroken", 82: "broken"}
    for port, kind in kinds.items():
        begun = last = None
        for i, t in enumerate(_session(kind, port)):
            rows.append(("c.pcap", len(rows) + 1, _at(t), "10.0.0.1", "10.0.0.2", 1234, port, 6, 60 + i, 16))
            if last is None or t - last >= 60_000 or t - begun >= 120_000:
                begun = t
                expected.append([port, t, t, 0, 0])
            last = t
            flow = expected[-1]
            flow[2:] = [t, flow[3] + 1, flow[4] + 60 + i]
    start = EPOCH.replace(tzinfo=datetime.timezone.utc).timestamp()
    frames = _frames(spark, rows)
    found = fl.assemble_flows(frames, slab_ms=slab_ms).orderBy("port_dst", "flow_no").collect()
    assert [[f.port_dst, round(1000 * (f.first_timestamp - start)), round(1000 * (f.last_timestamp - start)),
             f.packets, f.bytes] for f in found] == expected
    by_port = [sum(1 for e in expected if e[0] == p) for p in kinds]
    assert [f.flow_no for f in found] == [i + 1 for n in by_port for i in range(n)]
    walked = fl.flow_aggregates(fl.assign_flows(frames, slab_ms=slab_ms)).select(found[0].__fields__)
    assert all(np.allclose([a.mean_piat_ms, a.stddev_piat_ms, a.stddev_ps],
                           [b.mean_piat_ms, b.stddev_piat_ms, b.stddev_ps]) and a[:9] == b[:9]
               for a, b in zip(found, walked.orderBy("port_dst", "flow_no").collect(), strict=True))


@pytest.mark.parametrize("slab_ms", [50_000, 400_000, 3_600_000])
def test_idle_sessions_are_numbered_over_slabs_and_frames_are_shuffled_once(spark, tmp_path, slab_ms):
    # Made-up sessions; every third frame stands there three times, and some frames are not IP.
    rows, expected = [], []
    for port, kind in {80: "regular", 81: "unbroken", 82: "broken"}.items():
        last, session = None, 0
        for t in _session(kind, port):
            session += last is None or t - last >= 60_000
            last, number = t, len(rows) + 1
            rows += [("c.pcap", number, _at(t), "10.0.0.1", "10.0.0.2", 1234, port, 6, 60, 16)] * (
                3 if number % 3 == 0 else 1)
            expected.append(("c.pcap", number, session))
    rows += [("c.pcap", len(rows) + 1, _at(0), None, "10.0.0.2", None, None, 6, 60, None),
             ("c.pcap", len(rows) + 2, _at(0), "10.0.0.1", "10.0.0.2", None, None, None, 60, None),
             ("c.pcap", len(rows) + 3, _at(0), "10.0.0.1", "10.0.0.2", None, None, 1, 60, None)]
    expected.append(("c.pcap", len(rows), 1))
    spark.createDataFrame(rows, PACKET_SCHEMA).write.parquet(f"{tmp_path}/frames")
    captures = spark.createDataFrame([("c.pcap", "a1b2c3d4", 1, 65535, 100, EPOCH)], CAPTURE_SCHEMA)
    found = fl.idle_sessions(fl.capture_scan(spark.read.parquet(f"{tmp_path}/frames"), captures, dedupe=False),
                             slab_ms=slab_ms)
    assert sorted(map(tuple, found.collect())) == expected
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
