"""Raw capture files, and the whole analysis by command line.  All captures here are made up."""

from __future__ import annotations

import io
import ipaddress
import os
import struct

import pytest

from flowlens.__main__ import main
from flowlens.plans.analysis import current_run, run_capture_load
from flowlens.session import run_folder
from flowlens.sources import captures

ETHERNET, RAW_IP, COOKED = 1, 101, 113


def ip4(source="10.0.0.1", target="10.0.0.2", protocol=6, ports=(1000, 80), flags=2, fragment=0):
    body = struct.pack(">HH8xBB6x", *ports, 0x50, flags) if protocol == 6 else struct.pack(">HH4x", *ports)
    return struct.pack(">BBHHHBBH", 0x45, 0, 20 + len(body), 0, fragment, 64, protocol, 0) + \
        ipaddress.ip_address(source).packed + ipaddress.ip_address(target).packed + body


def ethernet(packet, kind=0x0800, tags=0):
    return bytes(12) + b"\x81\x00\x00\x05" * tags + struct.pack(">H", kind) + packet


def classic(frames, order="<", magic=0xA1B2C3D4, link=ETHERNET):
    """A classic capture of (seconds, fraction, bytes)."""
    return struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link) + b"".join(
        struct.pack(order + "IIII", s, part, len(data), len(data) + 7) + data for s, part, data in frames)


def block(order, kind, body):
    body += bytes(-len(body) % 4)
    size = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", kind) + size + body + size


def section(order):
    return block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))


def packet(order, ticks, data, interface=0):
    return block(order, 6, struct.pack(order + "5I", interface, ticks >> 32, ticks & 0xFFFFFFFF, len(data),
                                       len(data)) + data)


def read(data, slice_bytes=captures.SLICE_BYTES):
    """Frames of one file, slice by slice as tasks read them, and how the file ended."""
    rows = []
    *parts, end = captures.slices(io.BytesIO(data), "c", slice_bytes)
    for _, start, size, first, _, layout, _ in parts:
        piece = data[start:start + size]
        found = captures.walk(piece, captures.Layout(*captures.json.loads(layout))).frames
        if found:
            rows += captures.decode(piece, found, "c", first).to_pylist()
    return rows, end[-1]


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("magic,part", [(0xA1B2C3D4, 250_000), (0xA1B23C4D, 250_000_999)])
def test_classic_captures_in_any_byte_order(order, magic, part):
    (row,), problem = read(classic([(100, part, ethernet(ip4()))], order, magic))
    assert problem is None
    assert row["ts"].timestamp() == 100.25
    assert (row["ip_src"], row["ip_dst"], row["port_src"], row["port_dst"], row["protocol"],
            row["tcp_flags"], row["length"]) == ("10.0.0.1", "10.0.0.2", 1000, 80, 6, 2, 14 + 40 + 7)


def test_frames_keep_their_number_in_every_slice():
    frames = [(i, 0, ethernet(ip4(ports=(i, 80))) if i % 3 else ethernet(bytes(28), 0x0806))
              for i in range(50)]
    whole = read(classic(frames))
    assert [(r["packet_no"], r["port_src"]) for r in whole[0]] == [(i + 1, i) for i in range(50) if i % 3]
    # Slices shorter than a record as well as of several records.
    assert read(classic(frames), 20) == read(classic(frames), 300) == whole


def test_link_headers_tags_and_fragments():
    assert read(classic([(0, 0, ethernet(ip4(), tags=2))]))[0][0]["port_dst"] == 80
    assert read(classic([(0, 0, ip4())], link=RAW_IP))[0][0]["port_dst"] == 80
    assert read(classic([(0, 0, bytes(14) + b"\x08\x00" + ip4())], link=COOKED))[0][0]["port_dst"] == 80
    later = read(classic([(0, 0, ethernet(ip4(fragment=100)))]))[0][0]
    assert (later["protocol"], later["port_dst"], later["tcp_flags"]) == (6, 0, None)
    assert read(classic([(0, 0, ethernet(ip4())[:30])])) == ([], None)  # IP header cut off
    assert read(classic([(0, 0, ip4())], link=999)) == ([], None)


def test_ipv6_extension_headers():
    ends = ipaddress.ip_address("2001:db8::1").packed + ipaddress.ip_address("fe80::2").packed
    options = bytes([17, 1]) + bytes(14)
    data = struct.pack(">IHBB", 6 << 28, 24, 0, 64) + ends + options + struct.pack(">HH4x", 53, 5353)
    (row,), _ = read(classic([(0, 0, ethernet(data, 0x86DD))]))
    assert (row["ip_src"], row["ip_dst"], row["protocol"], row["port_src"], row["port_dst"],
            row["tcp_flags"]) == ("2001:db8::1", "fe80::2", 17, 53, 5353, None)


@pytest.mark.parametrize("slice_bytes", [16, 1 << 20])
def test_pcapng_sections_interfaces_and_clocks(slice_bytes):
    little = section("<") + block("<", 1, struct.pack("<HHI", ETHERNET, 0, 0)) + block(
        "<", 1, struct.pack("<HHI", RAW_IP, 0, 0) + struct.pack("<HHB3xHH", 9, 1, 9, 0, 0)) + packet(
        "<", 5_000_000, ethernet(ip4())) + packet("<", 7_500_000_000, ip4(protocol=17, ports=(5, 6)), 1)
    big = section(">") + block(">", 1, struct.pack(">HHI", ETHERNET, 0, 0)) + packet(
        ">", 9_000_000, ethernet(ip4())) + block(">", 3, struct.pack(">I", 54) + ethernet(ip4()))
    rows, problem = read(little + big, slice_bytes)
    assert problem is None
    assert [(r["packet_no"], r["ts"] and r["ts"].timestamp(), r["port_src"]) for r in rows] == [
        (1, 5.0, 1000), (2, 7.5, 5), (3, 9.0, 1000), (4, None, 1000)]


def test_damaged_captures_give_what_comes_before():
    good = classic([(0, 0, ethernet(ip4()))] * 2)
    assert [len(x) if isinstance(x, list) else x for x in read(good[:-5])] == [1, "ends within a record"]
    assert [len(x) if isinstance(x, list) else x for x in read(good + b"\xff" * 40)] == [2, "damaged record"]
    for junk in (b"", b"\xa1\xb2", b"no capture at all, only text"):
        assert read(junk) == ([], "not a capture")


def _save(folder, files):
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)


def test_folder_of_captures(spark, tmp_path):
    source = str(tmp_path / "in" / "a b" / "in")
    _save(source, {"x/one.pcap": classic([(1, 0, ethernet(ip4()))]), "two.pcapng": section("<"),
                   "bad.pcap": b"text", "notes.txt": b"text", "three.pcap.partial": classic([])})
    out = run_folder(spark, "captures")
    frames = run_capture_load(spark, source, out).collect()
    assert [(r.capture_file, r.packet_no, r.port_dst) for r in frames] == [("x/one.pcap", 1, 80)]
    report = spark.read.parquet(f"{out}/report").collect()
    assert sorted(tuple(r) for r in report) == [
        ("bad.pcap", False, 0, "not a capture"), ("two.pcapng", True, 0, None), ("x/one.pcap", True, 1, None)]


HEADERS = {"attack_records.csv": b"src_ip,src_port,dst_ip,dst_port,protocol,label\n10.0.0.9,7,10.0.0.2,22,6,1\n",
           "app_rules.csv": b"rule_id,protocol,port,application_name\n1,6,22,SSH\n"}


def test_commands_replace_earlier_results(spark, tmp_path, capsys):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    ssh = [(i * 200, 0, ethernet(ip4("10.0.0.9" if i % 2 else "10.0.0.1", ports=(7, 22)))) for i in range(20)]
    _save(source, {**HEADERS, "a.pcap": classic(ssh), "b.pcap": classic(ssh), "c.pcap": b"text"})
    main(["analyse", source, out], spark)
    first = current_run(out)
    assert capsys.readouterr().out.strip() == f"file:{first}"
    flows = spark.read.parquet(f"{first}/labelled_flows")
    assert (flows.count(), flows.where("label = 1").count(), flows.where("fan_in_dst = 2").count()) == (40, 20, 40)
    assert sorted(os.listdir(f"{first}/flows")) == ["a.csv", "b.csv"]
    assert {r.capture_file: r.status for r in spark.read.parquet(f"{first}/manifest").collect()} == {
        "a.pcap": "done", "b.pcap": "done", "c.pcap": "error", None: "total"}
    assert spark.read.parquet(f"{first}/detectors/recommendation").count() == 1

    # The second half alone, over the flow files of the first, gives the same flows and labels.
    main(["detect", f"{first}/flows", str(tmp_path / "again"), "--attacks", f"{source}/attack_records.csv"], spark)
    again = spark.read.parquet(f"{current_run(str(tmp_path / 'again'))}/labelled_flows")
    assert again.groupBy("label").count().orderBy("label").collect() == flows.groupBy("label").count().orderBy(
        "label").collect()

    _save(source, {"b.pcap": classic([])})
    main(["extract", source, out], spark)
    assert current_run(out) > first
    assert os.listdir(f"{current_run(out)}/flows") == ["a.csv"]


def test_a_folder_without_captures_gives_no_flows(spark, tmp_path):
    _save(str(tmp_path / "in"), HEADERS)
    main(["analyse", str(tmp_path / "in"), str(tmp_path / "out")], spark)
    flows = spark.read.parquet(f"{current_run(str(tmp_path / 'out'))}/labelled_flows")
    assert flows.count() == 0 and flows.columns[-3:] == ["fan_out_src", "fan_in_dst", "label"]
