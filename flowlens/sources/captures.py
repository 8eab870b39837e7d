"""Raw packet captures (classic or pcapng, either byte order) read into one frame table.

A capture can only be read from its start, since each record tells where the next one begins.  One
pass therefore walks the record headers of every file and notes slices of some megabytes, each with
its first frame number and the layout in force there.  A second pass decodes all slices in parallel,
so one huge capture doesn't end up in one task.

Files are chosen by name: ``.pcap`` and ``.pcapng``, also in subfolders.  As elsewhere in Spark, names
that start with ``_`` or ``.`` are left out.  A file without a capture's header is reported and gives
no frames.  One that ends within a record, or has an impossible record length, is reported and gives
the frames before that place.
"""

from __future__ import annotations

import json
import socket
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import file_system, qualified, ship_package, stored

FRAMES = ("capture_file string, packet_no bigint, ts timestamp, ip_src string, ip_dst string, "
          "port_src int, port_dst int, protocol int, length bigint, tcp_flags int")
SLICES = ("capture_file string, start bigint, size bigint, first_no bigint, frames bigint, "
          "layout string, problem string")
#: Bytes of a slice, and the longest record taken for a real one.
SLICE_BYTES = 16 << 20
MAX_RECORD = 64 << 20

#: Magic numbers of classic captures: fractions of a second that their times count.
CLASSIC = {0xA1B2C3D4: 10**6, 0xA1B23C4D: 10**9}
SECTION, INTERFACE, OLD_PACKET, SIMPLE_PACKET, PACKET = 0x0A0D0D0A, 1, 2, 3, 6
#: Link types: length of the link header, and where in it the network protocol stands (-1: nowhere,
#: the IP version tells).
LINKS = {0: (4, -1), 1: (14, 12), 12: (0, -1), 14: (0, -1), 101: (0, -1), 108: (4, -1),
         113: (16, 14), 228: (0, -1), 229: (0, -1), 276: (20, 0)}
VLAN_TAGS = (0x8100, 0x88A8, 0x9100)
#: IPv6 extension headers; the fragment and authentication headers count their length differently.
FRAGMENT, AUTHENTICATION = 44, 51
EXTENSIONS = (0, 43, FRAGMENT, AUTHENTICATION, 60, 135)
NO_TIME = np.iinfo(np.int64).min
LAST_TIME = 253_402_300_800_000_000  # the year 10000, in microseconds


class Layout(NamedTuple):
    """How a capture's records are written from some place on."""

    classic: bool
    order: str
    #: (link type, longest stored frame, ticks a second, seconds to add) of each interface
    interfaces: list


class Walk(NamedTuple):
    """Whole records in a stretch: frames as (start, stored, length, link type, microseconds)."""

    frames: list
    used: int
    layout: Layout
    damaged: bool


def file_layout(data: bytes) -> tuple[Layout, int] | None:
    """Layout and length of a capture's file header; None if this isn't one."""
    if data[:4] == b"\x0a\x0d\x0d\x0a" and data[8:12] in (b"\x4d\x3c\x2b\x1a", b"\x1a\x2b\x3c\x4d"):
        return Layout(False, "<", []), 0
    for order in "<>":
        if len(data) >= 24:
            magic, _, _, _, _, snap, link = struct.unpack_from(order + "IHHiIII", data)
            if magic in CLASSIC:
                return Layout(True, order, [(link & 0xFFFF, snap, CLASSIC[magic], 0)]), 24
    return None


def _micros(ticks: int, a_second: int, offset: int = 0) -> int:
    value = offset * 10**6 + ticks * 10**6 // a_second
    return value if abs(value) < LAST_TIME else NO_TIME


def _interface(body: bytes, order: str) -> tuple[int, int, int, int]:
    """Link type, longest frame and clock of an interface description."""
    link, _, snap = struct.unpack_from(order + "HHI", body)
    a_second, offset, at = 10**6, 0, 8
    while at + 4 <= len(body):
        option, size = struct.unpack_from(order + "HH", body, at)
        value = body[at + 4:at + 4 + size]
        if option == 0:
            break
        if option == 9 and len(value) == 1:
            a_second = 2 ** (value[0] & 127) if value[0] & 128 else 10 ** value[0]
        if option == 14 and len(value) == 8:
            offset, = struct.unpack(order + "q", value)
        at += 4 + size + -size % 4
    return link, snap, a_second, offset


def _walk_classic(data: bytes, layout: Layout) -> Walk:
    head, frames, at = struct.Struct(layout.order + "IIII"), [], 0
    link, _, a_second, _ = layout.interfaces[0]
    while at + 16 <= len(data):
        seconds, part, kept, length = head.unpack_from(data, at)
        if kept > MAX_RECORD:
            return Walk(frames, at, layout, True)
        if at + 16 + kept > len(data):
            break
        frames.append((at + 16, kept, length, link, _micros(part, a_second, seconds)))
        at += 16 + kept
    return Walk(frames, at, layout, False)


def _walk_blocks(data: bytes, layout: Layout) -> Walk:
    frames, at = [], 0
    _, order, interfaces = layout
    while at + 12 <= len(data):
        new_section = data[at:at + 4] == b"\x0a\x0d\x0d\x0a"
        if new_section:
            order, interfaces = ("<" if data[at + 8] == 0x4D else ">"), []
        kind, size = struct.unpack_from(order + "II", data, at)
        body = at + 8
        if size < 12 or size % 4 or size > MAX_RECORD:
            return Walk(frames, at, Layout(False, order, interfaces), True)
        if at + size > len(data):
            break
        if kind == INTERFACE and size >= 20:
            interfaces = [*interfaces, _interface(data[body:at + size - 4], order)]
        elif kind in (PACKET, OLD_PACKET) and size >= 32:
            which, high, low, kept, length = struct.unpack_from(order + "IIIII", data, body)
            if kind == OLD_PACKET:
                which, = struct.unpack_from(order + "H", data, body)
            if which >= len(interfaces) or kept > size - 32:
                return Walk(frames, at, Layout(False, order, interfaces), True)
            link, _, a_second, offset = interfaces[which]
            frames.append((body + 20, kept, length, link, _micros(high << 32 | low, a_second, offset)))
        elif kind == SIMPLE_PACKET and size >= 16:
            if not interfaces:
                return Walk(frames, at, Layout(False, order, interfaces), True)
            length, = struct.unpack_from(order + "I", data, body)
            link, snap, _, _ = interfaces[0]
            frames.append((body + 4, min(length, snap or length, size - 16), length, link, NO_TIME))
        at += size
    return Walk(frames, at, Layout(False, order, interfaces), False)


def walk(data: bytes, layout: Layout) -> Walk:
    """Go through the whole records at the start of ``data``."""
    return _walk_classic(data, layout) if layout.classic else _walk_blocks(data, layout)


def slices(file, name: str, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Rows of ``SLICES`` for an open capture, and a last one that tells how it ended."""
    opened = file_layout(file.read(24))
    if opened is None:
        yield name, 0, 0, 1, 0, None, "not a capture"
        return
    layout, start = opened
    first, problem, wanted = 1, None, slice_bytes
    while problem is None:
        file.seek(start)
        data = file.read(wanted)
        if not data:
            break
        found = walk(data, layout)
        if found.used:
            yield name, start, found.used, first, len(found.frames), json.dumps(layout), None
        if found.damaged:
            problem = "damaged record"
        elif not found.used and len(data) < wanted:
            problem = "ends within a record"
        # A record longer than a slice is read again, whole.
        wanted = slice_bytes if found.used else 2 * wanted
        start, first, layout = start + found.used, first + len(found.frames), found.layout \
            if found.used else layout
    yield name, start, 0, first, 0, None, problem


def _addresses(raw: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Addresses as text; each distinct one is written out once."""
    cells = raw[at[:, None] + np.arange(size)]
    packed = pa.Array.from_buffers(pa.binary(size), len(at), [None, pa.py_buffer(cells.tobytes())])
    known = packed.dictionary_encode()
    family = socket.AF_INET if size == 4 else socket.AF_INET6
    names = np.array([socket.inet_ntop(family, x) for x in known.dictionary.to_pylist()], dtype=object)
    return names[known.indices.to_numpy()]


def decode(data: bytes, frames: list, name: str, first_no: int) -> pa.RecordBatch:
    """The IP frames among ``frames`` as rows of ``FRAMES``, all frames worked on at once.

    A frame whose IP header isn't stored whole is no IP frame.  Later fragments have no ports.
    """
    start, kept, length, link, micros = np.array(frames, dtype=np.int64).reshape(-1, 5).T
    raw = np.frombuffer(data, dtype=np.uint8)
    end = start + kept

    def byte(at):
        return raw[np.minimum(at, len(raw) - 1)].astype(np.int64)

    def pair(at):
        return byte(at) << 8 | byte(at + 1)

    at, network = start.copy(), np.zeros_like(start)
    for number, (size, place) in LINKS.items():
        here = link == number
        at[here] += size
        if place >= 0:
            network[here] = pair(start[here] + place)
        else:
            version = byte(at[here]) >> 4
            network[here] = np.where(version == 4, 0x0800, np.where(version == 6, 0x86DD, 0))
    while (tagged := np.isin(network, VLAN_TAGS) & (at + 4 <= end)).any():
        network = np.where(tagged, pair(at + 2), network)
        at = np.where(tagged, at + 4, at)
    version = byte(at) >> 4
    v4 = (network == 0x0800) & (version == 4) & (at + 20 <= end)
    v6 = (network == 0x86DD) & (version == 6) & (at + 40 <= end)

    protocol = np.where(v4, byte(at + 9), byte(at + 6))
    body = at + np.where(v4, 4 * (byte(at) & 15), 40)
    later = v4 & (pair(at + 6) & 0x1FFF > 0)
    while (more := v6 & ~later & np.isin(protocol, EXTENSIONS) & (body + 8 <= end)).any():
        size = np.select([protocol == FRAGMENT, protocol == AUTHENTICATION],
                         [8, 4 * (byte(body + 1) + 2)], 8 * (byte(body + 1) + 1))
        later |= more & (protocol == FRAGMENT) & (pair(body + 2) >> 3 > 0)
        protocol = np.where(more, byte(body), protocol)
        body = np.where(more, body + size, body)

    ported = ~later & np.isin(protocol, (6, 17)) & (body + 4 <= end)
    flagged = ~later & (protocol == 6) & (body + 14 <= end)
    source, target = np.empty(len(start), dtype=object), np.empty(len(start), dtype=object)
    for rows, size, place in ((v4, 4, 12), (v6, 16, 8)):
        source[rows] = _addresses(raw, at[rows] + place, size)
        target[rows] = _addresses(raw, at[rows] + place + size, size)
    ip = v4 | v6
    columns = {
        "capture_file": pa.array([name] * int(ip.sum()), pa.string()),
        "packet_no": pa.array(first_no + np.flatnonzero(ip), pa.int64()),
        "ts": pa.array(micros[ip], pa.int64(), mask=micros[ip] == NO_TIME).cast(
            pa.timestamp("us", tz="UTC")),
        "ip_src": pa.array(source[ip], pa.string()), "ip_dst": pa.array(target[ip], pa.string()),
        "port_src": pa.array(np.where(ported, pair(body), 0)[ip], pa.int32()),
        "port_dst": pa.array(np.where(ported, pair(body + 2), 0)[ip], pa.int32()),
        "protocol": pa.array(protocol[ip], pa.int32()), "length": pa.array(length[ip], pa.int64()),
        "tcp_flags": pa.array(byte(body + 13)[ip], pa.int32(), mask=~flagged[ip])}
    return pa.RecordBatch.from_pydict(columns)


def read_capture_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """IP frames of all captures below ``folder``, and a report with one row a capture.

    Frames are numbered from 1 among all frames of their file; ``capture_file`` is the path below
    the folder.  The report tells ``capture_file, readable, frames, problem``.
    """
    ship_package(spark)
    root = qualified(spark, folder)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = file_system(root)
        columns = [c.split()[0] for c in SLICES.split(", ")]
        for batch in batches:
            for name in batch["capture_file"]:
                with system.open_input_file(f"{base}/{name}") as file:
                    for row in slices(file, name):
                        yield pd.DataFrame([row], columns=columns)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['capture_file']}") as file:
                    file.seek(row["start"])
                    data = file.read(row["size"])
                found = walk(data, Layout(*json.loads(row["layout"]))).frames
                yield decode(data, found, row["capture_file"], row["first_no"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.{pcap,pcapng}").load(folder).select(
        F.substr("path", F.lit(len(root) + 2)).alias("capture_file"))
    found = stored(spark, files.mapInPandas(cut, SLICES), "capture-slices")
    filled = found.where("frames > 0")
    # Rows of slices are tiny, so their number decides about the tasks, not their size.
    tasks = min(max(filled.count(), 1), 20_000)
    report = found.groupBy("capture_file").agg(
        F.max(F.col("layout").isNotNull() | ~F.col("problem").eqNullSafe("not a capture")).alias("readable"),
        F.sum("frames").alias("frames"), F.max("problem").alias("problem"))
    return filled.repartition(tasks).mapInArrow(frames, FRAMES), report
