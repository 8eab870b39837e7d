"""Column names, types and fixed lists shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of a flow record, in the order the flow meter exports them.
FLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("first_timestamp", T.DoubleType()),
    ("last_timestamp", T.DoubleType()),
    ("ip_src", T.StringType()),
    ("ip_dst", T.StringType()),
    ("port_src", T.IntegerType()),
    ("port_dst", T.IntegerType()),
    ("protocol", T.IntegerType()),
    ("application_name", T.StringType()),
    ("duration", T.DoubleType()),
    ("packets", T.LongType()),
    ("bytes", T.LongType()),
    ("bytes_rev", T.LongType()),
    ("packets_src2dst", T.LongType()),
    ("packets_dst2src", T.LongType()),
    ("bytes_src2dst", T.LongType()),
    ("bytes_dst2src", T.LongType()),
    ("mean_ps", T.DoubleType()),
    ("stddev_ps", T.DoubleType()),
    ("mean_piat_ms", T.DoubleType()),
    ("stddev_piat_ms", T.DoubleType()),
    ("syn_packets", T.LongType()),
    ("ack_packets", T.LongType()),
    ("fin_packets", T.LongType()),
    ("rst_packets", T.LongType()),
    ("psh_packets", T.LongType()),
]
FLOW_COLUMNS: list[str] = [name for name, _ in FLOW_FIELDS]
FLOW_TYPES: dict[str, T.DataType] = dict(FLOW_FIELDS)

# The eighteen model features, in feature-vector slot order.  Slots 5 and 6 are the derived
# fan features; ports are treated as plain magnitudes.
FEATURE_COLUMNS: list[str] = [
    "duration", "packets", "bytes", "bytes_rev", "fan_out_src", "fan_in_dst",
    "port_src", "port_dst", "packets_src2dst", "packets_dst2src", "mean_ps", "stddev_ps",
    "mean_piat_ms", "stddev_piat_ms", "syn_packets", "ack_packets", "fin_packets",
    "rst_packets",
]

# What the flow meter itself calls some of these figures, for exports that weren't renamed.
METER_FEATURE_COLUMNS: list[str] = [
    "src2dst_packets", "dst2src_packets", "src2dst_bytes", "dst2src_bytes",
    "bidirectional_packets", "bidirectional_bytes", "bidirectional_duration_ms",
]
# Columns that can order flows in time, the preferred one first.
TIME_COLUMNS: list[str] = ["first_timestamp", "bidirectional_first_seen_ms", "timestamp"]

# Application names the detectors are trained for, matched exactly (case and spaces count).
MODELLED_APPLICATIONS: list[str] = ["HTTP", "IMAP", "DNS", "SMTP", "ICMP", "SSH", "FTP"]

# The directed 5-tuple that identifies an attack key, in flow-table names.
KEY_COLUMNS: list[str] = ["ip_src", "port_src", "ip_dst", "port_dst", "protocol"]

# Conversation key of an assembled flow: one capture, one protocol, two ordered endpoints.
CONVERSATION_KEY: list[str] = [
    "capture_file", "protocol", "end_a_ip", "end_a_port", "end_b_ip", "end_b_port",
]
FLOW_KEY: list[str] = CONVERSATION_KEY + ["flow_no"]

# Capture magic numbers (first four bytes, hex) that the capture reader accepts: classic
# captures in either byte order, and pcapng.
CAPTURE_MAGICS: list[str] = ["a1b2c3d4", "d4c3b2a1", "0a0d0d0a"]
CAPTURE_SUFFIXES: list[str] = [".pcap", ".pcapng"]

# Flow-meter timeouts, milliseconds.
IDLE_TIMEOUT_MS = 60_000
ACTIVE_TIMEOUT_MS = 120_000

# TCP flag bits counted per flow.
TCP_FLAG_BITS: dict[str, int] = {
    "syn_packets": 2, "ack_packets": 16, "fin_packets": 1, "rst_packets": 4, "psh_packets": 8,
}

CLASS_NAMES: dict[int, str] = {0: "Normal", 1: "Attack"}

DEFAULT_SEED = 42
DEFAULT_TEST_SIZE_DIVISOR = 5  # 20 % test split, computed exactly as ceil(n / 5)
DEFAULT_FOLDS = 5
DEFAULT_K = 5


def flow_schema(prefix: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    """StructType of the flow record, optionally preceded by extra columns."""
    fields = [T.StructField(n, t, True) for n, t in (prefix or [])]
    fields += [T.StructField(n, t, True) for n, t in FLOW_FIELDS]
    return T.StructType(fields)
