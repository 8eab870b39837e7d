"""Flow assembly: capture frames to bidirectional flow records.

A conversation is one capture, one protocol and an unordered pair of endpoints.  Within a
conversation, frames (ordered by millisecond time, then frame number) start a new session after
a silence of ``idle_ms`` or more, and a new flow once ``active_ms`` or more have passed since the
current flow's first frame (the clock restarts at each cut).  The active cut is a recurrence,
so it is computed in one streaming pass over frames that are hash-partitioned by conversation and
time slab and sorted within each partition: ``mapInPandas`` walks the sorted batches carrying only
the last time, session, flow number and flow start, and finds cut points with a binary search per
long session.  Where a session goes on from one slab to the next, ``cuts`` tells which flow is in
progress, so even one unbroken session is walked by many tasks.  No group is ever collected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.cuts import flows_entering, slab_links
from flowlens.session import ship_package, stored
from flowlens.schemas import ACTIVE_TIMEOUT_MS, CAPTURE_MAGICS, CAPTURE_SUFFIXES, \
    CONVERSATION_KEY, FLOW_COLUMNS, FLOW_KEY, IDLE_TIMEOUT_MS, TCP_FLAG_BITS


def is_capture_name(name: Column) -> Column:
    """File names the capture reader looks at (case-sensitive suffixes)."""
    cond = F.lit(False)
    for suffix in CAPTURE_SUFFIXES:
        cond = cond | name.endswith(suffix)
    return cond


def admitted_captures(captures: DataFrame) -> DataFrame:
    """Capture files with a capture name and a known magic number."""
    return captures.where(is_capture_name(F.col("capture_file"))
                          & F.col("magic").isin(CAPTURE_MAGICS))


def capture_scan(packets: DataFrame, captures: DataFrame, dedupe: bool = True) -> DataFrame:
    """IP frames of admitted captures, each (capture_file, packet_no) once, NULL ports as 0.

    Rows equal in capture file and frame number are copies, so keeping one per pair removes
    exact repeats.  The capture list holds one row per file and joins by semi join; adaptive
    execution broadcasts it when small.  With ``dedupe=False`` copies are kept, for flow
    assembly, which drops them during its own sorted pass instead of shuffling for it.
    """
    admitted = admitted_captures(captures).select("capture_file")
    ip_frames = packets.where(F.col("protocol").isNotNull() & F.col("ip_src").isNotNull()
                              & F.col("ip_dst").isNotNull())
    joined = ip_frames.join(admitted, "capture_file", "left_semi")
    if dedupe:
        joined = joined.dropDuplicates(["capture_file", "packet_no"])
    return (joined
            .select("capture_file", "packet_no", "ts", "ip_src", "ip_dst",
                    F.coalesce("port_src", F.lit(0)).cast("int").alias("port_src"),
                    F.coalesce("port_dst", F.lit(0)).cast("int").alias("port_dst"),
                    F.col("protocol").cast("int"), F.col("length").cast("bigint"),
                    F.col("tcp_flags").cast("int")))


def with_conversation_key(frames: DataFrame) -> DataFrame:
    """Add ``ts_ms`` (truncated to whole ms), the ordered endpoints and ``from_a``.

    ``end_a`` is the smaller endpoint by address text (binary), then port; ``from_a`` tells
    whether the frame was sent by ``end_a``.
    """
    src_first = (F.col("ip_src") < F.col("ip_dst")) | (
        (F.col("ip_src") == F.col("ip_dst")) & (F.col("port_src") <= F.col("port_dst")))
    return frames.select(
        "*",
        F.expr("unix_micros(ts) div 1000").alias("ts_ms"),
        F.when(src_first, F.col("ip_src")).otherwise(F.col("ip_dst")).alias("end_a_ip"),
        F.when(src_first, F.col("port_src")).otherwise(F.col("port_dst")).alias("end_a_port"),
        F.when(src_first, F.col("ip_dst")).otherwise(F.col("ip_src")).alias("end_b_ip"),
        F.when(src_first, F.col("port_dst")).otherwise(F.col("port_src")).alias("end_b_port"),
        src_first.alias("from_a"))


#: All that the walk over sorted frames reads besides the conversation key.
FRAME_COLUMNS = ["packet_no", "ts_ms", "from_a", "length", "tcp_flags"]
#: Frame number of a row that isn't a frame: it opens a slab in which a session goes on, with the time
#: of the frame before as ``ts_ms`` and the start of the flow in progress as ``length``.
CARRIED = -1
SLAB_MS = 3_600_000
WALK_KEY = [*CONVERSATION_KEY, "slab"]
ASSIGNED_FIELDS = [
    T.StructField("session_no", T.IntegerType()),
    T.StructField("flow_no", T.IntegerType()),
    T.StructField("session_start", T.BooleanType()),
    T.StructField("flow_start", T.BooleanType()),
    T.StructField("gap_ms", T.DoubleType()),
]


def _flow_walker(idle_ms: int, active_ms: int):
    """Per-partition pass over frames sorted by conversation, slab, time and frame number.

    Yields walked frames and whether each is its slab's first of a flow.  Sessions and flows are
    numbered within the slab; those that go on from an earlier one have number 0.
    """

    def walk(batches):
        carry = None  # (key, last ts, session no, flow no, flow start ts, last row only opened a slab)
        last_frame = None  # (capture_file, packet_no) of the previous row
        for pdf in batches:
            if len(pdf) == 0:
                continue
            # Copies of a frame sort next to each other: keep the first.
            cf = pdf["capture_file"].to_numpy()
            pn = pdf["packet_no"].to_numpy()
            repeat = np.zeros(len(pdf), dtype=bool)
            repeat[1:] = (cf[1:] == cf[:-1]) & (pn[1:] == pn[:-1])
            if last_frame is not None:
                repeat[0] = cf[0] == last_frame[0] and pn[0] == last_frame[1]
            last_frame = (cf[-1], pn[-1])
            repeat &= pn != CARRIED
            if repeat.any():
                pdf = pdf[~repeat].reset_index(drop=True)
            n = len(pdf)
            if n == 0:
                continue
            keys = [pdf[c].to_numpy() for c in WALK_KEY]
            ts = pdf["ts_ms"].to_numpy(np.int64)
            opens_slab = pdf["packet_no"].to_numpy() == CARRIED
            same = np.ones(n, dtype=bool)
            for arr in keys:
                same[1:] &= arr[1:] == arr[:-1]
            same[0] = carry is not None and all(
                arr[0] == carry[0][i] for i, arr in enumerate(keys))
            prev = np.empty(n, dtype=np.int64)
            prev[1:] = ts[:-1]
            prev[0] = carry[1] if same[0] else ts[0]
            new_session = ~same | (ts - prev >= idle_ms)
            flow_start = new_session.copy()
            begun = ts.copy()
            begun[opens_slab] = pdf["length"].to_numpy()[opens_slab].astype(np.int64)
            # Segments are sessions (or the carried session's continuation at index 0).
            seg_begin = np.flatnonzero(new_session)
            if n and not new_session[0]:
                seg_begin = np.concatenate(([0], seg_begin))
            seg_end = np.append(seg_begin[1:], n)
            first_ts = begun[seg_begin]
            if not new_session[0]:
                first_ts[0] = carry[4]
            long_seg = np.flatnonzero(ts[seg_end - 1] - first_ts >= active_ms)
            for s in long_seg:
                b, e, start = seg_begin[s], seg_end[s], first_ts[s]
                pos = b
                while True:
                    idx = pos + int(np.searchsorted(ts[pos:e], start + active_ms, "left"))
                    if idx >= e:
                        break
                    flow_start[idx] = True
                    start = ts[idx]
                    pos = idx
            conv_start = ~same
            idx_arr = np.arange(n)
            last_conv = np.maximum.accumulate(np.where(conv_start, idx_arr, -1))
            cs = np.cumsum(new_session)
            cf = np.cumsum(flow_start)
            carried = last_conv < 0
            safe = np.where(carried, 0, last_conv)
            first_no = np.where(opens_slab[safe], 0, 1)
            session_no = np.where(carried, (carry[2] if carry else 0) + cs, cs - cs[safe] + first_no)
            flow_no = np.where(carried, (carry[3] if carry else 0) + cf, cf - cf[safe] + first_no)
            gap = (ts - prev).astype(np.float64)
            gap[flow_start] = np.nan
            starts = np.flatnonzero(flow_start)
            last_flow_start = begun[starts[-1]] if len(starts) else carry[4]
            after_opening = np.append(carry is not None and carry[5], opens_slab[:-1])
            carry = (tuple(arr[-1] for arr in keys), int(ts[-1]), int(session_no[-1]),
                     int(flow_no[-1]), int(last_flow_start), bool(opens_slab[-1]))
            out = pdf.copy()
            out["session_no"] = session_no.astype(np.int32)
            out["flow_no"] = flow_no.astype(np.int32)
            out["session_start"] = new_session
            out["flow_start"] = flow_start
            out["gap_ms"] = gap
            frames = ~opens_slab
            if frames.any():
                yield out[frames].reset_index(drop=True), (flow_start | after_opening)[frames]
    return walk


def _walkable(frames: DataFrame, idle_ms: int, active_ms: int, slab_ms: int) -> DataFrame:
    """Frames by conversation, slab and time, each slab opened by what it carries on."""
    keyed = with_conversation_key(frames)
    rows = keyed.select(*CONVERSATION_KEY, F.floor(F.col("ts_ms") / slab_ms).alias("slab"), *FRAME_COLUMNS)
    opening = flows_entering(keyed, idle_ms, active_ms, slab_ms).select(
        *WALK_KEY, F.lit(CARRIED).cast("long").alias("packet_no"), F.col("before").alias("ts_ms"),
        F.lit(False).alias("from_a"), F.col("entered").alias("length"), F.lit(0).alias("tcp_flags"))
    return rows.unionByName(opening).repartition(*WALK_KEY).sortWithinPartitions(
        *WALK_KEY, "ts_ms", "packet_no")


def _numbered(local: DataFrame, numbers: list[str], last: DataFrame | None = None) -> DataFrame:
    """Shift each slab's local ``numbers`` by those of the conversation's earlier slabs.

    ``last`` has by how much each slab shifts later ones; by default, by its highest numbers.
    """
    before = Window.partitionBy(*CONVERSATION_KEY).orderBy("slab").rowsBetween(
        Window.unboundedPreceding, -1)
    if last is None:
        last = local.groupBy(*WALK_KEY).agg(*[F.max(c).alias(c) for c in numbers])
    offsets = last.select(*WALK_KEY, *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in numbers])
    return local.join(offsets, WALK_KEY).withColumns({
        c: (F.col(c) + F.col(f"_{c}")).cast("int") for c in numbers}).drop(
        "slab", *[f"_{c}" for c in numbers])


def idle_sessions(frames: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS,
                  slab_ms: int = SLAB_MS) -> DataFrame:
    """``capture_file, packet_no, session_no`` of frames, copies dropped, by built-in windows only.

    A session starts ``idle_ms`` or more after the conversation's previous frame.  Frames are shuffled
    once, by conversation and slab, and numbered within the slab; both the slabs' totals and the result
    are made from there.
    """
    placed = with_conversation_key(frames).select(
        *CONVERSATION_KEY, F.floor(F.col("ts_ms") / slab_ms).alias("slab"), "packet_no", "ts_ms").where(
        " AND ".join(f"{c} IS NOT NULL" for c in WALK_KEY)).repartition(*WALK_KEY)
    order = Window.partitionBy(*WALK_KEY).orderBy("ts_ms", "packet_no")
    # Copies of a frame sort next to each other: the first is kept.
    distinct = placed.withColumns({
        "_copy": F.coalesce(F.lag("packet_no").over(order) == F.col("packet_no"), F.lit(False)),
        "_start": F.coalesce(F.col("ts_ms") - F.lag("ts_ms").over(order) >= idle_ms, F.lit(True))}).where(
        "NOT _copy")
    local = distinct.withColumn("session_no", F.count_if("_start").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    slabs = local.groupBy(*WALK_KEY).agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
                                         F.max("session_no").alias("session_no"))
    # A session that goes on in the next slab is counted there.
    last = slab_links(slabs, idle_ms).withColumn("session_no", F.col("session_no") - F.col("onward").cast("int"))
    return _numbered(local, ["session_no"], last).select("capture_file", "packet_no", "session_no")


def assign_flows(frames: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS,
                 active_ms: int = ACTIVE_TIMEOUT_MS, slab_ms: int = SLAB_MS) -> DataFrame:
    """Frames (``capture_scan`` output) with conversation key, session and flow numbers.

    Adds ``ts_ms``, the endpoint columns, ``from_a``, ``session_no`` and ``flow_no`` (both from
    1 within the conversation), ``session_start``, ``flow_start`` and ``gap_ms`` (time since
    the previous frame of the same flow, NULL at a flow's first frame).  Copies of a frame
    are dropped.  Frames are walked per conversation and slab, so a busy conversation is spread
    over tasks; numbers are shifted by those of earlier slabs.
    """
    spark = frames.sparkSession
    ship_package(spark)
    ordered = _walkable(frames, idle_ms, active_ms, slab_ms)
    walker = _flow_walker(idle_ms, active_ms)

    def walk(batches):
        for walked, _ in walker(batches):
            yield walked

    # Read twice (slab counts and numbering), so the walk's result is stored once.
    local = stored(spark, ordered.mapInPandas(walk, T.StructType(ordered.schema.fields + ASSIGNED_FIELDS)),
                   "walked-frames")
    return _numbered(local, ["session_no", "flow_no"])


SUMMED = ["packets", "bytes", "packets_a", "packets_b", "bytes_a", "bytes_b", "squared_bytes",
          "gaps", "gap_sum", "squared_gaps", *TCP_FLAG_BITS]
SEGMENT_FIELDS = [
    T.StructField("first_ms", T.LongType()), T.StructField("last_ms", T.LongType()),
    T.StructField("first_from_a", T.BooleanType()),
    *[T.StructField(name, T.LongType()) for name in SUMMED],
]


def segment_totals(pdf: pd.DataFrame, first: np.ndarray, key: list[str]) -> pd.DataFrame:
    """Mergeable figures of each flow in walked frames; the first row may continue a flow.

    All are whole numbers, so their sums are exact however the frames fall into batches and slabs.
    """
    starts = np.flatnonzero(first)
    if not len(starts) or starts[0]:
        starts = np.concatenate(([0], starts))
    n = np.diff(np.append(starts, len(pdf)))
    ts = pdf["ts_ms"].to_numpy(np.int64)
    length = pdf["length"].fillna(0).to_numpy(np.int64)
    a = pdf["from_a"].to_numpy(bool)

    def seg_sum(x):
        return np.add.reduceat(x, starts)

    gap = pdf["gap_ms"].to_numpy(np.float64)
    gaps = np.nan_to_num(gap).astype(np.int64)
    flags = pd.to_numeric(pdf["tcp_flags"], errors="coerce").fillna(0).to_numpy(np.int64)
    out = {c: pdf[c].to_numpy()[starts] for c in key}
    out.update(
        first_ms=ts[starts], last_ms=ts[starts + n - 1], packets=n.astype(np.int64),
        bytes=seg_sum(length), first_from_a=a[starts],
        packets_a=seg_sum(a.astype(np.int64)), packets_b=n - seg_sum(a.astype(np.int64)),
        bytes_a=seg_sum(np.where(a, length, 0)), bytes_b=seg_sum(np.where(a, 0, length)),
        squared_bytes=seg_sum(length * length), gaps=seg_sum((~np.isnan(gap)).astype(np.int64)),
        gap_sum=seg_sum(gaps), squared_gaps=seg_sum(gaps * gaps))
    for name, bit in TCP_FLAG_BITS.items():
        out[name] = seg_sum(((flags & bit) != 0).astype(np.int64))
    return pd.DataFrame(out)


def _merge_totals(a: dict, b: dict) -> dict:
    """Figures of one flow from those of an earlier and a later stretch of its frames."""
    return {**a, "last_ms": b["last_ms"], **{name: int(a[name]) + int(b[name]) for name in SUMMED}}


def _flow_assembler(idle_ms: int, active_ms: int):
    """Walk sorted frames and emit each flow's figures once all its frames of a slab have been seen.

    Between batches only the open flow's totals are kept, never its frames.
    """
    walk = _flow_walker(idle_ms, active_ms)
    out_key = [*WALK_KEY, "flow_no"]

    def assemble(batches):
        held = None
        for walked, first in walk(batches):
            totals = segment_totals(walked, first, out_key)
            if held is not None:
                if first[0]:
                    yield pd.DataFrame([held])
                else:
                    merged = pd.DataFrame([_merge_totals(held, totals.iloc[0].to_dict())])
                    totals = pd.concat([merged, totals.iloc[1:]], ignore_index=True)
            held = totals.iloc[-1].to_dict()
            if len(totals) > 1:
                yield totals.iloc[:-1]
        if held is not None:
            yield pd.DataFrame([held])
    return assemble


def _spread(count: str, total: str, squares: str) -> tuple[Column, Column]:
    """Mean and sample deviation from whole sums; the difference of large squares isn't rounded."""
    n, x, xx = (F.col(c).cast("decimal(19,0)") for c in (count, total, squares))
    apart = (n * xx - x * x).cast("double")
    n = F.col(count).cast("double")
    return (F.col(total) / F.greatest(n, F.lit(1.0)),
            F.sqrt(apart / F.greatest(n * (n - 1), F.lit(1.0))))


def flows_of_totals(totals: DataFrame) -> DataFrame:
    """Flow records, without their application, from each flow's ``segment_totals``."""
    mean_ps, stddev_ps = _spread("packets", "bytes", "squared_bytes")
    mean_piat, stddev_piat = _spread("gaps", "gap_sum", "squared_gaps")
    return _orient(totals.withColumns({"mean_ps": mean_ps, "stddev_ps": stddev_ps, "mean_piat_ms": mean_piat,
                                       "stddev_piat_ms": stddev_piat}))


def assemble_flows(frames: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS,
                   active_ms: int = ACTIVE_TIMEOUT_MS, slab_ms: int = SLAB_MS) -> DataFrame:
    """Per-flow figures straight from the sorted walk, copies of a frame dropped on the way.

    Frames are partitioned by conversation and slab and shuffled once.  Each slab's flows are numbered
    locally and shifted by the flow counts of earlier slabs; the parts of a flow that crosses slabs
    are then added up.
    """
    spark = frames.sparkSession
    ship_package(spark)
    ordered = _walkable(frames, idle_ms, active_ms, slab_ms)
    key_fields = {f.name: f for f in ordered.schema.fields}
    schema = T.StructType([key_fields[c] for c in WALK_KEY]
                          + [T.StructField("flow_no", T.IntegerType())] + SEGMENT_FIELDS)
    # Read twice (slab counts and numbering), so the flows are stored once.
    local = stored(spark, ordered.mapInPandas(_flow_assembler(idle_ms, active_ms), schema), "walked-flows")
    flows = _numbered(local, ["flow_no"]).groupBy(*FLOW_KEY).agg(
        F.min_by("first_from_a", "first_ms").alias("first_from_a"), F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"), *[F.sum(c).alias(c) for c in SUMMED])
    return flows_of_totals(flows)


def flow_aggregates(assigned: DataFrame) -> DataFrame:
    """One row per flow (``FLOW_KEY``) with every meter figure except the application."""
    first = F.struct("ts_ms", "packet_no")
    a = F.col("from_a")
    flags = {name: F.count_if(F.coalesce(F.col("tcp_flags").bitwiseAND(bit) != 0, F.lit(False)))
             .alias(name) for name, bit in TCP_FLAG_BITS.items()}
    agg = assigned.groupBy(*FLOW_KEY).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("packets"), F.sum("length").alias("bytes"),
        F.min_by("from_a", first).alias("first_from_a"),
        F.count_if(a).alias("packets_a"), F.count_if(~a).alias("packets_b"),
        F.coalesce(F.sum(F.when(a, F.col("length"))), F.lit(0)).alias("bytes_a"),
        F.coalesce(F.sum(F.when(~a, F.col("length"))), F.lit(0)).alias("bytes_b"),
        F.avg("length").alias("mean_ps"),
        F.coalesce(F.stddev_samp("length"), F.lit(0.0)).alias("stddev_ps"),
        F.coalesce(F.avg("gap_ms"), F.lit(0.0)).alias("mean_piat_ms"),
        F.coalesce(F.stddev_samp("gap_ms"), F.lit(0.0)).alias("stddev_piat_ms"),
        *flags.values())
    return _orient(agg)


def _orient(agg: DataFrame) -> DataFrame:
    """Per-flow figures by endpoint to the exported orientation (source = first sender)."""
    fa = F.col("first_from_a")
    return agg.select(
        *FLOW_KEY,
        (F.col("first_ms") / 1000.0).alias("first_timestamp"),
        (F.col("last_ms") / 1000.0).alias("last_timestamp"),
        ((F.col("last_ms") - F.col("first_ms")) / 1000.0).alias("duration"),
        F.col("packets").cast("bigint"), F.col("bytes").cast("bigint"),
        F.when(fa, F.col("end_a_ip")).otherwise(F.col("end_b_ip")).alias("ip_src"),
        F.when(fa, F.col("end_a_port")).otherwise(F.col("end_b_port")).alias("port_src"),
        F.when(fa, F.col("end_b_ip")).otherwise(F.col("end_a_ip")).alias("ip_dst"),
        F.when(fa, F.col("end_b_port")).otherwise(F.col("end_a_port")).alias("port_dst"),
        F.when(fa, F.col("packets_a")).otherwise(F.col("packets_b")).cast("bigint")
        .alias("packets_src2dst"),
        F.when(fa, F.col("packets_b")).otherwise(F.col("packets_a")).cast("bigint")
        .alias("packets_dst2src"),
        F.when(fa, F.col("bytes_a")).otherwise(F.col("bytes_b")).cast("bigint")
        .alias("bytes_src2dst"),
        F.when(fa, F.col("bytes_b")).otherwise(F.col("bytes_a")).cast("bigint")
        .alias("bytes_dst2src"),
        F.when(fa, F.col("bytes_b")).otherwise(F.col("bytes_a")).cast("bigint")
        .alias("bytes_rev"),
        "mean_ps", "stddev_ps", "mean_piat_ms", "stddev_piat_ms",
        *[F.col(name).cast("bigint") for name in TCP_FLAG_BITS])


def name_applications(flows: DataFrame, rules: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Add ``application_name`` from port rules: destination port, then source port, then the
    protocol's port-less rule, else ``unknown``.  On duplicate rules the lowest rule id wins.

    The rule table is configuration; adaptive execution broadcasts it while it is small.
    """
    by_port = (rules.where(F.col("port").isNotNull()).groupBy("protocol", "port")
               .agg(F.min_by("application_name", "rule_id").alias("name")))
    by_proto = (rules.where(F.col("port").isNull()).groupBy("protocol")
                .agg(F.min_by("application_name", "rule_id").alias("name")))
    dst = by_port.select(F.col("protocol").alias("_p1"), F.col("port").alias("_port1"),
                         F.col("name").alias("_by_dst"))
    src = by_port.select(F.col("protocol").alias("_p2"), F.col("port").alias("_port2"),
                         F.col("name").alias("_by_src"))
    proto = by_proto.select(F.col("protocol").alias("_p3"), F.col("name").alias("_by_proto"))
    named = (flows
             .join(dst, (F.col("protocol") == F.col("_p1")) & (F.col("port_dst") == F.col("_port1")),
                   "left")
             .join(src, (F.col("protocol") == F.col("_p2")) & (F.col("port_src") == F.col("_port2")),
                   "left")
             .join(proto, F.col("protocol") == F.col("_p3"), "left"))
    return named.withColumn(
        "application_name",
        F.coalesce("_by_dst", "_by_src", "_by_proto", F.lit(unknown))
    ).drop("_p1", "_port1", "_by_dst", "_p2", "_port2", "_by_src", "_p3", "_by_proto")


def build_flows(frames: DataFrame, rules: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS,
                active_ms: int = ACTIVE_TIMEOUT_MS) -> DataFrame:
    """Admitted frames (copies allowed) to flow records: the flow key plus the 25 exported
    columns."""
    flows = name_applications(assemble_flows(frames, idle_ms, active_ms), rules)
    return flows.select(*FLOW_KEY, *[c for c in FLOW_COLUMNS if c not in FLOW_KEY])


def export_columns(flows: DataFrame) -> DataFrame:
    """``capture_file`` and the 25 flow columns in export order."""
    return flows.select("capture_file", *FLOW_COLUMNS)


def flow_cut_summary(assigned: DataFrame) -> DataFrame:
    """Per capture: conversations, idle cuts, active cuts and flows."""
    per_conv = assigned.groupBy(*CONVERSATION_KEY).agg(
        F.max("session_no").alias("sessions"), F.max("flow_no").alias("flows"))
    return per_conv.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum(F.col("sessions") - 1).cast("bigint").alias("idle_cuts"),
        F.sum(F.col("flows") - F.col("sessions")).cast("bigint").alias("active_cuts"),
        F.sum("flows").cast("bigint").alias("flows"))


def capture_quality_report(packets: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per capture file: rows, distinct frames, repeats, non-IP frames, clock steps back, time
    range.

    A frame stepped back when its time is earlier than that of the frame with the next lower
    number.  To avoid one window over a whole (possibly huge) capture, frames are ranked inside
    fixed blocks of frame numbers; a block's first frame compares with the last frame of the
    previous non-empty block, found in a table with one row per block.
    """
    rows = packets.groupBy("capture_file").agg(F.count(F.lit(1)).alias("rows"))
    frames = packets.dropDuplicates(["capture_file", "packet_no"]).withColumn(
        "_blk", F.col("packet_no").bitwiseAND(F.lit(~(block - 1))))
    blocks = frames.groupBy("capture_file", "_blk").agg(
        F.max_by("ts", "packet_no").alias("_last_ts"))
    prev_block = blocks.withColumn(
        "_prev_ts", F.lag("_last_ts").over(Window.partitionBy("capture_file").orderBy("_blk"))
    ).select("capture_file", "_blk", "_prev_ts")
    in_block = Window.partitionBy("capture_file", "_blk").orderBy("packet_no")
    stepped = (frames.join(prev_block, ["capture_file", "_blk"])
               .withColumn("_before", F.coalesce(F.lag("ts").over(in_block), F.col("_prev_ts"))))
    per_file = stepped.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("protocol").isNull() | F.col("ip_src").isNull()
                   | F.col("ip_dst").isNull()).alias("non_ip_frames"),
        F.count_if(F.col("ts") < F.col("_before")).alias("out_of_order"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return (rows.join(per_file, "capture_file")
            .select("capture_file", F.col("rows").cast("bigint"), F.col("frames").cast("bigint"),
                    (F.col("rows") - F.col("frames")).cast("bigint").alias("repeated_rows"),
                    F.col("non_ip_frames").cast("bigint"), F.col("out_of_order").cast("bigint"),
                    "first_ts", "last_ts"))
