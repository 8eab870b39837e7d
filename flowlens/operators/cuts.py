"""Where the flows of a long session are cut, found without walking the session in one task.

A flow ends ``active_ms`` after its first frame, and the next frame starts another, so every cut
depends on the one before.  Time is divided into slabs.  Each slab is a function from the start of
the flow in progress when it begins to that of the flow in progress when it ends: whichever frame is
the first at or after the running flow's limit starts a new one, and all later cuts follow.  Such a
function is a short table of limits.  Functions of neighbouring slabs are composed in a tree, and
going down the tree again gives every slab the flow that it enters with.

A table has at most one row for each millisecond of ``active_ms``, however many frames there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schemas import CONVERSATION_KEY
from flowlens.session import stored

#: Functions that one task composes.
FAN_IN = 64
NEVER, ALWAYS = -(1 << 62), 1 << 62


def cut_table(times: np.ndarray, continues: bool, idle_ms: int, active_ms: int):
    """(limits, starts) of a slab with sorted distinct frame ``times``.

    A flow whose limit, its start plus ``active_ms``, is at most ``limits[i]`` and above the limit
    before is followed by others, of which the one started at ``starts[i]`` leaves the slab.  A flow with
    a later limit passes through.
    """
    silences = np.flatnonzero(np.diff(times) >= idle_ms)
    if len(silences) or not continues:
        # A session that starts inside the slab forgets all earlier flows.
        times = times[silences[-1] + 1 if len(silences) else 0:]
        at = np.zeros(1, dtype=np.int64)
        limits = np.array([ALWAYS])
    else:
        # Entering flows reach their limit less than active_ms after the slab's first frame.
        at = np.arange(min(np.searchsorted(times, times[0] + active_ms) + 1, len(times)))
        limits = times[at]
        if limits[-1] >= times[0] + active_ms:
            limits[-1] = ALWAYS
    following = np.append(np.searchsorted(times, times + active_ms), len(times))
    while True:
        later = following[at]
        if (later == len(times)).all():
            return shortened(limits, times[at])
        at = np.where(later < len(times), later, at)


def shortened(limits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same function without rows that the next one covers."""
    last = np.append(starts[1:] != starts[:-1], True)[:len(starts)]
    return limits[last], starts[last]


def leaving(limits: np.ndarray, starts: np.ndarray, entered: np.ndarray, active_ms: int) -> np.ndarray:
    """Start of the flow that leaves a slab, for each start of a flow that enters it."""
    row = np.searchsorted(limits, entered + active_ms)
    return np.append(starts, 0)[row] * (row < len(limits)) + entered * (row == len(limits))


def composed(first: tuple, second: tuple, active_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """The function of two slabs in a row."""
    tail = second[0] > (first[0][-1] if len(first[0]) else NEVER)
    return shortened(np.concatenate((first[0], second[0][tail])), np.concatenate(
        (leaving(*second, first[1], active_ms), second[1][tail])).astype(np.int64))


def _in_order(rows: pa.Table) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]]]:
    """Rows by ``at``, and their cut tables."""
    rows = rows.sort_by("at")
    return rows, list(zip(*([x.values.to_numpy() for x in rows[c]] for c in ("limits", "starts"))))


def _with_table(row: pa.Table, table: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    return row.append_column("limits", pa.array([table[0]], pa.list_(pa.int64()))).append_column(
        "starts", pa.array([table[1]], pa.list_(pa.int64())))


def _entering(tables: DataFrame, reach: int, active_ms: int) -> DataFrame:
    """(conversation, at, entered) for cut tables numbered by ``at``, all below ``reach``."""
    kinds = {f.name: f.dataType.simpleString() for f in tables.schema.fields}
    key = ", ".join(f"{c} {kinds[c]}" for c in CONVERSATION_KEY)

    def walk(rows: pa.Table) -> pa.Table:
        rows, every = _in_order(rows)
        start, found = rows["entered"].to_numpy()[:1], []
        for table in every:
            found.append(int(start[0]))
            start = leaving(*table, start, active_ms)
        return rows.select([*CONVERSATION_KEY, "at"]).append_column("entered", pa.array(found, pa.int64()))

    def join(rows: pa.Table) -> pa.Table:
        rows, every = _in_order(rows)
        whole = every[0]
        for table in every[1:]:
            whole = composed(whole, table, active_ms)
        at = pa.array([rows["at"][0].as_py() // FAN_IN], pa.int64())
        return _with_table(rows.select(CONVERSATION_KEY).slice(0, 1).append_column("at", at), whole)

    group = F.floor(F.col("at") / FAN_IN).alias("group")
    if reach <= FAN_IN:
        begun = tables.withColumn("entered", F.lit(NEVER))
    else:
        upper = tables.groupBy(*CONVERSATION_KEY, group).applyInArrow(
            join, f"{key}, at long, limits array<long>, starts array<long>")
        upper = stored(tables.sparkSession, upper, "cut-tables")
        begun = tables.withColumn("group", group).join(
            _entering(upper, -(-reach // FAN_IN), active_ms).withColumnRenamed("at", "group"),
            [*CONVERSATION_KEY, "group"])
    return begun.drop("group").groupBy(*CONVERSATION_KEY, group).applyInArrow(
        walk, f"{key}, at long, entered long")


def slab_links(slabs: DataFrame, idle_ms: int) -> DataFrame:
    """``slabs`` with ``before, onward, at``: how each goes on from and into its conversation's others.

    ``slabs`` has a row for each conversation and slab, with the times of its ``first_ms`` and ``last_ms``
    frame.  ``before`` is the time of the last frame before the slab if its session goes on in the slab,
    else NULL; ``onward`` tells whether the slab's last session goes on in a later one; ``at`` counts slabs
    from the conversation's first.
    """
    order = Window.partitionBy(*CONVERSATION_KEY).orderBy("slab")
    gone, to_come = F.lag("last_ms").over(order), F.lead("first_ms").over(order)
    return slabs.select(
        "*", F.when(F.col("first_ms") - gone < idle_ms, gone).alias("before"),
        F.coalesce(to_come - F.col("last_ms") < idle_ms, F.lit(False)).alias("onward"),
        (F.col("slab") - F.min("slab").over(order)).alias("at"))


def flows_entering(keyed: DataFrame, idle_ms: int, active_ms: int, slab_ms: int) -> DataFrame:
    """(conversation, slab, before, entered) for every slab in which a session goes on.

    ``entered`` is the start of the flow in progress when the slab begins.
    """
    spark = keyed.sparkSession
    slabs = keyed.groupBy(*CONVERSATION_KEY, F.floor(F.col("ts_ms") / slab_ms).alias("slab")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    links = stored(spark, slab_links(slabs, idle_ms).where("before IS NOT NULL OR onward").drop(
        "first_ms", "last_ms"), "slab-links")
    reach = links.agg(F.max("at")).first()[0]
    if reach is None:
        return links.select(*CONVERSATION_KEY, "slab", "before", F.lit(0).cast("long").alias("entered"))
    # Frame times are reduced before they are shuffled: at most one row for each millisecond.
    times = keyed.select(*CONVERSATION_KEY, F.floor(F.col("ts_ms") / slab_ms).alias("slab"), "ts_ms").join(
        links.where("onward"), [*CONVERSATION_KEY, "slab"]).select(
        *CONVERSATION_KEY, "at", F.col("before").isNotNull().alias("continues"), "ts_ms").distinct()
    kinds = {f.name: f.dataType.simpleString() for f in links.schema.fields}
    key = ", ".join(f"{c} {kinds[c]}" for c in CONVERSATION_KEY)

    def table(rows: pa.Table) -> pa.Table:
        found = cut_table(np.sort(rows["ts_ms"].to_numpy()), rows["continues"][0].as_py(), idle_ms, active_ms)
        return _with_table(rows.select([*CONVERSATION_KEY, "at"]).slice(0, 1), found)

    tables = times.groupBy(*CONVERSATION_KEY, "at").applyInArrow(
        table, f"{key}, at long, limits array<long>, starts array<long>")
    nothing = F.array().cast("array<long>")
    tables = tables.unionByName(links.where("NOT onward").select(
        *CONVERSATION_KEY, "at", nothing.alias("limits"), nothing.alias("starts")))
    if reach >= FAN_IN:
        tables = stored(spark, tables, "cut-tables")  # Read on the way up the tree and down again.
    return links.where("before IS NOT NULL").join(
        _entering(tables, reach + 1, active_ms), [*CONVERSATION_KEY, "at"]).select(
        *CONVERSATION_KEY, "slab", "before", "entered")
