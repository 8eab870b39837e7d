"""SimHash near-duplicate detection with a Gray-order hierarchical index.

Texts become 64-bit fingerprints of their word shingles.  Equal fingerprints are merged first.
Fingerprints within ``distance`` bits agree on at least two of ``distance + 2`` bit blocks, so
rows meet by pairs of equal blocks.  Inside such a group, fingerprints are sorted by Gray rank and
indexed as a tree: an upper node keeps the bits on which everything below it agrees, and two
nodes whose agreed bits already differ in more than ``distance`` places are dropped as a whole.
Groups report who hangs together, not every pair, and the components of those links are the
near-duplicate groups.

Defined results: a NULL text counts as one without words; texts without words share fingerprint
zero and are linked like any others; repeated rows share a fingerprint.  Rows with a NULL key
belong to groups like any others; a group of such rows only has the component id NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import components
from flowlens.session import stored

SEED = 42
FANOUT = 16
GROUP_ROWS = 4096
PAIRS_AT_ONCE = 2048


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half the hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle - 1:] or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends)], dtype="<u8")
    totals = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        totals += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * totals > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """Fingerprint column (bigint holding 64 bits) of a text column."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t if isinstance(t, str) else None, shingle)
                             for t in texts], dtype="int64")

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(group: np.ndarray, codes: np.ndarray) -> list[tuple]:
    """Levels of (first child, end child, agreed bits, their pattern, first row, last row).

    ``group`` and ``codes`` are sorted; level 0 holds the codes, the last level one node a group.
    """
    rows = np.arange(len(codes))
    every = np.full(len(codes), ~np.uint64(0))
    levels = [(rows, rows + 1, every, codes, rows, rows)]
    ones, union, first, last = codes, codes, rows, rows
    while True:
        new = np.concatenate(([True], group[1:] != group[:-1]))
        if new.all():
            return levels
        at = np.arange(len(group))
        starts = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % FANOUT == 0)
        ends = np.append(starts[1:], len(group))
        ones, union = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(union, starts)
        group, first, last = group[starts], first[starts], last[ends - 1]
        levels.append((starts, ends, ~(ones ^ union), ones, first, last))


class _Roots:
    """Union-find over rows; ``all`` gives every row's root at once."""

    def __init__(self, parent: np.ndarray):
        self.parent = parent

    def all(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        parent = self.parent
        for x, y in np.unique(np.stack((a, b), axis=1), axis=0).tolist():
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)


def linked_rows(group: np.ndarray, codes: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by group and Gray rank: the first row that each one hangs together with.

    Rows hang together within a group through links of at most ``distance`` differing bits.
    """
    rows = np.arange(len(codes))
    near = (group[1:] == group[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
    # Neighbours in Gray order are mostly close: whole runs are linked before any search.
    run = np.maximum.accumulate(np.where(np.concatenate(([True], ~near)), rows, 0))
    roots, levels = _Roots(run.copy()), _tree(group, codes)
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        start, end, agreed, pattern, first, last = levels[level]
        found = roots.all()
        one = found[first[a]]
        joined = ((run[first[a]] == run[last[a]]) & (run[first[b]] == run[last[b]])
                  & (one == found[first[b]]))
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & agreed[a] & agreed[b]) > distance
        a, b = a[~joined & ~apart], b[~joined & ~apart]
        if level == 0:
            roots.join(found[a], found[b])
            continue
        wide, high = end[a] - start[a], end[b] - start[b]
        size = wide * high
        pair = np.repeat(np.arange(len(a)), size)
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        x, y = start[a][pair] + nth // high[pair], start[b][pair] + nth % high[pair]
        keep = x <= y if level > 1 else x < y
        if keep.any():
            todo.append((level - 1, x[keep], y[keep]))
    return roots.all()


def links(codes: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) between ids of ``codes`` (id, code; codes distinct) that hang together.

    A group of more than ``GROUP_ROWS`` rows is cut into parts by a hash, and every two parts
    meet in a task of their own, so that no task holds a whole hot group and no pair is missed.
    """
    blocks = distance + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    both = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    met = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m)))
                              for i, m in enumerate(signed)]))
    rows = codes.select("id", "code", met.alias("met"))
    large = (rows.groupBy("met").count().where(F.col("count") > GROUP_ROWS)
             .select("met", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(F.lit("part"), "code"), F.col("parts")).cast("int")
    dealt = rows.join(large, "met", "left").select("id", "code", F.explode(F.when(
        F.col("parts").isNull(), F.array(F.col("met"))).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.xxhash64("met", F.least(part, other), F.greatest(part, other))))
    ).alias("met"))
    sorted_rows = dealt.repartition("met").sortWithinPartitions("met")
    id_type = codes.schema["id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            met = held.column("met").to_numpy()
            whole = int(np.searchsorted(met, met[-1])) if len(met) else 0
            if whole:
                yield from found(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from found(held)

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        met = table.column("met").to_numpy()
        same = np.flatnonzero(np.concatenate((met[1:] == met[:-1], [False])))
        rows = np.union1d(same, same + 1)
        if not len(rows):
            return
        codes = table.column("code").to_numpy()[rows].view(np.uint64)
        order = np.lexsort((gray_rank(codes), met[rows]))
        rows, codes = rows[order], codes[order]
        root = linked_rows(met[rows], codes, distance)
        other = np.flatnonzero(root != np.arange(len(root)))
        ids = table.column("id").combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows[other])), ids.take(pa.array(rows[root[other]]))], ["a", "b"])

    return sorted_rows.mapInArrow(search, f"a {id_type.simpleString()}, b {id_type.simpleString()}")


def _grouped(docs: DataFrame, shingle: int, distance: int, key: str, text: str) -> DataFrame:
    """(key, code, component) for every row of ``docs``.

    Fingerprints are named by (nameless, id, code), which puts the smallest key first and those
    that have NULL keys only last; ``component`` is the first name in the group.
    """
    spark = docs.sparkSession
    hashed = stored(spark, docs.select(key, fingerprints(F.col(text), shingle).alias("code")),
                    "fingerprints")
    codes = stored(spark, hashed.groupBy("code").agg(F.min(key).alias("smallest")).select(
        "code", F.struct(F.col("smallest").isNull().alias("nameless"), F.col("smallest").alias("id"),
                         "code").alias("id")), "codes")
    groups = components(links(codes, distance))
    of_code = codes.join(groups, F.col("id") == F.col("node"), "left").select(
        "code", F.coalesce("component", "id").alias("component"))
    return hashed.join(of_code, "code").select(key, "code", "component")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable through links of at most ``distance`` bits.
    """
    return _grouped(docs, shingle, distance, key, text).select(
        key, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("component.id").alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One row of each near-duplicate group: that with the group's smallest key.

    Where rows repeat that key, any one of them stays, as does any one row of a group whose keys
    are all NULL.  Texts are shuffled once, at every size of the corpus; only if keys repeat, a second
    pass picks one row for each of these.
    """
    groups = stored(docs.sparkSession, _grouped(docs, shingle, distance, key, text).where(
        F.col(key).eqNullSafe(F.col("component.id")) & (
            F.col(key).isNotNull() | (F.col("code") == F.col("component.code")))).groupBy(
        key, F.when(F.col(key).isNull(), F.col("code")).alias("code")).count(), "kept")
    kept = groups.where(F.col(key).isNotNull())
    # The keys kept grow with the corpus, so they are never broadcast.
    out = docs.join(kept.where("count = 1").hint("shuffle_hash"), key, "left_semi").select(docs.columns)
    repeated = kept.where("count > 1")
    if not repeated.isEmpty():
        out = out.unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key]))
    nameless = groups.where(F.col(key).isNull()).select(F.col("code").alias("_fingerprint"))
    if not nameless.isEmpty():
        hashed = docs.where(F.col(key).isNull()).withColumn(
            "_fingerprint", fingerprints(F.col(text), shingle))
        out = out.unionByName(hashed.join(nameless, "_fingerprint", "left_semi").dropDuplicates(
            ["_fingerprint"]).select(docs.columns))
    return out
