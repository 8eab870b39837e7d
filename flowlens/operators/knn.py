"""Exact k-nearest-neighbour search within groups, over cells of nearby training rows.

Training rows are routed into large cells by medians of a bounded sample, so that a cell holds rows
that lie close together.  Each query row first searches the cell it falls into, which bounds its
k-th distance tightly.  The box around each cell (its exact smallest and largest values) gives a
lower bound on the distance from any point to its rows, so afterwards the query visits only other
cells whose boxes lie within its bound.  Within a cell, a tree of small leaves is searched in the
same way.  What is skipped provably holds no neighbour: the result is exact, nothing is capped, and
the sample decides only how well the cells are balanced.

Most query rows need one or two cells and a few dozen leaves, so work and shuffle follow the number
of rows instead of all pairs of a group.  Of training rows with equal features only the first ``k``
ids can be neighbours, so heavily repeated flows shrink before the search.  The visitors of a cell
are split by hash into blocks, which bounds a task's memory.

Distances are Euclidean over single-precision features widened to double, squared differences
summed in slot order; equal distances are broken by the lower training id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import discard, ship_package, stored

#: What a search finds for each visit: up to k neighbours, the distance within which others may lie,
#: and the cells that may hold them; the features are kept only where there are such cells.
FOUND_SCHEMA = ("group_key string, qid bigint, q_excl bigint, bound double, q_features array<float>, "
                "further array<int>, tid array<bigint>, distance array<double>, neighbour_label array<int>")
NOTHING_FOUND = pa.schema([
    ("group_key", pa.string()), ("qid", pa.int64()), ("q_excl", pa.int64()), ("bound", pa.float64()),
    ("q_features", pa.list_(pa.float32())), ("further", pa.list_(pa.int32())), ("tid", pa.list_(pa.int64())),
    ("distance", pa.list_(pa.float64())), ("neighbour_label", pa.list_(pa.int32()))]).empty_table()

# Query rows handled per NumPy step and training rows in a leaf; they bound the distance matrix.
QUERY_CHUNK = 256
LEAF_ROWS = 512

BLOCK_ROWS = 1 << 16


def _matrix(values: pd.Series) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.concatenate(values.to_list(), dtype=np.float32).reshape(len(values), -1).astype(np.float64)


def _halved(points: np.ndarray, most: int, names: Iterator[int]):
    """A tree of (slot, limit, low part, high part), halving the most varied slot at its median.

    Leaves are numbered and hold at most ``most`` points, or more that are all equal.
    """
    if len(points) > most:
        slot = int(points.var(axis=0).argmax())
        values = points[:, slot]
        limit = float(np.median(values))
        if limit == values.max():
            smaller = values[values < limit]
            limit = float(smaller.max()) if len(smaller) else limit
        low = values <= limit
        if low.any() and not low.all():
            return slot, limit, _halved(points[low], most, names), _halved(points[~low], most, names)
    return next(names)


def _routed(tree, points: np.ndarray) -> np.ndarray:
    """Leaf number of every point."""
    leaf = np.zeros(len(points), dtype=np.int32)
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            leaf[rows] = node
            continue
        slot, limit, low, high = node
        below = points[rows, slot] <= limit
        todo += [(low, rows[below]), (high, rows[~below])]
    return leaf


def _grouped(names: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every name with the positions at which it stands."""
    order = np.argsort(names, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(names[order])) + 1):
        if len(same):
            yield int(names[same[0]]), same


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance from every point to every box, 0 inside."""
    total = np.zeros((len(points), len(low)))
    for j in range(points.shape[1]):
        x = points[:, j:j + 1]
        gap = np.maximum(low[:, j] - x, x - high[:, j])
        np.maximum(gap, 0, out=gap)
        gap *= gap
        total += gap
    return np.sqrt(total)


def _within(gaps: np.ndarray, bound: np.ndarray | float) -> np.ndarray:
    """Whether a box may hold neighbours; the slack covers rounding."""
    return ~(gaps > bound * (1 + 1e-9) + 1e-9)


class _Leaves:
    """Training rows of one cell, in id order, as a tree of small leaves."""

    def __init__(self, points: np.ndarray, excluded: np.ndarray):
        self.points, self.excluded = points, excluded
        self.tree = _halved(points, LEAF_ROWS, count())
        leaf = _routed(self.tree, points)
        self.rows = np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf))[:-1])
        self.root = self._boxed(self.tree)

    def _boxed(self, node) -> tuple:
        """(low, high, parts) of a tree's node: the box around its rows, and its two parts or its leaf."""
        if isinstance(node, int):
            points = self.points[self.rows[node]]
            return points.min(axis=0), points.max(axis=0), node
        parts = self._boxed(node[2]), self._boxed(node[3])
        return np.minimum(parts[0][0], parts[1][0]), np.maximum(parts[0][1], parts[1][1]), parts

    def _close(self, leaf: int, q: np.ndarray, q_excl: np.ndarray, bound: np.ndarray, k: int):
        """(query, training row, distance) of all pairs that can be among the ``k`` nearest."""
        rows = self.rows[leaf]
        # Squared distances by a matrix product are fast but rounded, so they only choose the pairs.
        centre = self.points[rows[0]]
        t, x = self.points[rows] - centre, q - centre
        t2, x2 = (t * t).sum(axis=1), (x * x).sum(axis=1)
        near = x2[:, None] + t2 - 2 * (x @ t.T)
        near[q_excl[:, None] == self.excluded[rows]] = np.inf
        limit = bound * bound
        if len(rows) > k and np.isinf(bound).any():
            limit = np.minimum(limit, np.partition(near, k - 1, axis=1)[:, k - 1])
        limit = np.minimum(limit * (1 + 1e-12) + 1e-12 * (x2 + t2.max()), np.finfo(float).max)
        at, cols = np.nonzero(near <= limit[:, None])
        found = rows[cols]
        total = np.zeros(len(at))
        for j in range(q.shape[1]):
            gap = q[at, j] - self.points[found, j]
            total += gap * gap
        return at, found, np.sqrt(total)

    def _visit(self, leaf: int, asks: np.ndarray, q: np.ndarray, q_excl: np.ndarray, state: tuple) -> None:
        """Merge what a leaf holds into the nearest rows of the queries ``asks``."""
        bound, best, best_row = state
        k = best.shape[1]
        at, row, distance = self._close(leaf, q[asks], q_excl[asks], bound[asks], k)
        if len(at) == 0:
            return
        met = np.unique(at)
        asks = asks[met]
        at = np.concatenate([np.repeat(met, k), at])
        row = np.concatenate([best_row[asks].ravel(), row])
        distance = np.concatenate([best[asks].ravel(), distance])
        ranked = np.lexsort((row, distance, at))
        first = ranked[np.searchsorted(at[ranked], met)[:, None] + np.arange(k)]
        best[asks], best_row[asks] = distance[first], row[first]
        bound[asks] = np.minimum(bound[asks], distance[first[:, -1]])

    def search(self, q: np.ndarray, q_excl: np.ndarray, bound: np.ndarray, k: int):
        """Distances and row numbers of each query's ``k`` nearest rows within ``bound``.

        Missing ones have an infinite distance.  All queries that visit a leaf do so together: first
        those that fall into it, then those whose bound reaches its box.  The latter are found on the way
        down the tree, where each box turns away the queries that needn't see its parts.
        """
        state = (bound.copy(), np.full((len(q), k), np.inf),
                 np.full((len(q), k), len(self.points), dtype=np.int64))
        home = _routed(self.tree, q)
        for leaf, asks in _grouped(home):
            self._visit(leaf, asks, q, q_excl, state)
        todo = [(self.root, np.arange(len(q)))]
        while todo:
            (low, high, parts), asks = todo.pop()
            gaps = np.maximum(np.maximum(low - q[asks], q[asks] - high), 0)
            asks = asks[_within(np.sqrt((gaps * gaps).sum(axis=1)), state[0][asks])]
            if isinstance(parts, int):
                asks = asks[home[asks] != parts]
                if len(asks):
                    self._visit(parts, asks, q, q_excl, state)
            elif len(asks):
                todo += [(part, asks) for part in parts]
        return state[1:]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Consecutive stretches of ``values`` as lists."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                    pa.array(values, kind))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _block_search(k: int, boxes: Callable[[], dict]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one cell for a block of its visitors; ``boxes`` gives the cells to visit next."""
    def run(queries: pa.Table, train: pa.Table) -> pa.Table:
        if len(queries) == 0 or len(train) == 0:
            return NOTHING_FOUND
        train = train.sort_by("tid")
        q, bound = _vectors(queries["q_features"]), queries["bound"].to_numpy()
        best, row = _Leaves(_vectors(train["t_features"]), train["t_excl"].to_numpy()).search(
            q, queries["q_excl"].to_numpy(), bound, k)
        bound = np.minimum(bound, best[:, -1])
        further, group = [np.zeros(0, dtype=np.int32)], queries["group_key"][0].as_py()
        more = np.zeros(len(q), dtype=np.int64)
        if group in boxes():
            cells, low, high = boxes()[group]
            for at in range(0, len(q), QUERY_CHUNK):
                wanted = _within(_gaps(q[at:at + QUERY_CHUNK], low, high), bound[at:at + QUERY_CHUNK, None])
                wanted &= cells != queries["cell"][0].as_py()
                more[at:at + QUERY_CHUNK] = wanted.sum(axis=1)
                further.append(cells[np.nonzero(wanted)[1]])
        found = np.isfinite(best)
        sizes, row = found.sum(axis=1), row[found]
        return pa.table({
            "group_key": queries["group_key"], "qid": queries["qid"], "q_excl": queries["q_excl"],
            "bound": bound,
            "q_features": _lists(q[more > 0].ravel(), (more > 0) * q.shape[1], pa.float32()),
            "further": _lists(np.concatenate(further), more, pa.int32()),
            "tid": _lists(train["tid"].to_numpy()[row], sizes, pa.int64()),
            "distance": _lists(best[found], sizes, pa.float64()),
            "neighbour_label": _lists(train["label"].to_numpy()[row], sizes, pa.int32())})
    return run


def _fit_cells(train: DataFrame, cell_rows: int, max_cells: int, max_sample: int) -> dict:
    """A cell tree for each group, from at most about ``max_sample`` rows of all groups."""
    sizes = {r["group_key"]: r["count"] for r in train.groupBy("group_key").count().collect()}
    total = sum(sizes.values())
    draw = F.pmod(F.xxhash64(F.lit("cells"), "tid"), F.lit(1 << 20))
    sample = train.where(draw < int((1 << 20) * min(1.0, max_sample / max(total, 1)))).select(
        "group_key", "t_features").toPandas()
    trees = {}
    for group, part in sample.groupby("group_key"):
        wanted = min(-(-sizes[group] // cell_rows), max_cells * sizes[group] // total)
        trees[group] = _halved(_matrix(part["t_features"]), max(8, -(-len(part) // max(1, wanted))), count())
    return trees


def _search(visits: DataFrame, t_rows: DataFrame, k: int, block_rows: int,
            boxes: Callable[[], dict]) -> DataFrame:
    """What every visit (query row and cell) finds in its cell, as ``FOUND_SCHEMA``."""
    # One row for each cell, at most max_cells and one a group.
    asked = [(*key, -(-n // block_rows)) for *key, n in visits.groupBy("group_key", "cell").count().collect()]
    parts = F.broadcast(visits.sparkSession.createDataFrame(asked, "group_key string, cell int, parts int"))
    keys = ["group_key", "cell", "part"]
    # Blocks take long for their bytes, so they are spread by number, not by size.
    spread = max(1, min(2 * sum(n for *_, n in asked), 4096))
    q_blocks = visits.join(parts, ["group_key", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("qid"), "parts").cast("int")).select(
        *keys, "qid", "q_features", "q_excl", "bound").repartition(spread, *keys)
    t_blocks = t_rows.join(parts, ["group_key", "cell"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *keys, "tid", "t_features", "label", "t_excl").repartition(spread, *keys)
    return q_blocks.groupBy(*keys).cogroup(t_blocks.groupBy(*keys)).applyInArrow(
        _block_search(k, boxes), FOUND_SCHEMA)


def nearest_neighbours(queries: DataFrame, train: DataFrame, k: int = 5,
                       group_col: str = "application_name", block_rows: int = BLOCK_ROWS,
                       exclude_col: str | None = None, cell_rows: int = 1 << 17,
                       max_cells: int = 4096, max_sample: int = 200_000) -> DataFrame:
    """The ``k`` nearest training rows of the same group for every query row.

    ``queries``: ``qid`` (unique bigint), ``group_col``, ``features`` (array<float>) and, when
    ``exclude_col`` is given, that column.  ``train``: ``tid``, ``group_col``, ``features``,
    ``label`` and ``exclude_col``.  A training row whose ``exclude_col`` equals the query's is
    not a candidate (used to leave a validation fold out).  Returns ``group_col, qid,
    neighbour_rank, tid, distance, neighbour_label``; fewer than ``k`` rows when fewer
    candidates exist.  Rows without a group take no part.

    The boxes of all cells, about ``max_cells`` and one for each group, are shared with every
    task.  A query row that finds fewer than ``k`` candidates in its first cell visits all cells.
    """
    spark = queries.sparkSession
    ship_package(spark)
    excl_q = F.col(exclude_col).cast("bigint") if exclude_col else F.lit(-1).cast("bigint")
    excl_t = F.col(exclude_col).cast("bigint") if exclude_col else F.lit(-2).cast("bigint")
    group = F.col(group_col).cast("string").alias("group_key")
    q = queries.where(F.col(group_col).isNotNull()).select(
        group, F.col("qid").cast("bigint"), F.col("features").alias("q_features"),
        excl_q.alias("q_excl"), F.lit(float("inf")).alias("bound"))
    t = train.where(F.col(group_col).isNotNull()).select(
        group, F.col("tid").cast("bigint"), F.col("features").alias("t_features"),
        F.col("label").cast("int"), excl_t.alias("t_excl"))
    trees = spark.sparkContext.broadcast(_fit_cells(t, cell_rows, max_cells, max_sample))

    @F.pandas_udf("int")
    def cell_of(groups: pd.Series, features: pd.Series) -> pd.Series:
        out = np.zeros(len(groups), dtype=np.int32)
        for name, rows in groups.groupby(groups).indices.items():
            if name in trees.value:
                out[rows] = _routed(trees.value[name], _matrix(features.iloc[rows]))
        return pd.Series(out)

    # Rows are sorted by a hash first: comparing whole vectors takes several times as long.
    copies = Window.partitionBy("_hash", "group_key", "t_features", "t_excl").orderBy("tid")
    t = t.withColumn("_hash", F.xxhash64("t_features")).withColumn("_copy", F.row_number().over(copies)).where(
        F.col("_copy") <= k).drop("_copy", "_hash")
    t = stored(spark, t.withColumn("cell", cell_of("group_key", "t_features")), "cells")
    first_row = t.select(F.size("t_features")).first()
    slots = [F.col("t_features")[i].cast("double") for i in range(first_row[0] if first_row else 0)]
    boxes: dict = {}
    for r in t.groupBy("group_key", "cell").agg(
            F.array(*[F.min(x) for x in slots]).alias("low"),
            F.array(*[F.max(x) for x in slots]).alias("high")).collect():
        boxes.setdefault(r["group_key"], []).append((r["cell"], r["low"], r["high"]))
    shared = spark.sparkContext.broadcast({
        name: tuple(np.array(x) for x in zip(*rows)) for name, rows in boxes.items()})

    visits = q.withColumn("cell", cell_of("group_key", "q_features"))
    first = stored(spark, _search(visits, t, k, block_rows, lambda: shared.value), "first-neighbours")
    undecided = F.size("further") > 0
    further = first.where(undecided).withColumn("cell", F.explode("further"))
    second = stored(spark, _search(further, t, k, block_rows, dict), "further-neighbours")
    discard(t)

    def each(found: DataFrame) -> DataFrame:
        return found.select("group_key", "qid", F.posexplode(F.arrays_zip(
            "tid", "distance", "neighbour_label")).alias("at", "near")).select(
            "group_key", "qid", (F.col("at") + 1).alias("neighbour_rank"), "near.*")

    ranked = Window.partitionBy("qid").orderBy("distance", "tid")
    merged = each(first.where(undecided)).unionByName(each(second)).withColumn(
        "neighbour_rank", F.row_number().over(ranked)).where(F.col("neighbour_rank") <= k)
    return each(first.where(~undecided)).unionByName(merged).select(
        F.col("group_key").alias(group_col), "qid", F.col("neighbour_rank").cast("int"), "tid",
        "distance", "neighbour_label")


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """``qid, prediction``: the most frequent neighbour label, a tie going to 0."""
    return neighbours.groupBy("qid").agg(
        F.count_if(F.col("neighbour_label") == 1).alias("_ones"),
        F.count(F.lit(1)).alias("_n")
    ).select("qid", F.when(F.col("_ones") * 2 > F.col("_n"), 1).otherwise(0)
             .cast("int").alias("prediction"))
