"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on the distinct vectors of a bounded sample by balanced halving.  Every vector
goes to the list of its nearest centroid and, where it lies near a boundary, to those of further
centroids too.  Of equal vectors only those with the smallest keys are listed, as many as any result
can name.  Tasks find centroids by walking an in-memory neighbour graph.  A query visits the lists
whose centroids are not much farther than its nearest one, and more until these hold enough rows for
a full result; distances there are exact.

Defined results: vectors that are NULL, zero, hold a NULL or non-finite component, or have another
than the most common length take no part, nor do rows with a NULL key; equal distances are ordered
by the smaller key; a table without usable vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import stored

GROUP_ROWS = 8192
#: Equal vectors are ranked in so many groups, so that a very common one doesn't fill one task.
COPY_GROUPS = 16


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each one's nearest others, and the entry points of a search."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """Distinct means of ``count`` (a power of two) parts of equal size.

    Each part is halved at the median along the line between two centres found by a few steps
    of two-means.
    """
    random = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < count:
        halves = []
        for part in parts:
            pair = part[random.choice(len(part), 2, replace=False)]
            for _ in range(4):
                near = _distances(part, pair).argmin(1)
                if 0 < near.sum() < len(part):
                    pair = np.stack([part[near == 0].mean(0), part[near == 1].mean(0)])
            order = np.argsort(part @ (pair[1] - pair[0]), kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.unique(np.stack([part.mean(0) for part in parts]), axis=0)


def build_graph(centroids: np.ndarray, degree: int = 16, entries: int = 16) -> CentroidGraph:
    """Link each centroid to its nearest others and to a few spread over the whole set."""
    count, near = len(centroids), []
    for at in range(0, count, 1024):
        far = _distances(centroids[at:at + 1024], centroids)
        near.append(np.argsort(far, axis=1)[:, 1:degree + 1])
    neighbours = np.concatenate(near)
    steps = np.unique(np.geomspace(1, max(count - 1, 1), 4).astype(int))
    wide = (np.arange(count)[:, None] + steps) % count
    return CentroidGraph(centroids, np.concatenate((neighbours, wide), axis=1),
                         np.unique(np.linspace(0, count - 1, min(entries, count)).astype(int)))


def search_graph(graph: CentroidGraph, vectors: np.ndarray, width: int):
    """(centroids, distances) nearest first: best-first search for many vectors at once.

    Each vector keeps its ``width`` nearest centroids so far and visits the neighbours of the
    nearest one not yet expanded, until all of them are.
    """
    width, rows = min(width, len(graph.centroids)), np.arange(len(vectors))[:, None]
    seen = np.zeros((len(vectors), len(graph.centroids)), dtype=bool)
    ids = np.repeat(graph.entries[None], len(vectors), axis=0)
    seen[rows, ids] = True
    far = np.sqrt(_distances(vectors, graph.centroids[graph.entries]))
    done = np.zeros(ids.shape, dtype=bool)
    while True:
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        ids, far, done = ids[rows, order], far[rows, order], done[rows, order]
        open_far = np.where(done, np.inf, far)
        best = open_far.argmin(1)[:, None]
        if not np.isfinite(open_far[rows, best]).any():
            return ids, far
        done[rows, best] = True
        more = graph.neighbours[ids[rows, best][:, 0]]
        gap = graph.centroids[more] - vectors[:, None]
        new = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
        new[seen[rows, more]] = np.inf
        seen[rows, more] = True
        # The same centroid can be listed twice among the neighbours; only one may stay.
        ordered = np.sort(more, axis=1)
        if (ordered[:, 1:] == ordered[:, :-1]).any():
            rank = np.argsort(more, axis=1, kind="stable")
            again = np.zeros(more.shape, dtype=bool)
            again[rows, rank[:, 1:]] = ordered[:, 1:] == ordered[:, :-1]
            new[again] = np.inf
        ids, far = np.concatenate((ids, more), 1), np.concatenate((far, new), 1)
        done = np.concatenate((done, ~np.isfinite(new)), 1)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with finite, non-zero vectors of the most common length."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (common["n"] if common else 0))


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
        list_rows: int = 100, max_lists: int = 8192, max_sample: int = 60_000) -> CentroidGraph | None:
    """Centroids from at most about ``max_sample`` vectors, one for each ``list_rows`` rows.

    The number of lists is a power of two up to ``max_lists``, so the broadcast graph stays
    within ``max_lists`` x (dimensions + 20) x 8 bytes.
    """
    count = vectors.count()
    if not count:
        return None
    draw = F.pmod(F.xxhash64(F.lit("centroid sample"), F.col(key)), F.lit(1 << 20))
    rows = vectors.where(draw < int((1 << 20) * min(1.0, max_sample / count))).select(
        vector).toPandas()[vector]
    if not len(rows):
        rows = vectors.select(vector).limit(1).toPandas()[vector]
    sample = np.unique(np.stack(rows.to_numpy()).astype(np.float64), axis=0)
    lists = 1 << int(np.log2(max(1, min(max_lists, count / list_rows, len(sample) / 4))))
    return build_graph(balanced_centroids(sample, lists))


def without_surplus(vectors: DataFrame, most: int, key: str, vector: str) -> DataFrame:
    """(id, vector) without the rows that at least ``most`` equal vectors of smaller key precede.

    Up to ``COPY_GROUPS`` times as many of a vector may stay.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    group = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(COPY_GROUPS))
    equal = Window.partitionBy(F.xxhash64("vector"), "vector", group).orderBy("id")
    return rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= most).drop("nth")


def posted(vectors: DataFrame, graph: CentroidGraph, width: int, ratio: float, copies: int,
           sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """(list, id, vector, nth): each vector at most ``copies`` times, for centroids within
    ``ratio`` of its nearest one's distance; ``nth`` is 0 for the nearest.

    With the lists' ``sizes``, further ones follow until they hold ``least`` rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((graph, sizes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, held = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                values = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(float)
                ids, far = search_graph(centroids, values, width)
                wanted = far <= ratio * far[:, :1]
                wanted[:, copies:] = False
                if held is not None:
                    before = held[ids].cumsum(1) - held[ids]
                    wanted |= (before < least) & np.isfinite(far)
                row, nth = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row, nth].astype(np.int32)), *[c.take(pa.array(row))
                                                                for c in batch.columns],
                     pa.array(nth.astype(np.int32))], names=["list", "id", "vector", "nth"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(place, f"list int, id {kind}, vector array<float>, nth int")


def _parts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))


def search(vectors: DataFrame, is_query: Column, neighbours: int = 10, key: str = "vec_id",
           vector: str = "embedding", width: int = 64, probes: int = 48,
           probe_ratio: float = 1.35, copies: int = 4, copy_ratio: float = 1.08,
           candidates: int = 100) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows found for each query row.

    ``score`` is the Euclidean distance in double precision.  A query meets about ``candidates``
    rows or more for each result, as far as ``width`` lists hold them.  A list with more than
    ``GROUP_ROWS`` vectors or queries is cut into parts that meet pairwise, so one very common
    vector doesn't fill one task.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.where(F.col(key).isNotNull()), vector)
    kind = vectors.schema[key].dataType.simpleString()
    graph = fit(rows, key, vector)
    if graph is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    width = max(width, neighbours + 1)
    lists = stored(spark, posted(without_surplus(rows, neighbours + 1, key, vector), graph, width,
                                 copy_ratio, copies), "lists")
    # A row is nearest to one centroid only, so these sizes count no row twice.  Queries look among
    # lists that have such rows: ``width`` of them, or all, always hold enough for a full result.
    sizes = {r["list"]: r["count"] for r in lists.where("nth = 0").groupBy("list").count().collect()}
    names = np.array(sorted(sizes))
    queries = rows.where(is_query).select(F.col(key).alias("id"), F.col(vector).cast(
        "array<float>").alias("vector"))
    asked = posted(queries, build_graph(graph.centroids[names]), width, probe_ratio, probes,
                   np.array([sizes[n] for n in names]), max(2, candidates) * neighbours)
    asked = stored(spark, asked.withColumn("list", F.get(F.lit(names.tolist()), "list")), "asked")
    parts = _parts(lists, "list_parts").join(_parts(asked, "query_parts"), "list")

    def dealt(table: DataFrame, own: str, other: str, mine: str, theirs: str) -> DataFrame:
        return table.join(parts, "list").select(
            "list", "id", "vector", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(mine),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(theirs))

    def nearest(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(queries):
            values = np.stack(held["vector"].to_numpy()).astype(np.float64)
            ids = held["id"].to_numpy()
            for query, wanted in zip(queries["id"], queries["vector"]):
                gap = values - np.asarray(wanted, dtype=np.float64)
                far = np.sqrt(np.einsum("ij,ij->i", gap, gap))
                far[ids == query] = np.inf
                limit = np.partition(far, neighbours - 1)[neighbours - 1] if len(
                    far) > neighbours else np.inf
                near = np.flatnonzero((far <= limit) & np.isfinite(far))
                near = near[np.lexsort((ids[near], far[near]))[:neighbours]]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near],
                                         "score": far[near]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "i", "j"]
    found = dealt(lists, "list_parts", "query_parts", "i", "j").groupBy(keys).cogroup(
        dealt(asked, "query_parts", "list_parts", "j", "i").groupBy(keys)).applyInPandas(
        nearest, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
