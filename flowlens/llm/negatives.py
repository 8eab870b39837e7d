"""Hard negatives for contrastive training: wrong answers that score close to the right ones.

Scores are inner products of whole-number vectors.  Rows lie in blocks held by dimension.  For each
anchor a block reads its dimensions in the order of the anchor's largest components.  After every few
dimensions, the least and most that the remaining ones can add bound each row's score, and rows that
can no longer be among the results leave the candidate bitmap; those left at the end have exact
scores.  A first pass finds each anchor's best rows of its own label, the positives; a second one
finds the best rows of other labels within a window around each positive's score.

Defined results: rows with a NULL key, label, vector or component, and vectors of another than the
most common length take no part; of rows that repeat a key, the one with the smallest label and
vector counts; equal scores are ordered by the smaller key.  An anchor without other rows of its
label has no results, nor does a positive with a negative score, since its window is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import stored

BLOCK_ROWS = 8192
ANCHOR_ROWS = 4096
#: Dimensions read between two looks at the candidates.
STRIDE = 8
#: Whole numbers up to here are exact in double precision.
EXACT = 1 << 53


class Block:
    """Rows of one block by dimension, in the order of their keys."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by("id")
        self.ids = table.column("id").combine_chunks()
        self.labels = table.column("label").combine_chunks().dictionary_encode()
        vectors = table.column("vector").combine_chunks()
        self.columns = np.ascontiguousarray(vectors.flatten().to_numpy().reshape(len(vectors), -1).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        self.largest = int(np.abs(self.columns).max(initial=0))

    def of_label(self, label) -> np.ndarray:
        """Bitmap of the rows with a label."""
        names = self.labels.dictionary.to_pylist()
        code = names.index(label) if label in names else -1
        return self.labels.indices.to_numpy() == code

    def scan(self, anchor: np.ndarray, candidates: np.ndarray,
             needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact scores) of the ``candidates`` that stay ``needed`` by their score bounds."""
        safe = len(anchor) * self.largest * int(np.abs(anchor).max(initial=0)) < EXACT
        kind = np.float64 if safe else object
        order = np.argsort(-np.abs(anchor), kind="stable")
        anchor = anchor.astype(kind)
        ends = np.stack((anchor * self.low.astype(kind), anchor * self.high.astype(kind)))[:, order]
        least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows), dtype=kind)
        for at in range(0, len(order), STRIDE):
            read = order[at:at + STRIDE]
            scores = scores + anchor[read] @ self.columns[read][:, rows].astype(kind)
            end = at + len(read)
            keep = needed(scores + least[end], scores + most[end])
            rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        return rows, scores


def _nth_largest(values: np.ndarray, n: int):
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) > n else -np.inf


def _first(rows: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores; ties go to the earlier row, that of the smaller key."""
    return np.lexsort((rows, -scores))[:most]


def _best_of_label(block: Block, anchor: np.ndarray, own: np.ndarray, most: int):
    rows, scores = block.scan(anchor, own, lambda low, high: high >= _nth_largest(low, most))
    best = _first(rows, scores, most)
    return rows[best], scores[best]


def _best_in_windows(block: Block, anchor: np.ndarray, other: np.ndarray, windows: np.ndarray, most: int):
    """(window, row, score) of the highest scores within each window (100 x low, 100 x high)."""

    def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), dtype=bool)
        for bottom, top in windows:
            sure = low[(100 * low >= bottom) & (100 * high <= top)]
            keep |= (100 * high >= bottom) & (100 * low <= top) & (high >= _nth_largest(sure, most))
        return keep

    rows, scores = block.scan(anchor, other, needed)
    for nth, (bottom, top) in enumerate(windows):
        inside = np.flatnonzero((100 * scores >= bottom) & (100 * scores <= top))
        best = inside[_first(rows[inside], scores[inside], most)]
        yield from ((nth, rows[i], scores[i]) for i in best)


def _meet(rows: DataFrame, anchors: DataFrame, found: Callable, numbers: dict[str, pa.DataType],
          names: tuple[str, ...]) -> DataFrame:
    """Run ``found`` for every anchor in every block; anchors come in groups of bounded size.

    It gives rows of keys, called ``names``, followed by ``numbers``.
    """
    kind = rows.schema["id"].dataType.simpleString()
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def search(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        results = []
        if held.num_rows and asked.num_rows:
            block = Block(held)
            for anchor in asked.to_pylist():
                results += found(block, anchor)
        types = {**dict.fromkeys(names, held.schema.field("id").type), **numbers}
        columns = zip(*results) if results else [[] for _ in types]
        return pa.table({name: pa.array(column, types[name]) for name, column in zip(types, columns)})

    keys = ["block", "part"]
    result = ", ".join([f"{n} {kind}" for n in names] + [f"{n} long" for n in numbers])
    return dealt(rows, "block", blocks, "part", groups).groupBy(keys).cogroup(
        dealt(anchors, "part", groups, "block", blocks).groupBy(keys)).applyInArrow(search, result)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), key: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vector`` holds arrays of bigint.  Each anchor's ``positives`` are its best-scoring other rows of
    the same label; for each of these, the best ``negatives`` rows of other labels follow whose score
    lies within ``window``, in percent of the positive's.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), F.col(
        vector).alias("vector")).alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(
        F.col("id").isNotNull() & F.col("row.label").isNotNull()
        & F.coalesce(F.forall("row.vector", lambda x: x.isNotNull()), F.lit(False)))
    rows = stored(spark, rows.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias(
        "anchor")).select("id", "row.*", "anchor"), "labelled-vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(
        F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (length["size"] if length else 0))
    anchors, held = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def near(block: Block, anchor: dict) -> Iterator[tuple]:
        own = block.of_label(anchor["label"])
        own &= block.ids.to_numpy(zero_copy_only=False) != anchor["id"]
        found, scores = _best_of_label(block, np.array(anchor["vector"]), own, positives)
        for row, score in zip(found.tolist(), scores.tolist()):
            yield anchor["id"], block.ids[row].as_py(), int(score)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = _meet(held, anchors, near, {"score": pa.int64()}, ("anchor_id", "id")).withColumn(
        "nth", F.row_number().over(best)).where(F.col("nth") <= positives)
    chosen = stored(spark, chosen, "positives")
    asked = stored(spark, anchors.join(chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "nth", "score"))).alias("positives")), F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    def wrong(block: Block, anchor: dict) -> Iterator[tuple]:
        other = ~block.of_label(anchor["label"])
        windows = [(window[0] * p["score"], window[1] * p["score"]) for p in anchor["positives"]]
        for nth, row, score in _best_in_windows(block, np.array(anchor["vector"]), other, windows, negatives):
            yield anchor["id"], block.ids[int(row)].as_py(), anchor["positives"][nth]["nth"], int(score)

    ranked = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("negative_score"), "negative_id")
    found = _meet(held, asked, wrong, {"nth": pa.int64(), "negative_score": pa.int64()},
                  ("anchor_id", "negative_id"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).join(
        chosen.select("anchor_id", "nth", F.col("id").alias("positive_id"), F.col("score").alias(
            "positive_score")), ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
