"""Packing token sequences: shortest-pack-first over the histogram of piece lengths.

Documents are tokenised once.  Each is cut into pieces of at most ``max_tokens`` ids; only the
length histogram (at most ``max_tokens`` rows) reaches the driver, where lengths are placed
longest first, each into the packs with the most room, keeping one count per packing pattern.
The resulting slots are joined back to the pieces by their rank among pieces of equal length.

Defined results: a NULL or empty text is the end-of-document id alone; repeated rows are packed
once each; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowlens.llm.bpe import Vocabulary
from flowlens.session import stored

MAX_TOKENS = 2048
END_ID = 1
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: White space of this length makes the tokenizer's pattern run out of stack.
LONG_WHITE_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """A byte-level BPE encoder from a rank file's content (base64 token and rank per line)."""
    import tiktoken

    table = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=table,
                             special_tokens={})


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary.from_ranks(ranks)


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """Ids of any text; a special token's name inside it is ordinary text."""
    if len(text) >= 10_000 and LONG_WHITE_SPACE.search(text):
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        return np.concatenate(list(_vocabulary(ranks).encode_text(data)))
    return tokenizer(ranks).encode_to_numpy(text, disallowed_special=()).astype("<u4")


def token_pieces(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                 max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: key, start, length, ids_crc32, doc_tokens, and its local rank.

    ``ranks`` is the content of the vocabulary's rank file.  ``part`` and ``nth`` number the
    pieces of each length within a partition.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["start", "length", "ids_crc32", "doc_tokens", "part", "nth"]
    schema = StructType([StructField(key, docs.schema[key].dataType)]
                        + [StructField(n, LongType()) for n in names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        end = np.asarray([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(1)):
                ids = token_ids(value.as_py() or "", vocabulary.value).tobytes() + end
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at:at + 4 * max_tokens]
                    size = len(piece) // 4
                    rows.append(row)
                    pieces.append((at // 4, size, zlib.crc32(piece), len(ids) // 4, part,
                                   seen[size]))
                    seen[size] += 1
            columns = zip(*pieces) if pieces else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *[pa.array(c, pa.int64()) for c in columns]], names=[key, *names])

    return docs.select(key, text).mapInArrow(cut, schema)


def pack_lengths(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple]:
    """Slots (length, first rank, end rank, first sequence, offset) for a length histogram.

    Packs are kept as groups (tokens used, count, pattern).  Lengths go longest first; each
    goes to the group with the fewest tokens used, splitting the group where fewer packs are
    needed, and opens new packs only where not even that group has room.
    """
    order = 0
    groups: list[tuple[int, int, int, tuple]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if groups and groups[0][0] + length <= max_tokens:
                used, _, count, pattern = heapq.heappop(groups)
            else:
                used, count, pattern = 0, left, ()
            take = min(left, count)
            if take < count:
                heapq.heappush(groups, (used, order, count - take, pattern))
            heapq.heappush(groups, (used + length, order + 1, take, (*pattern, length)))
            order += 2
            left -= take
    slots, ranks, first = [], Counter(), 0
    for _, _, count, pattern in sorted(groups):
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count, first, offset))
            ranks[length] += count
            offset += length
        first += count
    return slots


def pack(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
         max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece with its place: key, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    The pieces (a few numbers each, no text) are stored once.  A piece's rank among those of its
    length is its local rank plus the counts of earlier partitions, so no length, however
    common, is sorted in one task.  The slot table is broadcast: its size follows from
    ``max_tokens``, not from the number of documents.
    """
    spark = docs.sparkSession
    pieces = stored(spark, token_pieces(docs, ranks, key, text, max_tokens, end_id),
                    "token-pieces")
    counts = stored(spark, pieces.groupBy("length", "part").count(), "length-counts")
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        pack_lengths(histogram, max_tokens) or [(0, 0, 0, 0, 0)],
        "size long, first long, end long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # This table grows with the number of partitions, so it is never broadcast.
    ranked = pieces.join(earlier.hint("merge"), ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("size"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return placed.select(key, "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
                         "offset")
