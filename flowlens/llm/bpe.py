"""Byte-level BPE encoding and decoding with a two-tier lookup.

Texts are split into words by character classes, many texts at once.  Each distinct word of a batch
is then looked up in a minimal perfect hash of the vocabulary, which has one slot for each token and
no spare ones.  Words that are no token themselves are merged byte by byte: neighbouring parts are
linked, and a heap names the pair of lowest rank, so that a word of n bytes takes n log n steps.

Ids are held as packed little-endian unsigned 32-bit integers, four bytes each.

Defined results: a NULL text counts as empty and has no ids; repeated rows are encoded once each;
names of special tokens are ordinary text; ids outside the vocabulary decode to nothing, and NULL
ids to NULL.  Long texts are encoded window by window, long words in whole.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

WINDOW = 1 << 21
#: Merged words that a task remembers; about 200 bytes each.
KNOWN_WORDS = 1 << 19
START_BITS, LENGTH_BITS = 36, 10
START_MASK, LENGTH_MASK = (1 << START_BITS) - 1, (1 << LENGTH_BITS) - 1
LETTER, NUMBER, SPACE = 1, 2, 3
#: Letters and numbers of later Unicode versions than 16, which the vocabulary's splitter doesn't know.
LATER_LETTERS = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686
16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191
191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de
1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479
3d000-3fc3f
"""


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other (0) for every code point."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.findall(pattern, every):
            kinds[ord(run[0]):ord(run[-1]) + 1] = kind
    kinds[0xD800:0xE000] = 0
    for span in LATER_LETTERS.split():
        first, _, last = span.partition("-")
        kinds[int(first, 16):int(last or first, 16) + 1] = 0
    return kinds


def word_starts(data: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Byte offsets at which words start in UTF-8 ``data`` that holds texts starting at ``heads``.

    A word is a run of letters, of numbers or of other characters, with one blank before it; or an
    English contraction's ending; or the white space left over.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype="<u4")
    if not len(codes):
        return np.zeros(0, dtype=np.int64)
    offsets = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_kinds()[codes]
    head = np.zeros(len(codes) + 4, dtype=bool)
    head[np.searchsorted(offsets, heads)] = True
    start = head.copy()
    start[1:len(codes)] |= kind[1:] != kind[:-1]
    white = kind == SPACE
    last_white = np.flatnonzero(white[:-1] & ~white[1:] & ~head[1:len(codes)])
    start[last_white] = True
    start[last_white[codes[last_white] == ord(" ")] + 1] = False

    after = np.append(codes, [0, 0, 0])
    quotes = np.flatnonzero((codes == ord("'")) & start[:len(codes)])
    quotes = quotes[~head[quotes + 1]]
    one = quotes[np.isin(after[quotes + 1], [ord(c) for c in "stmd"])]
    pairs = after[quotes + 1].astype(np.int64) << 32 | after[quotes + 2]
    two = quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
                 & ~head[quotes + 2]]
    for ending, size in ((one, 2), (two, 3)):
        start[ending + 1] = False
        start[ending + size] = True
    return offsets[start[:len(codes)]]


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary under a minimal perfect hash: ``tokens`` and ``ids`` lie in slot order.

    ``shifts`` holds one number for each bucket of tokens: how often to step from a token's first
    slot to its own, or, for a token alone in its bucket, -1 less its slot.  Vocabularies of the same ``name``,
    a digest of the rank file, are equal.
    """

    name: str
    tokens: pa.Array = field(compare=False)
    ids: np.ndarray = field(compare=False)
    shifts: np.ndarray = field(compare=False)

    @classmethod
    def from_ranks(cls, content: bytes) -> Vocabulary:
        """From a rank file's content: a base64 token and its rank on each line."""
        pairs = [line.split() for line in content.splitlines() if line.strip()]
        tokens = pa.array([base64.b64decode(token) for token, _ in pairs], pa.binary())
        bucket, first, step = _hashed(tokens, max(1, len(tokens) // 3))
        order = np.argsort(bucket, kind="stable")
        size = np.bincount(bucket, minlength=max(1, len(tokens) // 3))
        ends = np.cumsum(size)
        free = np.ones(len(tokens), dtype=bool)
        slots = np.zeros(len(tokens), dtype=np.int64)
        shifts = np.zeros(len(size), dtype=np.int64)
        for b in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
            members, tried = order[ends[b] - size[b]:ends[b]], 0
            while True:
                tries = np.arange(tried, tried + 256)[:, None]
                places = (first[members] + tries * step[members]) % len(tokens)
                ranked = np.sort(places, axis=1)
                fits = free[places].all(1) & (ranked[:, 1:] != ranked[:, :-1]).all(1)
                if fits.any():
                    break
                tried += 256
            shifts[b] = tried + fits.argmax()
            slots[members] = places[fits.argmax()]
            free[slots[members]] = False
        alone = order[ends[size == 1] - 1]
        slots[alone] = np.flatnonzero(free)
        shifts[bucket[alone]] = -1 - slots[alone]
        by_slot = np.argsort(slots)
        ids = np.array([int(rank) for _, rank in pairs], dtype=np.int64)
        return cls(xxhash.xxh3_128_hexdigest(content), tokens.take(pa.array(by_slot)), ids[by_slot], shifts)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens.to_pylist(), self.ids.tolist()))

    @cached_property
    def pair_ranks(self) -> np.ndarray:
        """The rank of every two bytes, or -1."""
        first = np.arange(1 << 16)
        pairs = np.stack((first >> 8, first & 255), axis=1).astype(np.uint8).tobytes()
        return np.array([self.ranks.get(pairs[i:i + 2], -1) for i in range(0, len(pairs), 2)])

    @cached_property
    def by_id(self) -> pa.Array:
        """Each id's bytes; empty for ids that no token has, and for one past the last."""
        place = np.full(int(self.ids.max(initial=-1)) + 2, len(self.ids))
        place[self.ids] = np.arange(len(self.ids))
        return pa.concat_arrays([self.tokens, pa.array([b""], pa.binary())]).take(pa.array(place))

    @cached_property
    def merged_words(self) -> dict[bytes, tuple[int, ...]]:
        return {}

    def find(self, words: pa.Array) -> np.ndarray:
        """The id of every word that is a token, else -1."""
        if not len(self.tokens) or not len(words):
            return np.full(len(words), -1)
        bucket, first, step = _hashed(words, len(self.shifts))
        shift = self.shifts[bucket]
        slot = np.where(shift < 0, -1 - shift, (first + np.maximum(shift, 0) * step) % len(self.ids))
        same = pc.equal(self.tokens.take(pa.array(slot)), words).to_numpy(zero_copy_only=False)
        return np.where(same, self.ids[slot], -1)

    def first_pairs(self, words: pa.Array) -> Iterator[list[int]]:
        """For every word, an entry for each pair of neighbouring bytes that is a token.

        An entry is one number: rank, start and length of the merged pair, from high to low bits.
        """
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].astype(np.int64)
        ends = ends.astype(np.int64) - ends[0]
        start = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
        rank = self.pair_ranks[(data[:-1] << 8) + data[1:]]
        joined = (rank >= 0) & (start[1:] > 0)
        entries = ((rank << START_BITS | start[:-1]) << LENGTH_BITS | 2)[joined]
        bounds = np.concatenate(([0], np.cumsum(joined), [joined.sum()]))[ends].tolist()
        for low, high in zip(bounds, bounds[1:]):
            yield entries[low:high].tolist()

    def merge(self, word: bytes, heap: list[int]) -> tuple[int, ...]:
        """Ids of a word that is no token: the pair of lowest rank merges first, then the leftmost."""
        rank_of, size = self.ranks.get, len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            start = entry >> LENGTH_BITS & START_MASK
            end = start + (entry & LENGTH_MASK)
            middle = after[start]
            if middle >= end or after[middle] != end:
                continue  # One of the two parts has merged with another since.
            after[start], after[middle], before[end] = end, size + 1, start
            left = before[start]
            if left >= 0:
                rank = rank_of(word[left:end])
                if rank is not None:
                    heapq.heappush(heap, (rank << START_BITS | left) << LENGTH_BITS | end - left)
            if end < size:
                right = after[end]
                rank = rank_of(word[start:right])
                if rank is not None:
                    heapq.heappush(heap, (rank << START_BITS | start) << LENGTH_BITS | right - start)
        ids, at = [], 0
        while at < size:
            ids.append(rank_of(word[at:after[at]]))
            at = after[at]
        return tuple(ids)

    def merge_all(self, words: pa.Array) -> list[tuple[int, ...]]:
        """``merge`` for every word; short ones are remembered for later batches."""
        known, texts = self.merged_words, words.to_pylist()
        out = [known.get(word) for word in texts]
        new = [i for i, ids in enumerate(out) if ids is None]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
        for i, heap in zip(new, self.first_pairs(words.take(pa.array(new, pa.int64())))):
            out[i] = self.merge(texts[i], heap)
            if len(texts[i]) < 64:
                known[texts[i]] = out[i]
        return out

    def encode(self, data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first id of every word, word starts) of UTF-8 texts starting at ``heads``."""
        starts = word_starts(data, heads)
        ends = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = words.dictionary
        found = self.find(distinct)
        sizes, parts = np.ones(len(found), dtype=np.int64), [found]
        missed = np.flatnonzero(found < 0)
        longer = self.merge_all(distinct.take(pa.array(missed)))
        sizes[missed] = [len(ids) for ids in longer]
        parts.append(np.array([i for ids in longer for i in ids], dtype=np.int64))
        places = np.arange(len(found))
        places[missed] = len(found) + np.cumsum(sizes[missed]) - sizes[missed]
        which = words.indices.to_numpy()
        firsts = np.concatenate(([0], np.cumsum(sizes[which])))
        spread = np.repeat(places[which] - firsts[:-1], sizes[which]) + np.arange(firsts[-1])
        return np.concatenate(parts)[spread].astype("<u4"), firsts, starts

    def encode_text(self, data: np.ndarray, window: int = WINDOW) -> Iterator[np.ndarray]:
        """Ids of one text, a window at a time.

        What follows a window can change its last two words, so these are read again.
        """
        at, size = 0, window
        while at < len(data):
            end = min(at + size, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            ids, firsts, starts = self.encode(data[at:end], np.zeros(1, dtype=np.int64))
            if end == len(data):
                yield ids
                return
            if len(starts) > 2:
                yield ids[:firsts[-3]]
                at, size = at + int(starts[-2]), window
            else:
                size *= 2


@lru_cache(maxsize=1)
def resident(vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary as a worker process first received it, with all merged words it remembers."""
    return vocabulary


def _hashed(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, first slot, step) of every word, the latter two still to be taken modulo the slots."""
    digest = xxhash.xxh3_64_intdigest
    codes = np.fromiter((digest(w) for w in words.to_pylist()), dtype=np.uint64, count=len(words))
    return ((codes >> np.uint64(40)).astype(np.int64) % buckets,
            (codes & np.uint64(0xFFFFF)).astype(np.int64),
            (codes >> np.uint64(20) & np.uint64(0xFFFFF)).astype(np.int64) | 1)


def encoded(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every row of ``docs``; ``ranks`` is the content of the vocabulary's rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_ranks(ranks))
    schema = StructType([StructField(key, docs.schema[key].dataType), StructField("ids", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = resident(shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
            sizes = pc.binary_length(texts).to_numpy()
            at = 0
            while at < len(sizes):
                rows = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), WINDOW, "right")))
                part = texts.slice(at, rows)
                ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + rows + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
                if rows == 1:
                    ids = pa.array([b"".join(i.tobytes() for i in vocabulary.encode_text(data))])
                else:
                    flat, firsts, starts = vocabulary.encode(data, ends[:-1] - ends[0])
                    bounds = 4 * firsts[np.searchsorted(starts, ends - ends[0])]
                    ids = pa.Array.from_buffers(pa.binary(), rows, [
                        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, rows), ids], [key, "ids"])
                at += rows

    return docs.select(key, text).mapInArrow(encode, schema)


def decoded(ids: Column, ranks: bytes, spark) -> Column:
    """The bytes that packed ``ids`` stand for; a text's own ids give back its UTF-8."""
    shared = spark.sparkContext.broadcast(Vocabulary.from_ranks(ranks))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        by_id = resident(shared.value).by_id

        def content(packed: bytes | None) -> bytes | None:
            if packed is None:
                return None
            known, parts = np.minimum(np.frombuffer(packed, "<u4"), len(by_id) - 1), []
            for at in range(0, len(known), WINDOW):
                tokens = by_id.take(pa.array(known[at:at + WINDOW]))
                end = np.frombuffer(tokens.buffers()[1], np.int32)[len(tokens)]
                parts.append(tokens.buffers()[2].slice(0, int(end)).to_pybytes())
            return b"".join(parts)

        for packed in batches:
            yield packed.map(content, na_action=None)

    return decode(ids)
