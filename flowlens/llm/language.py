"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts n-grams per language on a bounded, deterministic sample of labelled rows;
``predict`` scores whole texts in batches against the broadcast log-probability matrix.

Defined results: a text that is NULL or has no letter gets ``und`` with score 0; rows whose label
is NULL are never learned from; with no labelled row at all every text gets ``und``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
CHUNK_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per language and bucket; a last, zero column stands for "no n-gram"."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of many texts at once: (row of each segment, segment starts, buckets).

    Code points of consecutive texts are laid end to end, at most about ``CHUNK_CHARS`` at a
    time; a longer text goes on in the next chunk.  N-grams that would span two texts point to
    the empty bucket.
    """
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        if not text:
            continue
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        for at in range(0, len(codes), CHUNK_CHARS):
            piece = codes[at:at + CHUNK_CHARS]
            rows.append(row)
            parts.append(piece)
            held += len(piece)
            if held >= CHUNK_CHARS:
                yield _hashed(rows, parts)
                rows, parts, held = [], [], 0
    if parts:
        yield _hashed(rows, parts)


def _hashed(rows: list[int], parts: list[np.ndarray]):
    codes = np.concatenate(parts)
    ends = np.cumsum([len(p) for p in parts])
    starts = np.concatenate(([0], ends[:-1]))
    buckets = np.full((len(ORDERS), len(codes)), BUCKETS, dtype=np.int32)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(ORDERS) + 1):
        count = len(codes) - n + 1
        if count <= 0:
            break
        gram = gram[:count] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in ORDERS:
            mixed = gram * np.uint32(0x9E3779B1)
            buckets[ORDERS.index(n), :count] = mixed >> np.uint32(32 - BUCKET_BITS)
            for back in range(1, n):
                buckets[ORDERS.index(n), ends - back] = BUCKETS
    return np.asarray(rows), starts, buckets


def fit(docs: DataFrame, train: Column, text: str = "text", label: str = "lang",
        key: str = "doc_id", max_rows_per_language: int = 5000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from the rows where ``train`` holds and the label is not NULL.

    Every label is learned, from at most about ``max_rows_per_language`` rows, chosen by a hash of
    ``key``, so the sample doesn't depend on partitioning.
    """
    labelled = docs.where(train & F.col(label).isNotNull())
    sizes = labelled.groupBy(F.col(label).alias("lang")).count().orderBy("lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))
    shares = docs.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, max_rows_per_language / r["count"])) for r in sizes],
        "lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.select(F.col(label).alias("lang"), F.col(text).alias("text"), draw.alias(
        "draw")).join(F.broadcast(shares), "lang").where("draw < share").select(
        "lang", "text").repartition(8).sortWithinPartitions("lang")
    index = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([name], pa.string()),
                "counts": pa.array([zlib.compress(totals.tobytes(), 1)], pa.binary())})

        name, totals = None, np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            rows = zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist())
            for lang, same in groupby(rows, key=itemgetter(0)):
                if lang != name:
                    if name is not None:
                        yield counted()
                    name, totals = lang, np.zeros(BUCKETS + 1, dtype=np.int64)
                for _, _, buckets in _chunks([t for _, t in same]):
                    totals += np.bincount(buckets.ravel(), minlength=BUCKETS + 1)
        if name is not None:
            yield counted()

    counts = np.zeros((len(languages), BUCKETS + 1))
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[index[row["lang"]]] += np.frombuffer(zlib.decompress(row["counts"]), dtype=np.int64)
    counts = counts[:, :BUCKETS] + smoothing
    log_prob = np.zeros((len(languages), BUCKETS + 1), dtype=np.float32)
    log_prob[:, :BUCKETS] = np.log(counts / counts.sum(axis=1, keepdims=True))
    rows = {r["lang"]: r["count"] for r in sizes}
    prior = np.array([rows[name] for name in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), log_prob)


def score_texts(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """The most probable language of each text and its posterior probability.

    Neighbouring n-grams overlap and so aren't independent; the log-likelihood is divided by
    the number of n-gram orders before normalising, which counts each character about once.
    """
    total = np.zeros((len(texts), len(model.languages)))
    for rows, starts, buckets in _chunks(texts):
        for k, table in enumerate(model.log_prob):
            weight = table[buckets[0]]
            for grams in buckets[1:]:
                weight = weight + table[grams]
            np.add.at(total[:, k], rows, np.add.reduceat(weight.astype(np.float64), starts))
    known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    names = np.full(len(texts), UNDETERMINED, dtype=object)
    score = np.zeros(len(texts))
    if model.languages and len(texts):
        logit = total / len(ORDERS) + model.log_prior
        best = logit.argmax(axis=1)
        share = 1.0 / np.exp(logit - logit.max(axis=1, keepdims=True)).sum(axis=1)
        names[known] = np.array(model.languages, dtype=object)[best[known]]
        score[known] = share[known]
    return pd.DataFrame({"lang": names, "score": score})


def predictor(docs: DataFrame, model: LanguageModel):
    """A column function text -> struct(lang, score), with the model broadcast.

    The model holds 32,769 single-precision figures (130 KB) a language.  It is
    marked as nondeterministic so that a later filter on the result doesn't score texts twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield score_texts(shared.value, [t if isinstance(t, str) else None for t in texts])

    return predict.asNondeterministic()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` (lang, score); other columns and rows unchanged."""
    return docs.withColumn(into, predictor(docs, model)(F.col(text)))
