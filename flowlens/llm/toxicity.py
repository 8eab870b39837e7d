"""Toxicity scores: gradient-boosted trees over dense text features, isotonically calibrated.

A lexicon of words and word beginnings that mark toxic texts is learned from labelled rows, each
with a weight.  Every whole text then becomes a few dense figures: lexicon densities, how close
second-person words stand to lexicon words, capitals, punctuation and disguised spellings.

Defined results: NULL and empty texts are scored like any other (all features zero); labels that
are NULL are ignored; where the labelled rows hold one class only, every score is that class's
share (0 without labels).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import stored

WORD = re.compile(r"[^\W\d_]+")
#: A letter, then a sign or digit in place of letters, then a letter.
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*|]+[^\W\d_]+)+")
SIGNS = str.maketrans("013457@$!|", "oieastasil")
SECOND_PERSON = frozenset(
    "you your yours yourself youre ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
    "tú ti tus usted ustedes vosotros".split())
PREFIX = 5
NEAR_WORDS = 6
FEATURES = ["hit_rate", "weight_rate", "hits", "distinct_hits", "top_weight", "person_rate",
            "near_person", "capitals", "exclamations", "punctuation", "disguised_rate",
            "disguised_hits", "log_words"]


def terms(text: str | None) -> set[str]:
    """The distinct words of a text and, marked by ``*``, the beginnings of its longer words."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The figures named in ``FEATURES`` for one whole text."""
    text = text or ""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    find = lexicon.get
    hits = [(at, w, weight) for at, w in enumerate(words)
            if (weight := find(w) or find(w[:PREFIX] + "*", 0.0))]
    persons = [at for at, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and persons:
        places = np.array(persons)
        spots = np.array([at for at, _, _ in hits])
        right = np.searchsorted(places, spots)
        gap = np.minimum(np.abs(places[np.minimum(right, len(places) - 1)] - spots),
                         np.abs(places[np.maximum(right - 1, 0)] - spots))
        near = int((gap <= NEAR_WORDS).sum())
    disguised = DISGUISED.findall(text)
    plain = [w.translate(SIGNS).replace("*", "").lower() for w in disguised]
    count, size = len(words), len(text)
    return [len(hits) / count, sum(w for _, _, w in hits) / count, float(len(hits)),
            float(len({w for _, w, _ in hits})), max((w for _, _, w in hits), default=0.0),
            len(persons) / count, near / count,
            len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text)) / size, text.count("!") / size,
            len(re.findall(r"[^\w\s]", text)) / size, len(disguised) / count,
            float(sum(1 for w in plain if find(w))), math.log1p(count)]


def learn_lexicon(texts: DataFrame, min_evidence: float = 20.0,
                  max_candidates: int = 20_000) -> dict[str, float]:
    """Weighted terms from labelled texts (``text``, ``toxic``), a bounded sample.

    A term's weight is its smoothed log odds in toxic against other texts.  It is kept where a
    likelihood-ratio test against the overall toxic share reaches ``min_evidence``.
    """
    def document_counts(rows: DataFrame, wanted: frozenset | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = Counter()
            for batch in batches:
                for text in batch.column(0):
                    found = terms(text.as_py())
                    seen.update(found if wanted is None else found & wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                names=["term", "n"])
        return rows.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(
            F.sum("n").alias("n"))

    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = total.get(1, 0), total.get(0, 0)
    if not bad or not good:
        return {}
    share = bad / (bad + good)
    in_bad = {r["term"]: r["n"] for r in document_counts(texts.where("toxic = 1"), None)
              .where(F.col("n") >= 3).orderBy(F.desc("n"), "term").limit(max_candidates).collect()}
    in_good = {r["term"]: r["n"] for r in
               document_counts(texts.where("toxic = 0"), frozenset(in_bad)).collect()}
    lexicon = {}
    for term, k in in_bad.items():
        n = k + in_good.get(term, 0)
        part = k / n
        evidence = 2 * (k * math.log(part / share)
                        + (n - k) * math.log(max(1 - part, 1e-12) / (1 - share)))
        if part > share and evidence >= min_evidence:
            lexicon[term] = math.log((k + 0.5) / (bad + 1)) - math.log((n - k + 0.5) / (good + 1))
    return {t: w for t, w in lexicon.items() if w > 1.0}


def score(docs: DataFrame, labels: DataFrame, train: Column, key: str = "doc_id",
          text: str = "text", label: str = "toxic", max_labelled: int = 20_000,
          trees: int = 20, depth: int = 4) -> DataFrame:
    """(key, score) for every row of ``docs``: the calibrated probability of label 1.

    ``train`` is a condition on ``key`` choosing the labels to learn from; at most about
    ``max_labelled`` of them are used, picked by a hash.  Three quarters of these give the
    lexicon and fit the trees, one quarter the calibration.
    """
    spark = docs.sparkSession
    usable = labels.where(train & F.col(label).isNotNull()).groupBy(key).agg(
        F.max(F.col(label).cast("int")).alias("toxic"))
    count = usable.count()
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), F.col(key)), F.lit(1 << 20))
    picked = stored(spark, usable.where(draw < F.lit(int((1 << 20) * min(
        1.0, max_labelled / max(count, 1))))).withColumn(
        "part", F.pmod(F.xxhash64(F.lit("calibration"), F.col(key)), F.lit(4))), "labelled")
    # The picked keys and labels are bounded by max_labelled, a few hundred kilobytes.
    texts = stored(spark, docs.select(key, F.col(text).alias("text")).join(
        F.broadcast(picked.where("part > 0")), key).select("text", "toxic").repartition(8), "labelled-texts")
    lexicon = spark.sparkContext.broadcast(learn_lexicon(texts))

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series([text_features(t if isinstance(t, str) else None, lexicon.value)
                             for t in part], dtype=object)

    figures = stored(spark, docs.select(key, features(F.col(text)).alias("figures")), "figures")
    rows = figures.withColumn("features", array_to_vector("figures"))
    known = stored(spark, figures.join(F.broadcast(picked), key), "known")
    known = known.withColumn("features", array_to_vector("figures"))
    fit, held = known.where("part > 0"), known.where("part = 0")
    classes = {r["toxic"] for r in fit.select("toxic").distinct().collect()}
    if len(classes) < 2:
        return figures.select(key, F.lit(float(max(classes, default=0))).alias("score"))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=7,
                          subsamplingRate=0.8, stepSize=0.2).fit(fit)

    def raw(frame: DataFrame) -> DataFrame:
        return model.transform(frame).withColumn(
            "raw", vector_to_array("probability")[1]).drop("prediction")

    if held.isEmpty():
        return raw(rows).select(key, F.col("raw").alias("score"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw(held))
    return steps.setPredictionCol("score").transform(
        raw(rows).select(key, "raw")).select(key, F.greatest(F.lit(0.0), F.least(
            F.lit(1.0), F.col("score"))).alias("score"))
