"""Whitening, hard negatives and byte-level BPE against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import bpe, negatives, packing, whitening
from flowlens.llm.queries import tokenizer_ranks


def odd_vectors(count: int = 400, size: int = 5):
    """Made-up vectors: a third are equal, some are missing or not finite."""
    pick = random.Random(5)
    rows = [(i, [0.5] * size if i % 3 == 0 else [pick.gauss(0, 1 + j) for j in range(size)], i % 4)
            for i in range(count)]
    rows += [(count, None, 1), (count + 1, [math.nan] * size, 1), (count + 2, [None] + [1.0] * (size - 1), 1),
             (count + 3, [1.0], 1), (count + 4, [0.0] * size, None), (None, [1.0] * size, 2), rows[7], rows[7]]
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    rows = spark.createDataFrame([(*r, "x") for r in odd_vectors()],
                                 "vec_id long, embedding array<double>, label int, name string")
    return rows.where(whitening.finite(F.col("embedding"))).withColumn(
        "embedding", whitening.whole_numbers(F.col("embedding"), 1024, 7)).repartition(3)


def whole(vector: list, scale: int, offset: int = 0) -> list[int]:
    return [math.floor(scale * x) + offset for x in vector]


@pytest.mark.parametrize("repeats", [True, False])
def test_whitened_vectors_equal_numpy(vectors, repeats):
    rows = [(i, whole(v, 1024, 7)) for i, v, _ in odd_vectors()
            if v and len(v) == 5 and all(x is not None and math.isfinite(x) for x in v)]
    fit = np.array([v for _, v in rows] if repeats else sorted({tuple(v) for _, v in rows}))
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    found = whitening.whiten(vectors, components=3, repeats=repeats).collect()
    assert len(found) == 3 * len(rows)
    expected = {}
    for i, v in rows:
        z = (np.array(v) - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
        expected[i] = (z, sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)))
    for r in found:
        z, deviation = expected[r["vec_id"]]
        assert abs(abs(r["whitened"]) - abs(z[r["component"] - 1])) < 1e-9
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance_has_no_components(spark, vectors):
    assert whitening.whiten(vectors.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, embedding array<bigint>")
    assert whitening.whiten(same).count() == 0


def test_long_deviations_stay_exact(spark):
    far = spark.createDataFrame([(i, [i * 10 ** 9, -i]) for i in range(50)],
                                "vec_id long, embedding array<bigint>")
    found = {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(far, 1).collect()}
    total = sum(range(50))
    assert found == {i: ((50 * i - total) * 10 ** 9) ** 2 + (total - 50 * i) ** 2 for i in range(50)}


def mined(rows: dict, anchors: set) -> set:
    """Hard negatives by sorting all rows for each anchor."""
    out = set()
    for a in anchors & rows.keys():
        score = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in order if rows[i][0] != rows[a][0]
                    and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits)}
    return out


def test_hard_negatives_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 16)
    rows = {i: (label, whole(v, 1024, 7)) for i, v, label in odd_vectors()
            if None not in (i, v, label) and len(v) == 5 and None not in v and all(map(math.isfinite, v))}
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id",
                                          "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == mined(rows, set(range(0, 400, 10)))
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


PARTS = ["a", "s", "t", "'", "'s", "'re", "'ll", " ", "  ", "\n", "1", "²", "é", "😀", "　", "\x85", "\x1c",
         "!", "?-", "the", "hello", "中", "́", "\xa0", "࢏", "<|endoftext|>"]


def test_ids_equal_the_tokenizer_for_any_window():
    pick, ranks = random.Random(2), tokenizer_ranks()
    vocabulary, plain = bpe.Vocabulary.from_ranks(ranks), packing.tokenizer(ranks)
    for _ in range(4000):
        text = "".join(pick.choices(PARTS, k=pick.randrange(14)))
        data = np.frombuffer(text.encode(), np.uint8)
        for window in (bpe.WINDOW, pick.randrange(1, 9)):
            ids = [int(i) for part in vocabulary.encode_text(data, window) for i in part]
            assert ids == plain.encode_ordinary(text), text


def test_every_token_has_its_own_slot():
    vocabulary = bpe.Vocabulary.from_ranks(tokenizer_ranks())
    assert (vocabulary.find(vocabulary.tokens) == vocabulary.ids).all()
    assert vocabulary.find(pa.array([b"no such token", b""], pa.binary())).tolist() == [-1, -1]


def test_texts_survive_a_round_trip(spark, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW", 300)
    pick, ranks = random.Random(4), tokenizer_ranks()
    texts = ["".join(pick.choices(PARTS, k=pick.choice([3, 20, 400]))) for _ in range(200)]
    rows = list(enumerate([None, "", *texts, texts[0]])) + [(None, "no key"), (1, "again")]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, ids binary")
    found = bpe.encoded(docs.repartition(3), ranks)
    back = found.select("doc_id", "ids", bpe.decoded(F.col("ids"), ranks, spark).alias("text")).collect()
    plain = packing.tokenizer(ranks)
    assert sorted((str(r["doc_id"]), bytes(r["text"]), bytes(r["ids"])) for r in back) == sorted(
        (str(i), (t or "").encode(), np.array(plain.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in rows)
    assert bpe.encoded(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("text", [" " * 1_200_000, "a\n" + "\n" * 1_200_000 + "b", "x" + "\t" * 20_000 + " it's"])
def test_packing_takes_any_white_space(text):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.token_ids(text, tokenizer_ranks()).tolist() == other.encode(
        text, add_special_tokens=False).ids
