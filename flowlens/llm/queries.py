"""Corpus-preparation jobs over a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (bpe, language, mixing, neighbours, packing, pii, quality, simhash, toxicity,
                          warc, whitening)
from flowlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Wanted shares of the mixture by domain, language and source; None stands for any.
MIXTURE = [("long", None, None, 0.3), (None, "en", None, 0.5)]


def _fold(folds: int) -> Column:
    """A fixed fold number of each document, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The vocabulary's rank file from ``folder``, by default that named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and confidence of every document; a fifth of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs, _fold(5) != 0)
    found = language.predictor(docs, model)(F.col("text"))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_ranks())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    scores = toxicity.score(read_table(spark, folder, "documents"),
                            read_table(spark, folder, "labels"), _fold(4) != 2)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records and read them back through the capture index."""
    return warc.archive_and_read(read_table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents, in which epochs, make up a mixture of stated shares, as large as the corpus."""
    docs = read_table(spark, folder, "documents")
    total = docs.agg(F.sum(mixing.text_tokens(F.col("text")))).first()[0] or 0
    targets = spark.createDataFrame(MIXTURE, "domain string, lang string, source string, weight double")
    return mixing.mix(docs, budget=total, targets=targets).select(
        "doc_id", mixing.text_domain(F.col("text")).alias("domain"), "lang", "source", "epoch",
        mixing.text_tokens(F.col("text")).alias("tokens"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the strict ones."""
    docs = read_table(spark, folder, "documents")
    found = pii.find(docs.select("doc_id", "text"), into="found").select("doc_id", "found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def strict(kind: str | None = None) -> Column:
        return F.filter("found", lambda s: (s["source"] == "passed") & (
            F.lit(True) if kind is None else s["kind"] == kind))

    return found.select("doc_id", *[F.size(strict(k)).cast("long").alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(listed(strict()), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and the verdict of every document."""
    judged = quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "severity")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every finite vector, in steps of 1/1024."""
    vectors = read_table(spark, folder, "embeddings")
    steps = vectors.where(whitening.finite(F.col("embedding"))).select(
        "vec_id", whitening.whole_numbers(F.col("embedding"), 1024, 100_000).alias("embedding"))
    return whitening.whiten(steps).withColumn("deviation", F.col("deviation").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document, with digests of its ids and of their text."""
    ranks = tokenizer_ranks()
    ids = F.col("ids")
    return bpe.encoded(read_table(spark, folder, "documents"), ranks).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(ids, ranks, spark), 256).alias("decoded_sha256"))
