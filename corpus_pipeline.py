"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the same columns;
the last returns packed pieces.  ``run`` writes every stage's result as Parquet in shared storage
and starts the next one from there, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import language, mixing, packing, pii, simhash
from flowlens.llm.queries import tokenizer_ranks
from flowlens.session import stored
from flowlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language; documents without any letter go.

    Without any label to learn from, the languages stay unknown.
    """
    model = language.fit(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, into="_language")
    kept = found.where(F.col("_language.lang") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col("_language.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_first(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Raise small sources and languages by repeating some texts; every text is used at least once."""
    return mixing.mix(docs, smoothing=0.9, max_epochs=2).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_ranks())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
