"""Five-stage pipeline from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's output.
All stages except the last preserve their input columns. Every stage accepts null values, empty and
very long texts, duplicate rows, extra columns and empty inputs; see each stage's docstring for how
they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.corpus import read_corpus
from tallyard.llm.language import fit_language_model, filter_by_language_score
from tallyard.llm.minhash import drop_near_duplicates
from tallyard.llm.mixing import mix_documents
from tallyard.llm.packing import pack_documents
from tallyard.llm.pii import redact_pii
from tallyard.llm.queries import TRAINING_MIX
from tallyard.sources.scratch import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with low-confidence predictions.

    The model is trained on the labelled documents. Null texts and texts with no letters are
    dropped; a null ``lang`` is filled in.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of near-duplicate documents.

    Near-duplicates share at least 80% of their five-word shingles. Duplicate rows are reduced to
    one. Texts with no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept, including null texts."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, emitting each document in full once per epoch that uses it.

    Null languages and sources share the weight of those not listed in the mix.
    """
    rows = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return mix_documents(rows, TRAINING_MIX, keep=["document"]).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 4,096 tokens. A null text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
