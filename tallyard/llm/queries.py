"""Queries that run the operators on a source's full tables with production settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.chat import build_prefix_trees
from tallyard.llm.corpus import read_corpus
from tallyard.llm.language import fit_language_model, identify_languages
from tallyard.llm.matrices import write_token_matrices
from tallyard.llm.minhash import CirculantMinHash, find_near_duplicates
from tallyard.llm.mixing import OTHER, Domain, Recipe, mix_documents
from tallyard.llm.packing import pack_documents
from tallyard.llm.pii import BASE_PATTERNS, find_pii
from tallyard.llm.quality import score_quality
from tallyard.llm.secrets import BASE_DETECTORS, COPIED, LIVE, scan_secrets
from tallyard.llm.simhash import count_neighbours, fingerprint_texts
from tallyard.llm.spans import format_spans
from tallyard.sources.scratch import stage
from tallyard.sources.tables import Source, open_tables

__all__ = [
    "conversation_trees",
    "document_fingerprints",
    "document_languages",
    "document_quality",
    "near_duplicate_groups",
    "packed_sequences",
    "personal_data_findings",
    "secret_findings",
    "source_mixture",
    "token_id_matrices",
]

# Default training mix. Documents have no domain column, so the recipe lists each domain's sources.
LANGUAGE_WEIGHTS = {"en": 45, "de": 18, "es": 17, "fr": 18, OTHER: 2}
TRAINING_MIX = Recipe(
    domains={
        "web": Domain(
            50, LANGUAGE_WEIGHTS, {f"src{n}": 1 for n in range(10)} | {OTHER: 1}
        ),
        "books": Domain(30, LANGUAGE_WEIGHTS, {f"src{n}": 1 for n in range(10, 16)}),
        "science": Domain(20, LANGUAGE_WEIGHTS, {f"src{n}": 1 for n in range(16, 20)}),
    },
    share=0.8,
    max_epochs=2,
)


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus(spark, source).select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_fingerprints(
    spark: SparkSession, source: Source, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash and its neighbour count within Hamming distance ``radius``."""
    fingerprints = stage(fingerprint_texts(read_corpus(spark, source)))
    return count_neighbours(fingerprints, radius, blocks=radius + 3)


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's main text statistics, quality score and filter result."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_corpus(spark, source))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Transitively group documents whose four-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_corpus(spark, source), CirculantMinHash(words=4))


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's secret spans, with counts of those classified as live or copied."""
    findings = scan_secrets(read_corpus(spark, source))
    counts = [
        _count_spans(F.col("spans"), "verdict", verdict) for verdict in (LIVE, COPIED)
    ]
    kinds = list(BASE_DETECTORS)
    return findings.select(
        *_span_report(kinds, lambda span: span.kind.isin(kinds)), *counts
    )


def personal_data_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the PII spans detected in each document."""
    findings = find_pii(read_corpus(spark, source).select("doc_id", "text"))
    return findings.select(_span_report(BASE_PATTERNS, lambda span: span.base))


def _span_report(
    kinds: Iterable[str], is_base: Callable[[Column], Column]
) -> list[Column]:
    """Build columns for ``doc_id``, base span counts by kind, their hash, and all spans as text."""
    base_spans = F.filter("spans", is_base)
    return [
        F.col("doc_id"),
        *(_count_spans(base_spans, "kind", kind) for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def _count_spans(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return F.size(matching).cast("long").alias(f"n_{value}")


def conversation_trees(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversations as token prefix trees, with positions, attention and loss weights."""
    return build_prefix_trees(open_tables(spark, source)["conversations"])


def token_id_matrices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all documents as packed matrices of 4,096 token ids per row, and return those rows."""
    return write_token_matrices(read_corpus(spark, source), target)


def source_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents sampled for the training mix, once for each epoch that uses them."""
    return mix_documents(
        read_corpus(spark, source), TRAINING_MIX, ["doc_id", "lang", "source"]
    )


def packed_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 4,096 tokens."""
    return pack_documents(read_corpus(spark, source))
