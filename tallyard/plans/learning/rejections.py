"""Discover order rejection reasons through unsupervised clustering of comments.

Each frequent term seeds a candidate centroid: the mean TF-IDF vector of the comments containing it.
Candidates are selected greedily by score, dropping those similar to one already selected, so the
result is deterministic and the number of clusters depends on the data. Vectors are stored as
(term, weight) rows, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import safe_divide, total
from tallyard.functions.text import squeeze, words
from tallyard.operators.skew import skew_aware_join
from tallyard.plans.orders import filter_orders_by_status, with_order_totals
from tallyard.schema import REJECTED
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

NO_COMMENT, OTHER = "(no comment)", "(other)"
NUM_KEYWORDS = 3
CANDIDATES_PER_PASS = 64

# Spanish number, gender and participle suffixes, so "dañado" and "daños" share a stem.
INFLECTION_PATTERN = r"(?<=...)(?:[ai]d)?[aeo]s?$"

# Minimum cosine similarities to treat centroids as duplicates and to assign a comment to a reason.
SAME_REASON_THRESHOLD = 0.5
MIN_SIMILARITY = 0.2


def group_rejection_reasons(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Cluster rejected orders by comment text and sum the lost revenue per reason.

    Each ``reason`` is named after its top keywords and includes a ``typical_comment``. Its seed
    term must occur in at least ``min_share`` of the comments. Every rejected order is counted
    exactly once, with unassigned orders under ``(other)`` or ``(no comment)``.
    """
    tables = open_tables(spark, source)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("spanish"))), " "
    )
    # Group comments that differ only in numbers, stop words or word order into one document.
    documents = checkpoint(
        with_order_totals(filter_orders_by_status(tables, [REJECTED]), tables)
        .groupBy(
            F.sort_array(F.array_except(words("comments"), stop_words)).alias("words")
        )
        .agg(
            F.min("order_id").alias("wording"),
            F.count("*").alias("orders"),
            F.sum("order_total").alias("lost_revenue"),
            F.min(squeeze("comments")).alias("comment"),
        )
        .withColumn("terms", F.array_distinct(F.transform("words", _stem)))
    )
    non_empty_docs = documents.filter("size(words) > 0")
    reasons = _assign_nearest_reason(
        non_empty_docs, _discover_reasons(non_empty_docs, min_share)
    )

    fallback_reason = F.when(F.size("words") == 0, NO_COMMENT).otherwise(OTHER)
    total_orders = documents.agg(F.sum("orders")).scalar()
    return (
        documents.join(reasons, "wording", "left")
        .groupBy(F.coalesce("reason", fallback_reason).alias("reason"))
        .agg(
            F.max_by("comment", F.struct("orders", "wording")).alias("typical_comment"),
            F.sum("orders").alias("orders"),
            total("lost_revenue").alias("lost_revenue"),
        )
        .withColumn("share_of_orders", safe_divide("orders", total_orders))
    )


def _stem(word: Column) -> Column:
    return F.regexp_replace(word, INFLECTION_PATTERN, "")


def _discover_reasons(documents: DataFrame, min_share: float) -> DataFrame:
    """Return a unit-length centroid per reason, as rows of ``reason, term, idf, weight``."""
    num_comments = documents.agg(F.sum("orders")).first()[0] or 0
    terms = checkpoint(
        documents.withColumn("word", F.explode("words"))
        .groupBy("wording", "orders", _stem(F.col("word")).alias("term"))
        .agg(F.min("word").alias("word"))
        .groupBy("term")
        .agg(
            F.sum("orders").alias("uses"),
            F.max(F.struct("orders", "word"))["word"].alias("word"),
            F.bit_xor(F.xxhash64("wording")).alias("users"),
        )
        .withColumn("idf", 1 + F.log(num_comments / F.col("uses")))
    )
    # Deduplicate terms that occur in exactly the same documents, as they yield the same centroid.
    seeds = terms.filter(F.col("uses") >= max(2, min_share * num_comments)).groupBy(
        "users", "uses"
    )
    candidates = _build_candidate_centroids(
        documents, terms, seeds.agg(F.min("term").alias("term")).drop("users")
    )

    is_selected = F.col("seed").isin(_deduplicate_seeds(candidates))
    centroids = skew_aware_join(
        candidates.filter(is_selected), terms.select("term", "word", "idf"), "term"
    )
    window = Window.partitionBy("seed").orderBy(F.desc(F.round("weight", 9)), "term")
    keywords = centroids.withColumn("place", F.row_number().over(window))
    name = F.concat_ws(
        " ", F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    )
    names = (
        keywords.filter(F.col("place") <= NUM_KEYWORDS)
        .groupBy("seed")
        .agg(name.alias("reason"))
    )
    return checkpoint(
        skew_aware_join(centroids, names, "seed").select(
            "reason", "term", "idf", "weight"
        )
    )


def _build_candidate_centroids(
    documents: DataFrame, terms: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return each seed's unit-length centroid and score, as rows of ``seed, term, weight, merit``.

    The squared norm of the mean vector measures cluster cohesion. Squaring it again lets a term
    shared by similar documents outrank their individual terms, without favouring a term that
    unrelated documents happen to share.
    """
    doc_terms = documents.select("wording", "orders", F.explode("terms").alias("term"))
    doc_terms = checkpoint(
        skew_aware_join(doc_terms, terms.select("term", "idf"), "term")
    )
    vectors = doc_terms.groupBy("wording").agg(
        F.collect_list(F.struct("term", "idf")).alias("vector"),
        F.expr("sqrt(sum(idf * idf)) AS length"),
    )
    means = checkpoint(
        skew_aware_join(doc_terms.drop("idf"), seeds, "term", "inner")
        .withColumnRenamed("term", "seed")
        .join(vectors, "wording")
        .select("seed", "uses", "orders", "length", F.inline("vector"))
        .groupBy("seed", "term", "uses")
        .agg(F.expr("sum(orders * idf / length) / uses AS mean"))
    )
    squared_norms = means.groupBy("seed").agg(F.expr("sum(mean * mean) AS square"))
    return skew_aware_join(means, squared_norms, "seed").selectExpr(
        "seed",
        "term",
        "mean / sqrt(square) AS weight",
        "uses * pow(round(square, 9), 2) AS merit",
    )


def _deduplicate_seeds(candidates: DataFrame) -> list[str]:
    """Select seeds by descending ``merit``, skipping near-duplicates of those already selected.

    Each pass processes a batch of the top remaining candidates, then drops every candidate whose
    centroid is similar to a selected one.
    """
    selected_seeds: list[str] = []
    while True:
        ranking = (
            candidates.select("seed", "merit")
            .distinct()
            .orderBy(F.desc("merit"), "seed")
        )
        batch_seeds = [seed for seed, _ in ranking.take(CANDIDATES_PER_PASS)]
        batch = candidates.filter(F.col("seed").isin(batch_seeds)).drop("merit")
        similar_pairs = checkpoint(
            skew_aware_join(
                candidates, batch.toDF("rival", "term", "rival_weight"), "term", "inner"
            )
            .groupBy("seed", "rival")
            .agg(F.expr("sum(weight * rival_weight) AS cosine"))
            .filter(F.col("cosine") >= SAME_REASON_THRESHOLD)
        )
        batch_pairs = {
            row[:2]
            for row in similar_pairs.filter(F.col("seed").isin(batch_seeds)).collect()
        }
        for seed in batch_seeds:
            if batch_pairs.isdisjoint(
                (seed, other_seed) for other_seed in selected_seeds
            ):
                selected_seeds.append(seed)
        if len(batch_seeds) < CANDIDATES_PER_PASS:
            return selected_seeds
        covered_seeds = (
            similar_pairs.filter(F.col("rival").isin(selected_seeds))
            .select("seed")
            .distinct()
        )
        candidates = checkpoint(
            skew_aware_join(candidates, covered_seeds, "seed", "left_anti")
        )


def _assign_nearest_reason(documents: DataFrame, centroids: DataFrame) -> DataFrame:
    doc_terms = documents.select("wording", F.explode("terms").alias("term"))
    matches = skew_aware_join(doc_terms, centroids, "term", "inner")
    matched_terms = matches.select("wording", "term", "idf").distinct()
    norms = matched_terms.groupBy("wording").agg(
        F.expr("sqrt(sum(idf * idf)) AS length")
    )
    return (
        matches.groupBy("wording", "reason")
        .agg(F.expr("sum(idf * weight) AS overlap"))
        .join(norms, "wording")
        .filter(F.col("overlap") >= MIN_SIMILARITY * F.col("length"))
        .groupBy("wording")
        .agg(F.max_by("reason", F.struct("overlap", "reason")).alias("reason"))
    )
