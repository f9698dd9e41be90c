"""Edit distance similarity join that avoids comparing all pairs of strings.

If a string is split into k + 1 segments, k edits leave at least one intact, so a similar string
must contain that segment at nearly the same position (Li et al., "Pass-Join", 2011). Strings are
therefore compared only within a *bucket* of strings that share a segment.

Common segments, such as the legal form in a company name, create hot buckets. Rather than being
compared pairwise or truncated, these are split: the shared segment is removed, which preserves
similarity, and the remainder is segmented again. Strings still in hot buckets are matched on their
k-deletion neighborhoods (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). That
generates hundreds of short rows per string, regardless of how many strings are similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.frames import create_literal_df, union_all
from tallyard.operators.skew import expand_to_members, skew_aware_join
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import checkpoint

# A bucket is split further if it would need more than this many comparisons per entry.
COMPARISONS_PER_ENTRY = 32

# Each split multiplies the entries, so deletion neighborhoods are cheaper after this many rounds.
SPLIT_ROUNDS = 2


def find_similar_texts(
    texts_df: DataFrame,
    max_edits: int,
    comparisons_per_entry: float = COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Return ``id_a < id_b, distance`` for all pairs in a block at most ``max_edits`` apart.

    ``texts_df`` has the columns ``id, block, text``, and ``text`` must be unique within a block.
    An edit inserts, deletes or replaces a code point. There are no false negatives.
    """
    spark = texts_df.sparkSession
    segment_specs_df = F.broadcast(
        create_literal_df(spark, _build_segment_specs(max_edits))
    )
    # Role -1 indexes a string's segments; role n probes them from a string n characters longer.
    entries_df = texts_df.repartition(get_shuffle_partitions(spark), "id").select(
        "id",
        "block",
        "text",
        F.col("text").alias("rest"),
        F.xxhash64("block").alias("bucket"),
        F.explode(F.sequence(F.lit(-1), F.lit(max_edits))).alias("role"),
    )
    match_dfs = []
    for _ in range(SPLIT_ROUNDS):
        entries_df = checkpoint(
            _split_buckets_by_segment(entries_df, segment_specs_df, max_edits + 1)
        )
        hot_buckets_df = checkpoint(
            _find_hot_buckets(entries_df, comparisons_per_entry)
        )
        match_dfs.append(_compare_within_buckets(entries_df, hot_buckets_df, max_edits))
        if hot_buckets_df.isEmpty():
            return union_all(match_dfs).distinct()
        entries_df = checkpoint(
            skew_aware_join(
                entries_df, hot_buckets_df, "bucket", "left_semi"
            ).distinct()
        )
    remaining_df = checkpoint(entries_df.select("id", "block", "text").distinct())
    return union_all(
        [*match_dfs, _compare_by_deletions(remaining_df, max_edits)]
    ).distinct()


def _build_segment_specs(max_edits: int) -> list[dict]:
    """List the segments to extract for each role and their allowed position shifts.

    If segment i is the first whose predecessors contain at most i edits, it is intact and the
    remaining edits follow it. That bounds its shift from both ends of the string.
    """
    segments = range(max_edits + 1)
    return [{"role": -1, "segment": segment, "shift": 0} for segment in segments] + [
        {"role": length_diff, "segment": segment, "shift": shift}
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _split_buckets_by_segment(
    entries_df: DataFrame, segment_specs_df: DataFrame, num_segments: int
) -> DataFrame:
    """Assign each entry to one sub-bucket per segment spec, removing that segment from ``rest``."""
    segments_df = entries_df.join(segment_specs_df, "role").selectExpr(
        "*",
        "length(rest) - greatest(role, 0) AS base",
        f"int(base * segment DIV {num_segments} + shift) AS start",
        f"int(base * (segment + 1) DIV {num_segments} + shift) AS stop",
    )
    return segments_df.filter(
        "base >= 0 AND start >= 0 AND stop <= length(rest)"
    ).selectExpr(
        "id",
        "block",
        "text",
        "left(rest, start) || substr(rest, stop + 1) AS rest",
        "xxhash64(bucket, base, segment, substr(rest, start + 1, stop - start)) AS bucket",
        "role",
    )


def _find_hot_buckets(entries_df: DataFrame, comparisons_per_entry: float) -> DataFrame:
    index_count = F.count_if(F.col("role") < 0)
    probe_count = F.count_if(F.col("role") >= 0)
    is_hot = (
        index_count.cast("double") * probe_count
        > (index_count + probe_count) * comparisons_per_entry
    )
    return (
        entries_df.groupBy("bucket")
        .agg(is_hot.alias("costly"))
        .filter("costly")
        .select("bucket")
    )


def _compare_within_buckets(
    entries_df: DataFrame, hot_buckets_df: DataFrame, max_edits: int
) -> DataFrame:
    """Compare strings in non-hot buckets, which have few index entries but may have many probes."""
    index_df = entries_df.filter("role < 0").select("bucket", _text_struct("a"))
    index_df = skew_aware_join(index_df, hot_buckets_df, "bucket", "left_anti")
    probe_df = entries_df.filter("role >= 0").select(
        _text_struct("b"), "bucket", "role"
    )
    pairs_df = skew_aware_join(probe_df, index_df, "bucket", "inner").filter(
        "role > 0 OR a.id < b.id"
    )
    return _verify_pairs(pairs_df, max_edits)


def _compare_by_deletions(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Compare strings that are equal after deleting up to ``max_edits`` characters from each."""
    variants_df = texts_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "id"
    )
    variants_df = variants_df.withColumn("at", F.lit(1))
    for _ in range(max_edits):
        # Deletions are applied left to right; deleting one position past the end is a no-op.
        variants_df = variants_df.withColumn(
            "at", F.expr("explode(sequence(at, length(text) + 1))")
        )
        variants_df = variants_df.withColumn("text", F.expr("overlay(text, '', at, 1)"))
    variants_df = variants_df.select(
        "id", F.xxhash64("block", "text").alias("variant")
    ).distinct()
    pairs_df = candidates_df = checkpoint(
        find_pairs_by_variant(checkpoint(variants_df)).distinct()
    )
    for side in ("a", "b"):
        lookup_df = texts_df.select(F.col("id").alias(f"id_{side}"), _text_struct(side))
        pairs_df = skew_aware_join(
            pairs_df, lookup_df, f"id_{side}", like=candidates_df
        )
    return _verify_pairs(pairs_df, max_edits)


def find_pairs_by_variant(variants_df: DataFrame) -> DataFrame:
    """Self-join ``id, variant`` rows into ``id_a < id_b`` pairs. Hot variants span many tasks."""
    left_df = variants_df.toDF("id_a", "variant")
    right_df = variants_df.toDF("id_b", "variant")
    return (
        expand_to_members(left_df, right_df, "variant")
        .filter("id_a < id_b")
        .drop("variant")
    )


def _text_struct(name: str) -> Column:
    return F.struct("id", "block", "text").alias(name)


def _verify_pairs(pairs_df: DataFrame, max_edits: int) -> DataFrame:
    """Verify candidates by block and edit distance, so hash collisions cannot add false matches."""
    distances_df = pairs_df.filter("a.block = b.block").select(
        F.least("a.id", "b.id").alias("id_a"),
        F.greatest("a.id", "b.id").alias("id_b"),
        F.levenshtein("a.text", "b.text", max_edits).alias("distance"),
    )
    return distances_df.filter("distance > 0")
