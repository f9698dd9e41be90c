"""Compare whole rows within a table or between two tables. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.skew import skew_aware_join, materialize_for_stats
from tallyard.sources.scratch import checkpoint


def find_duplicates(df: DataFrame, key: str, match_cols: Sequence[str]) -> DataFrame:
    """Return ``row_key, first_key, group_size`` for each duplicate of a row with a lower key.

    Duplicates are rare, so the first pass shuffles only row hashes. Rows that share a hash are then
    compared in full, so hash collisions cannot cause false positives.
    """
    df = df.select(F.col(key).alias("row_key"), F.struct(*match_cols).alias("content"))
    df = df.withColumn("digest", F.xxhash64("content"))
    duplicate_hashes_df = materialize_for_stats(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = checkpoint(
        skew_aware_join(df, duplicate_hashes_df, "digest", "left_semi").drop("digest")
    )
    groups_df = candidates_df.groupBy("content").agg(
        F.min("row_key").alias("first_key"), F.count("*").alias("group_size")
    )
    return (
        skew_aware_join(candidates_df, groups_df, "content")
        .filter("row_key != first_key")
        .drop("content")
    )


def reconcile(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that are ``matched``, ``missing`` from ``target_df`` and ``extra`` in it.

    Uses multiset semantics: a row with three copies on one side and one on the other matches once.
    """
    combined_df = source_df.withColumn("_in_source", F.lit(True)).unionByName(
        target_df.withColumn("_in_source", F.lit(False))
    )
    counts_df = combined_df.groupBy(source_df.columns).agg(
        F.count_if("_in_source").alias("_sent"),
        F.count_if(~F.col("_in_source")).alias("_held"),
    )
    matched_count = F.least("_sent", "_held")
    return counts_df.groupBy(*by).agg(
        coalesce_zero(F.sum(matched_count)).alias("matched"),
        coalesce_zero(F.sum(F.col("_sent") - matched_count)).alias("missing"),
        coalesce_zero(F.sum(F.col("_held") - matched_count)).alias("extra"),
    )
