"""Merge incoming rows into a table, as upserts or as SCD Type 2 versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import broadcast_if_small


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorted first.

    Uses an aggregate so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def upsert_latest(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key across both inputs, comparing only keys in ``source_df``."""
    source_keys_df = broadcast_if_small(source_df.select(key).distinct())
    candidates_df = target_df.join(source_keys_df, key, "left_semi").unionByName(
        source_df
    )
    unmatched_df = target_df.join(source_keys_df, key, "left_anti")
    return unmatched_df.unionByName(
        get_latest_per_key(candidates_df, key, order_by)
    ).select(target_df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Insert new rows, and overwrite the ``update_cols`` of matched rows, even with nulls.

    Keys must be unique on both sides. Adds ``action``: ``inserted``, ``updated``, ``unchanged``, or
    ``kept`` if the key is not in ``source_df``.
    """
    value_cols = [column for column in target_df.columns if column != key]
    joined_df = target_df.select(key, F.struct(*value_cols).alias("old")).join(
        source_df.select(key, F.struct(*value_cols).alias("new")), key, "full"
    )
    old, new = F.col("old"), F.col("new")
    updated_row = F.struct(
        *[
            (new if name in update_cols else old)[name].alias(name)
            for name in value_cols
        ]
    )
    merged_row = (
        F.when(new.isNull(), old).when(old.isNull(), new).otherwise(updated_row)
    )
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(updated_row == old, "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("row", merged_row).select(
        key, "row.*", action.alias("action")
    )


def init_scd2_history(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Create an SCD Type 2 history with every row as version 1 and a null ``valid_from``."""
    null_date = F.lit(None).cast("date")
    return df.select(key, F.lit(1).alias("version"), *tracked_cols).withColumns(
        {"valid_from": null_date, "valid_to": null_date, "is_current": F.lit(True)}
    )


def merge_scd2_history(
    history_df: DataFrame,
    source_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    effective_date: Column,
) -> DataFrame:
    """Open a version on ``effective_date`` for each new key and each change in ``tracked_cols``.

    The previous version is closed on the same date. Keys missing from ``source_df`` stay current.
    """
    version_cols = [column for column in history_df.columns if column != key]
    current_df = history_df.filter("is_current").select(
        key, F.struct(*version_cols).alias("old")
    )
    joined_df = current_df.join(
        init_scd2_history(source_df, key, tracked_cols).select(
            key, F.struct(*version_cols).alias("new")
        ),
        key,
        "full",
    )
    old, new = F.col("old"), F.col("new")
    old_values, new_values = (
        F.struct(*[row[name].alias(name) for name in tracked_cols])
        for row in (old, new)
    )
    needs_new_version = new.isNotNull() & (old.isNull() | (old_values != new_values))
    closed_version = old.withField("valid_to", effective_date).withField(
        "is_current", F.lit(False)
    )
    version_number = F.coalesce(old["version"] + 1, F.lit(1))
    new_version = new.withField("valid_from", effective_date).withField(
        "version", version_number
    )
    versions = F.when(
        needs_new_version, F.array_compact(F.array(closed_version, new_version))
    ).otherwise(F.array(old))
    return joined_df.select(key, F.inline(versions)).unionByName(
        history_df.filter("NOT is_current")
    )
