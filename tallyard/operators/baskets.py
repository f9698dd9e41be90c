"""Count item co-occurrences without enumerating every pair in very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.skew import (
    expand_to_members,
    find_hot_keys,
    is_hot,
    skew_aware_join,
    materialize_for_stats,
    reduce_groups,
    estimate_task_count,
)
from tallyard.sources.scratch import checkpoint

# Baskets with up to this many items are paired in one row; larger ones use tiles of this size.
TILE = 256


def find_frequent_pairs(
    items_df: DataFrame, min_support: int, tile_size: int = TILE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose ``baskets`` count is at least ``min_support``.

    ``items_df`` holds distinct ``basket, item`` rows and is read several times. Counts are exact.

    Pair generation is quadratic in basket size, so each item is excluded from its
    ``min_support - 1`` largest baskets among those above ``tile_size`` items. No frequent pair is
    lost: both of its items are in at least that many baskets larger than the smallest one they
    share, so that basket still generates the pair. The excluded baskets are then counted only for
    these candidate pairs.
    """
    size = F.count("*").alias("size")
    sizes_df = reduce_groups(
        items_df, ["basket"], lambda df: df.groupBy("basket").agg(size)
    )
    sizes_df = materialize_for_stats(sizes_df)
    pairs_per_item = F.sum(
        F.col("size") * F.least("size", F.lit(tile_size)) / 2
    ) / F.sum("size")
    fanout = max(sizes_df.agg(pairs_per_item).first()[0] or 1, 1)
    large_baskets_df = checkpoint(sizes_df.filter(F.col("size") > tile_size))
    if large_baskets_df.isEmpty():
        counts_df = _sum_pair_counts(
            _small_basket_pairs(items_df, items_df), items_df, fanout
        )
        return counts_df.filter(F.col("baskets") >= min_support)

    small_basket_items_df = skew_aware_join(
        items_df, large_baskets_df, "basket", "left_anti"
    )
    large_basket_items_df = checkpoint(
        skew_aware_join(items_df, large_baskets_df, "basket", "inner")
    )
    # Spark applies the rank limit before the shuffle, so very frequent items do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    excluded_df = checkpoint(
        large_basket_items_df.withColumn("rank", rank).filter(
            F.col("rank") < min_support
        )
    )
    included_df = checkpoint(
        large_basket_items_df.join(excluded_df, ["basket", "item"], "left_anti").drop(
            "size"
        )
    )
    pairs_df = _small_basket_pairs(small_basket_items_df, items_df).union(
        _tiled_pairs(included_df, tile_size)
    )
    candidates_df = checkpoint(_sum_pair_counts(pairs_df, items_df, fanout))
    counts_df = _sum_pair_counts(
        candidates_df.union(
            _recover_excluded_pairs(candidates_df, excluded_df, large_basket_items_df)
        ),
        items_df,
        fanout,
    )
    return counts_df.filter(F.col("baskets") >= min_support)


def _sum_pair_counts(
    pairs_df: DataFrame, items_df: DataFrame, fanout: float
) -> DataFrame:
    """Sum the basket counts per pair. A pair can be a hot key only if both of its items are."""
    keys = ["item_a", "item_b"]
    basket_count = F.sum("baskets").alias("baskets")
    num_tasks = estimate_task_count(items_df, growth=fanout)
    hot_keys = find_hot_keys(items_df, ["item"], num_tasks) if num_tasks else {}
    is_hot_pair = (
        is_hot(["item_a"], hot_keys) & is_hot(["item_b"], hot_keys)
        if len(hot_keys) > 1
        else F.lit(False)
    )
    return reduce_groups(
        pairs_df,
        keys,
        lambda df: df.groupBy(keys).agg(basket_count),
        items_df,
        is_hot_pair,
        fanout,
    )


def _small_basket_pairs(items_df: DataFrame, all_items_df: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to be small, a subset of those in ``all_items_df``."""
    sorted_items = F.sort_array(F.collect_list("item")).alias("items")
    return (
        reduce_groups(
            items_df,
            ["basket"],
            lambda df: df.groupBy("basket").agg(sorted_items),
            all_items_df,
        )
        .select("items", F.posexplode("items").alias("place", "item_b"))
        .select(
            F.explode(F.slice("items", 1, F.col("place"))).alias("item_a"), "item_b"
        )
        .withColumn("baskets", F.lit(1))
    )


def _tiled_pairs(items_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for baskets of any size, distributing each basket across tasks."""
    items_df = items_df.select("item", "basket")
    pairs_df = expand_to_members(
        items_df.toDF("item_a", "basket"),
        items_df.toDF("item_b", "basket"),
        "basket",
        tile_size,
    )
    return pairs_df.filter("item_a < item_b").select(
        "item_a", "item_b", F.lit(1).alias("baskets")
    )


def _recover_excluded_pairs(
    candidates_df: DataFrame, excluded_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket from which either item was excluded."""
    excluded_by_item_df = excluded_df.groupBy("item").agg(
        F.collect_list("basket").alias("skipped")
    )
    for side in ("a", "b"):
        candidates_df = skew_aware_join(
            candidates_df,
            excluded_by_item_df.toDF(f"item_{side}", f"skipped_{side}"),
            f"item_{side}",
        )
    excluded_baskets = F.array_distinct(
        F.flatten(F.array_compact(F.array("skipped_a", "skipped_b")))
    )
    pairs_df = candidates_df.select(
        "item_a", "item_b", F.explode(excluded_baskets).alias("basket")
    )
    for side in ("item_a", "item_b"):
        members_df = items_df.select("basket", F.col("item").alias(side))
        pairs_df = skew_aware_join(pairs_df, members_df, ["basket", side], "left_semi")
    return pairs_df.select("item_a", "item_b", F.lit(1).alias("baskets"))
