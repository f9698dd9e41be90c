"""Check similarity joins and frequent pair mining against brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.operators import baskets
from tallyard.operators.similarity import find_pairs_by_variant, find_similar_texts
from tallyard.sources.scratch import checkpoint
from tests.support import make_df, collect_sorted, get_shuffle_partition_counts


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits, comparisons", [(1, 1), (2, 1), (2, 1000), (3, 4)])
def test_similar_texts_match_brute_force_regardless_of_bucket_splitting(
    spark, max_edits, comparisons
):
    rng = Random(max_edits)

    def generate_name() -> str:
        base_name = "".join(rng.choices("ab🌱ñ", k=rng.randrange(1, 7)))
        return rng.choice(
            ["{}", "viveros {} s.l.", "{} e hijos", "vivero {} sl"]
        ).format(base_name)

    texts = list(
        enumerate(sorted({(rng.choice("xxy"), generate_name()) for _ in range(350)}))
    )
    expected = [
        (i, j, distance)
        for (i, (block_a, a)), (j, (block_b, b)) in combinations(texts, 2)
        if block_a == block_b and (distance := edit_distance(a, b)) <= max_edits
    ]
    texts_df = make_df(
        spark,
        id=[text_id for text_id, _ in texts],
        block=[block for _, (block, _) in texts],
        text=[text for _, (_, text) in texts],
    )
    assert (
        collect_sorted(find_similar_texts(texts_df, max_edits, comparisons)) == expected
    )


def make_basket_items_df(spark, basket_items: list[list[int]]):
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    return make_df(
        spark, basket=[basket for basket, _ in rows], item=[item for _, item in rows]
    )


@pytest.mark.parametrize("min_baskets, tile", [(1, 5), (3, 5), (3, 1), (3, 1000)])
def test_frequent_pairs_are_exact_for_mixed_basket_sizes(spark, min_baskets, tile):
    rng = Random(6)
    sizes = [60, 60, 45, 30, 12, 12, 6] + [1, 2, 3, 5] * 25
    basket_items = [sorted(rng.sample(range(70), size)) for size in sizes]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted(
            baskets.find_frequent_pairs(
                make_basket_items_df(spark, basket_items), min_baskets, tile
            )
        )
        == expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    """Enumerating the two large baskets' ten billion pairs would be prohibitively slow."""
    basket_items = [list(range(100_000)), list(range(100_000)), [5, 9, 200_000]]
    assert collect_sorted(
        baskets.find_frequent_pairs(make_basket_items_df(spark, basket_items), 3)
    ) == [(5, 9, 3)]


def test_skewed_variant_pairs_are_split_across_partitions(cluster):
    pairs_df = find_pairs_by_variant(
        make_df(cluster, id=list(range(2000)), variant=[7] * 2000)
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("tile", [8, 256])
def test_frequent_pairs_shuffle_partitions_scale_with_input_size(
    cluster, small_tasks, tile
):
    rng = Random(3)
    basket_items = [[0, 1, *rng.sample(range(2, 60), 3)] for _ in range(300)] + [
        list(range(90))
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    basket_ids, items = zip(
        *[(n, item) for n, items in enumerate(basket_items) for item in items]
    )
    items_df = checkpoint(make_df(cluster, basket=list(basket_ids), item=list(items)))
    small_tasks(items_df)
    pairs_df = baskets.find_frequent_pairs(items_df, 3, tile)
    assert max(get_shuffle_partition_counts(pairs_df, "item_a")) > 2 * 12
    assert collect_sorted(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 3
    )
