import pytest
from pyspark.sql import functions as F

from tallyard import open_tables
from tallyard.operators import membership
from tallyard.operators.membership import KeySet, prune_to_batch_keys
from tallyard.operators.skew import (
    expand_to_members,
    find_hot_keys,
    is_small,
    skew_aware_join,
)
from tallyard.sources.scratch import checkpoint
from tests.support import make_df, get_physical_plan, collect_sorted


def lines(spark):
    """Build a skewed DataFrame whose keys are one third 7, one third null and one third unique."""
    return make_df(
        spark, line=list(range(3000)), key=[[7, None, n][n % 3] for n in range(3000)]
    )


def names(spark):
    return make_df(
        spark, key=list(range(1000)), name=[f"n{key}" for key in range(1000)]
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_finds_hot_keys_including_null(cluster):
    assert list(find_hot_keys(lines(cluster), ["key"]).values()) == [3, 3]
    assert find_hot_keys(names(cluster), ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    int_key_df = names(cluster).withColumn("key", F.col("key").cast("int"))
    result_df = skew_aware_join(lines(cluster), int_key_df, "key", how)
    assert "_salt" in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    expected_df = lines(cluster).join(int_key_df, "key", how)
    assert collect_sorted(result_df) == collect_sorted(
        expected_df.select(result_df.columns)
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(cluster):
    skewed_df = make_df(cluster, line=list(range(3000)), key=[7] * 3000)
    assert largest_task_share(skewed_df.join(names(cluster), "key")) == 1
    assert largest_task_share(skew_aware_join(skewed_df, names(cluster), "key")) < 0.7


def test_broadcasts_only_tables_known_to_be_small(spark):
    no_stats_df = spark.createDataFrame([(7, "n7")], "key bigint, name string")
    assert "Broadcast" in get_physical_plan(
        skew_aware_join(lines(spark), names(spark), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(lines(spark), no_stats_df, "key")
    )
    assert is_small(checkpoint(no_stats_df))


def test_prunes_large_table_to_small_batch_keys(spark):
    large_df = spark.range(5_000_000).toDF("key")
    assert collect_sorted(
        prune_to_batch_keys(make_df(spark, key=[3, 3, None, -1]), large_df, "key")
    ) == [(3,)]


def test_fan_out_distributes_large_group_across_partitions(cluster):
    df = make_df(cluster, row=[1, 2, 3], group=[7, 2, -1])
    members_df = lines(cluster).toDF("member", "group")
    result_df = expand_to_members(df, members_df, "group", tile=10)
    assert collect_sorted(result_df) == collect_sorted(
        df.join(members_df, "group").select(result_df.columns)
    )
    assert largest_task_share(result_df) < 0.5


def test_hot_keys_are_cached_per_table_and_key(cluster, awkward):
    first_df, second_df = (
        open_tables(cluster, awkward)["order_line"] for _ in range(2)
    )
    assert find_hot_keys(first_df, ["order_id"]) is find_hot_keys(
        second_df, ["order_id"]
    )
    assert find_hot_keys(first_df, ["order_id"]) is not find_hot_keys(
        first_df, ["product_id"]
    )


@pytest.mark.parametrize("max_words", [1, 1 << 20])
def test_key_set_is_exact_regardless_of_filter_saturation(
    cluster, monkeypatch, max_words
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    df = lines(cluster)
    key_set = KeySet(names(cluster), "key")
    matched_rows = collect_sorted(
        df.join(names(cluster), "key").select("line", "key", "name")
    )
    assert collect_sorted(key_set.join(df)) == matched_rows
    assert collect_sorted(key_set.outside(df)) == collect_sorted(
        df.filter("key IS NULL OR key >= 1000")
    )
    assert max_words == 1 or key_set.possible(df).count() < len(matched_rows) + 30


def test_pruning_retains_all_keys_of_sparse_batch(cluster, monkeypatch):
    df = cluster.range(-50_000, 50_000).toDF("key")
    keys = list(range(-49_000, 50_000, 1500))
    for max_cells in (4096, 8):
        monkeypatch.setattr(membership, "MAX_CELLS", max_cells)
        retained_keys = {
            key
            for (key,) in prune_to_batch_keys(
                make_df(cluster, key=keys), df, "key"
            ).collect()
        }
        assert retained_keys >= set(keys) and len(retained_keys) < 2000
