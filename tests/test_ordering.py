from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.operators.ordering import (
    LastNonNull,
    Lead,
    Lag,
    RunningTotal,
    assign_identity,
    with_window_measures,
    running_in_slices,
)
from tests.support import make_df, sort_rows, collect_sorted

MEASURES = {
    "total": RunningTotal("value"),
    "latest": LastNonNull("rare"),
    "before": Lag("value"),
    "after": Lead("value"),
}


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate ``(group, place, value, rare)`` rows, skewed towards group keys 0 and null."""
    rng = Random(5)
    return [
        (
            rng.choice([0, 0, None, rng.randrange(50)]),
            position * 7,
            rng.randrange(-5, 20),
            position if rng.random() < 0.01 else None,
        )
        for position in rng.sample(range(count), count)
    ]


def rows_to_df(spark, rows: list[tuple]):
    return make_df(
        spark, **dict(zip(["group", "place", "value", "rare"], map(list, zip(*rows))))
    )


def reference_scan(rows: list[tuple]) -> list[tuple]:
    values = [None, *[row[2] for row in rows], None]
    total = 0
    last_non_null = None
    result = []
    for index, row in enumerate(rows):
        total = total + row[2]
        last_non_null = last_non_null if row[3] is None else row[3]
        result.append((*row, total, last_non_null, values[index], values[index + 2]))
    return result


def test_window_measures_match_reference_for_skewed_and_regular_groups(cluster):
    rows = generate_skewed_rows(600)
    groups = groupby(sort_rows(rows), key=lambda row: row[0])
    expected = [row for _, group in groups for row in reference_scan(list(group))]
    assert (
        collect_sorted(
            with_window_measures(
                rows_to_df(cluster, rows), ["group"], ["place"], **MEASURES
            )
        )
        == expected
    )


def test_global_window_measures_match_reference(cluster):
    rows = generate_skewed_rows(300)
    result_df = running_in_slices(rows_to_df(cluster, rows), [], ["place"], **MEASURES)
    assert collect_sorted(result_df) == sort_rows(
        reference_scan(sorted(rows, key=lambda row: row[1]))
    )


def test_skewed_group_is_split_across_partitions(cluster):
    result_df = with_window_measures(
        rows_to_df(cluster, generate_skewed_rows(4000)),
        ["group"],
        ["place"],
        total=RunningTotal("value"),
    )
    skewed_group_df = result_df.withColumn("task", F.spark_partition_id()).filter(
        "group = 0"
    )
    partition_sizes = [
        size
        for _, size in skewed_group_df.groupBy("task").agg(F.count("total")).collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_identity_follows_sort_order_regardless_of_partitioning(cluster, partitions):
    rows = [(group and group % 3, *rest) for group, *rest in generate_skewed_rows(300)]
    repartitioned_df = rows_to_df(cluster, rows).repartition(partitions)
    result = assign_identity(repartitioned_df, ["place"], within="group")
    groups = {
        key: list(group)
        for key, group in groupby(sort_rows(rows), key=lambda row: row[0])
    }
    expected = [
        (*row, key) for group in groups.values() for key, row in enumerate(group, 1)
    ]
    assert collect_sorted(result.rows) == expected
    assert result.counts == {key: len(group) for key, group in groups.items()}


def test_identity_with_seed_and_step_assigns_unique_keys_to_duplicates(cluster):
    result = assign_identity(
        make_df(cluster, name=list("cabb")), ["name"], seed=100, step=10
    )
    assert collect_sorted(result.rows) == [
        ("a", 100),
        ("b", 110),
        ("b", 120),
        ("c", 130),
    ]
