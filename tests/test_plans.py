"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tallyard import open_tables
from tallyard.plans import relations, reports
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    bytes_shuffled,
    get_physical_plan,
    get_shuffle_partition_counts,
)


def find_file_scan(plan: str, substring: str) -> str:
    return next(
        line for line in plan.splitlines() if "FileScan" in line and substring in line
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_physical_plan(reports.inventory_position(spark, sample))
    assert "EqualTo(status,Pendiente)" in find_file_scan(plan, "status")
    assert "description" not in plan and "comments" not in plan


def test_sales_summary_broadcasts_small_tables(spark, sample):
    plan = get_physical_plan(reports.sales_summary(spark, sample))
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_sales_summary_salts_skewed_keys_when_not_broadcasting(cluster, awkward):
    plan = get_physical_plan(reports.sales_summary(cluster, awkward))
    assert "Broadcast" not in plan
    assert re.search(r"Join \[order_id\S+ _salt", plan)
    assert re.search(r"Join \[product_id\S+ _salt", plan)


def test_sales_summary_shuffle_partitions_scale_with_input_size(
    cluster, awkward, small_tasks
):
    expected_totals = reports.sales_summary(cluster, awkward, by={}).collect()
    small_tasks(open_tables(cluster, awkward)["order_line"])
    summary_df = reports.sales_summary(cluster, awkward)
    assert (
        min(
            get_shuffle_partition_counts(summary_df, "order_id")
            | get_shuffle_partition_counts(summary_df, "product_id")
        )
        >= 12
    )
    assert_matches_sql(summary_df, REFERENCE_SQL["sales_summary"], awkward)
    assert reports.sales_summary(cluster, awkward, by={}).collect() == expected_totals


def test_denormalization_does_not_shuffle_client_text_per_order_line(
    cluster, source_of, small_tasks
):
    source = source_of(
        client=[{"name": "n" * 2000}],
        sales_order=[{}],
        product=[{}],
        order_line=[{}] * 1000,
    )
    small_tasks(open_tables(cluster, source)["order_line"])
    lines_df = relations.denormalize_order_lines(cluster, source)
    assert min(get_shuffle_partition_counts(lines_df, "order_id")) >= 12
    assert len(lines_df.collect()) == 1000 and bytes_shuffled(lines_df) < 1000 * 500
    assert_matches_sql(lines_df, REFERENCE_SQL["denormalize_order_lines"], source)


def test_rankings_apply_window_group_limit_before_shuffle(cluster, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_products(cluster, sample)),
    )


@pytest.mark.parametrize(
    "job", [reports.allocate_payments, reports.order_status_history]
)
def test_two_window_operators_share_one_shuffle(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert (
        plan.count("Window [") == 2
        and "Exchange" not in plan[: plan.rindex("Window [")]
    )
