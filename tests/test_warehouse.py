"""Tests for the output and rerun behavior of the warehouse jobs."""

from datetime import date

import pytest

from tallyard import Database, open_tables
from tallyard.plans import warehouse
from tallyard.plans.warehouse import star
from tallyard.plans.warehouse.facts import sales_fact
from tallyard.plans.warehouse.incremental import (
    FACT_TABLE,
    apply_order_changes,
    write_initial_fact,
)
from tests.support import collect_sorted, rows_shuffled

ORDERS = [{"order_date": f"{year}-05-01"} for year in (2021, 2022, 2023)]
LINES = [{"order_id": order_id} for order_id in (1, 2, 2, 3, 9)]
IMPORT_ROW = {"product_id": 1, "code": "x", "name": "x", "category_id": 1, "stock": 1}


def get_year_partitions(database: Database, table_name: str) -> dict[str, str]:
    return {
        path.rpartition("=")[2]: path for path in database.files[table_name].folders
    }


def test_star_schema_is_overwritten_only_if_audit_passes(
    spark, source_of, target, monkeypatch
):
    source = source_of(sales_order=ORDERS, order_line=LINES, payment=[{}])
    first_run, second_run = (
        collect_sorted(warehouse.build_star_schema(spark, source, target))
        for _ in range(2)
    )
    published_db = Database(spark, target)
    assert first_run == second_run and published_db["fact_sales"].count() == len(LINES)
    assert {"2021", "2022", "2023"} < set(
        get_year_partitions(published_db, "fact_sales")
    )
    assert set(get_year_partitions(published_db, "fact_payment")) == {"2024"}

    monkeypatch.setattr(star, "sales_fact", lambda tables: sales_fact(tables).limit(4))
    with pytest.raises(star.ReconciliationError, match="fact_sales has 4 rows"):
        warehouse.build_star_schema(spark, source, target)
    assert Database(spark, target).files == published_db.files

    star_without_products = {
        **published_db,
        "dim_product": published_db["dim_product"].limit(0),
    }
    with pytest.raises(star.ReconciliationError, match="5 dangling keys"):
        star.audit_star(star_without_products, open_tables(spark, source))


def test_batch_rewrites_only_affected_year_partitions(spark, source_of):
    year_change = {
        "order_id": 2,
        "order_date": "2023-01-01",
        "changed_at": "2025-01-02",
    }
    stale_change = {
        "order_id": 2,
        "order_date": "2021-01-01",
        "changed_at": "2025-01-01",
    }
    source = source_of(
        sales_order=ORDERS, order_line=LINES, order_feed=[year_change, stale_change]
    )
    tables = open_tables(spark, source)
    database = Database(spark)
    write_initial_fact(tables, database)
    before = get_year_partitions(database, FACT_TABLE)

    first_batch_df = tables["order_feed"].filter("change_id = 1")
    assert apply_order_changes(first_batch_df, database) == {2022, 2023}
    after = get_year_partitions(database, FACT_TABLE)
    assert after["2021"] == before["2021"] and after["2023"] != before["2023"]
    assert "2022" not in after

    assert apply_order_changes(tables["order_feed"], database) == set()
    lines = collect_sorted(
        database[FACT_TABLE].select("order_id", "order_year", "changed")
    )
    assert lines == [
        (1, 2021, False),
        *[(2, 2023, True)] * 2,
        (3, 2023, False),
        (9, None, False),
    ]


def test_batch_shuffles_only_affected_order_lines(cluster, source_of, monkeypatch):
    def check_shuffle_and_write(name, df, partition_by):
        df.collect()
        assert rows_shuffled(df) < 100
        return Database.write(database, name, df, partition_by)

    year_change = {
        "order_id": 2,
        "order_date": "2023-01-01",
        "changed_at": "2025-01-02",
    }
    feed = [year_change, {**year_change, "order_id": 9}]
    lines = [*LINES, {"order_id": 8}, *[{"order_id": 3}] * 3000]
    tables = open_tables(
        cluster, source_of(sales_order=ORDERS, order_line=lines, order_feed=feed)
    )
    database = Database(cluster)
    write_initial_fact(tables, database)
    monkeypatch.setattr(database, "write", check_shuffle_and_write)
    assert apply_order_changes(tables["order_feed"], database) == {2022, 2023, None}
    assert collect_sorted(
        database[FACT_TABLE].groupBy("order_id", "order_year", "changed").count()
    ) == [
        (1, 2021, False, 1),
        (2, 2023, True, 2),
        (3, 2023, False, 3001),
        (8, None, False, 1),
        (9, 2023, True, 1),
    ]
    assert apply_order_changes(tables["order_feed"], database) == set()


def test_product_import_merge_is_idempotent(spark, awkward, target):
    first_run = collect_sorted(warehouse.merge_product_import(spark, awkward, target))
    second_run = collect_sorted(warehouse.merge_product_import(spark, awkward, target))
    target_db = Database(spark, target)
    assert {row[-1] for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {row[-1] for row in second_run} == {"unchanged", "kept"}
    assert collect_sorted(target_db["product"]) == [row[:-1] for row in first_run]
    valid_count = sum(row[-1] != "kept" for row in first_run)
    input_count = open_tables(spark, awkward)["product_import"].count()
    assert target_db["rejected_products"].count() == input_count - valid_count


def test_scd2_adds_one_version_per_tracked_change(spark, source_of, target):
    imports = [
        ("2025-01-01", {"list_price": 2}),
        ("2025-02-01", {"list_price": "2.001", "stock": 99}),
        ("2025-03-01", {"list_price": 1}),
    ]
    for day, change in imports:
        source = source_of(
            category=[{}], product=[{}], product_import=[{**IMPORT_ROW, **change}]
        )
        history_df = warehouse.version_product_dimension(
            spark, source, target, effective=day
        )
    versions_df = history_df.select(
        "version", "list_price", "valid_from", "valid_to", "is_current"
    )
    assert collect_sorted(versions_df) == [
        (1, 1, None, date(2025, 1, 1), False),
        (2, 2, date(2025, 1, 1), date(2025, 3, 1), False),
        (3, 1, date(2025, 3, 1), None, True),
    ]
