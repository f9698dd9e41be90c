"""Full load of all six warehouse tables using the write-audit-publish pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import line_revenue, coalesce_zero, total
from tallyard.operators.frames import union_all
from tallyard.plans.warehouse.dimensions import DIMENSIONS
from tallyard.plans.warehouse.facts import PARTITION_COLUMNS, payment_fact, sales_fact
from tallyard.session import run_in_parallel
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

FACT_AMOUNTS = {"fact_sales": "revenue", "fact_payment": "amount"}

# Foreign key columns of each fact table, grouped by the dimension they reference.
FACT_KEYS = {
    "fact_sales": {
        "dim_product": ["product_key"],
        "dim_client": ["client_key"],
        "dim_employee": ["employee_key"],
        "dim_date": ["order_date_key", "expected_date_key", "delivery_date_key"],
    },
    "fact_payment": {
        "dim_client": ["client_key"],
        "dim_employee": ["employee_key"],
        "dim_date": ["date_key"],
    },
}


class ReconciliationError(Exception):
    """Raised when a written fact table does not reconcile with its source or dimensions."""


def build_star_schema(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and reconcile four dimensions and two fact tables, and return the audit metrics.

    All six tables are replaced atomically. If a fact table's row count or total differs from its
    source, or it has orphan dimension keys, :class:`ReconciliationError` is raised and the
    published tables are left unchanged.
    """
    tables = open_tables(spark, source)
    warehouse = Database(spark, target)
    builders = {"fact_sales": sales_fact, "fact_payment": payment_fact, **DIMENSIONS}
    written_files = warehouse.write_all(
        {name: builder(tables) for name, builder in builders.items()}, PARTITION_COLUMNS
    )
    audit = audit_star(
        {name: warehouse.read(files) for name, files in written_files.items()}, tables
    )
    warehouse.commit(written_files)
    return audit


def audit_star(star_tables: Tables, tables: Tables) -> DataFrame:
    """Return metrics for ``star_tables``; raise on orphan keys or a mismatch with ``tables``."""
    actual_metrics = [
        _compute_fact_metrics(star_tables, name) for name in FACT_AMOUNTS
    ] + [
        star_tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in DIMENSIONS
    ]
    expected_metrics = [
        tables["order_line"].agg(
            F.lit("fact_sales"), F.count("*"), total(line_revenue())
        ),
        tables["payment"].agg(F.lit("fact_payment"), F.count("*"), total("amount")),
    ]
    audit, source_totals = run_in_parallel(
        actual_metrics[0].sparkSession,
        checkpoint,
        [union_all(actual_metrics), DataFrame.union(*expected_metrics)],
    )
    metrics_by_table = {row.table_name: row for row in audit.collect()}
    for name, row_count, amount_sum in source_totals.collect():
        actual = metrics_by_table[name]
        if (actual.row_count, actual.amount_sum, actual.dangling_keys) != (
            row_count,
            amount_sum,
            0,
        ):
            raise ReconciliationError(
                f"{name} has {actual.row_count} rows worth {actual.amount_sum} and {actual.dangling_keys}"
                f" dangling keys, but its source has {row_count} rows worth {amount_sum}"
            )
    return audit


def _compute_fact_metrics(star_tables: Tables, name: str) -> DataFrame:
    return star_tables[name].agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total(FACT_AMOUNTS[name]).alias("amount_sum"),
        F.count_if(F.col("client_key") == 0).alias("unknown_clients"),
        F.count_if(F.col("employee_key") == 0).alias("unknown_employees"),
        _count_orphan_keys(star_tables, name).scalar().alias("dangling_keys"),
    )


def _count_orphan_keys(star_tables: Tables, fact_name: str) -> DataFrame:
    """Count the foreign key references in a fact table that have no matching dimension row."""
    dimensions = list(FACT_KEYS[fact_name])
    stack_pairs = [
        f"{index}, bigint({column})"
        for index, dimension in enumerate(dimensions)
        for column in FACT_KEYS[fact_name][dimension]
    ]
    fact_keys = star_tables[fact_name].selectExpr(
        f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (dimension, key)"
    )
    dimension_keys = union_all(
        star_tables[dimension]
        .select(F.lit(index), star_tables[dimension].columns[0])
        .toDF("dimension", "key")
        for index, dimension in enumerate(dimensions)
    )
    orphan_keys = (
        fact_keys.groupBy("dimension", "key")
        .count()
        .join(dimension_keys, fact_keys.columns, "left_anti")
    )
    return orphan_keys.agg(coalesce_zero(F.sum("count")))
