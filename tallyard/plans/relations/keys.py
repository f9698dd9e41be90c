"""Jobs that traverse the eight declared foreign keys of the stored database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.frames import union_all
from tallyard.operators.relations import (
    cascade_orphans,
    find_unreferenced_parents,
    extract_consistent_subset,
    denormalize,
    find_orphans,
)
from tallyard.operators.skew import broadcast_if_small
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.tables import Source, open_tables

# Columns added to denormalized order lines, mapped to their foreign key join paths.
ORDER_LINE_PATHS = {
    "order_date": "order_id.order_date",
    "status": "order_id.status",
    "client_id": "order_id.client_id",
    "client_name": "order_id.client_id.name",
    "sales_rep_id": "order_id.client_id.sales_rep_id",
    "rep_email": "order_id.client_id.sales_rep_id.email",
    "manager_id": "order_id.client_id.sales_rep_id.manager_id",
    "manager_email": "order_id.client_id.sales_rep_id.manager_id.email",
    "office_id": "order_id.client_id.sales_rep_id.office_id",
    "office_city": "order_id.client_id.sales_rep_id.office_id.city",
    "product_name": "product_id.name",
    "category_id": "product_id.category_id",
    "category_name": "product_id.category_id.name",
}

SAMPLE_RESOLUTION = 1_000_000


def denormalize_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order line to its order, client, sales representative, office and product.

    No line is dropped or duplicated: columns behind a null or unmatched foreign key are null.
    """
    lines = denormalize(
        open_tables(spark, source), SALES, "order_line", ORDER_LINE_PATHS
    )
    return lines.drop("line_number")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List every non-null foreign key with no parent row, including ``employee.manager_id``."""
    tables = open_tables(spark, source)
    return union_all(
        find_orphans(tables, SALES, spec, field)
        .select(F.lit(spec.name), F.lit(field.name), spec.key, field.name)
        .toDF("table_name", "column_name", "row_key", "missing_key")
        for spec, field in SALES.foreign_keys()
    )


def parents_without_children(spark: SparkSession, source: Source) -> DataFrame:
    """List the unreferenced parent rows for each child table, such as clients without orders."""
    tables = open_tables(spark, source)
    return union_all(
        find_unreferenced_parents(tables, SALES, spec, field)
        .select(F.lit(field.parent), F.lit(spec.name), "*")
        .toDF("parent_table", "child_table", "parent_key")
        for spec, field in SALES.foreign_keys()
    )


def cascade_orphan_rejects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine orphan rows and all their dependent rows to restore referential integrity.

    Writes the valid rows of the eight tables, and the rest as ``rejected_<table>``. Returns the
    rejected keys with their ``distance`` from an orphan.
    """
    tables = open_tables(spark, source)
    rejected_keys = cascade_orphans(tables, SALES)
    outputs = {}
    for spec in SALES:
        flagged_df = tables[spec.name].join(
            broadcast_if_small(rejected_keys[spec.name]), spec.key, "left"
        )
        outputs[spec.name] = flagged_df.filter("distance IS NULL").drop("distance")
        outputs[f"rejected_{spec.name}"] = flagged_df.filter(
            "distance IS NOT NULL"
        ).hint("rebalance")
    Database(spark, target).publish(outputs)
    return union_all(
        keys.select(F.lit(name), "*").toDF("table_name", "row_key", "distance")
        for name, keys in rejected_keys.items()
    )


def sample_consistent_subset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a test database of sampled clients with their dependent and referenced rows.

    Clients are sampled by a hash of their id, so the sample is independent of the storage layout.
    Sampling introduces no new foreign key violations. Returns the primary keys of the subset.
    """
    tables = open_tables(spark, source)
    hash_bucket = F.pmod(F.xxhash64("client_id", F.lit(seed)), F.lit(SAMPLE_RESOLUTION))
    sampled_clients = tables["client"].filter(
        hash_bucket < fraction * SAMPLE_RESOLUTION
    )
    subset = Database(spark, target).publish(
        extract_consistent_subset(tables, SALES, "client", sampled_clients)
    )
    return union_all(
        subset[spec.name]
        .select(F.lit(spec.name), spec.key)
        .toDF("table_name", "row_key")
        for spec in SALES
    )
