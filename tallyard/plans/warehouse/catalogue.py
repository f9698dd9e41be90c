"""Apply a catalogue export to the product table and its SCD Type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.changes import merge_scd2_history, init_scd2_history, upsert
from tallyard.plans.quality.imports import ValidatedImport
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

HISTORY_TABLE = "dim_product_history"
TRACKED_COLUMNS = ["name", "category_id", "supplier", "list_price", "cost_price"]


def merge_product_import(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert valid import rows into the target's product table without deleting any products.

    The table is initialized from the source if missing. Columns absent from the import keep their
    values, and invalid rows are written to ``rejected_products``. Returns the merged table with
    each product's ``action``: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the import
    has no valid row for it.
    """
    tables = open_tables(spark, source)
    database = Database(spark, target)
    validated = ValidatedImport(tables)
    products = database["product"] if "product" in database else tables["product"]
    merged = checkpoint(
        upsert(
            products, validated.accepted(), "product_id", validated.delivered_columns
        )
    )
    database.publish(
        {"product": merged.drop("action"), "rejected_products": validated.rejected()}
    )
    return merged


def version_product_dimension(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    effective: str = "2025-01-01",
) -> DataFrame:
    """Merge valid import rows into ``dim_product_history`` as SCD Type 2 changes.

    A change of name, category, supplier or price closes the current version and opens a new one on
    the ``effective`` date. The history is initialized from the source products if missing from the
    target. Reapplying the same import is a no-op.
    """
    tables = open_tables(spark, source)
    database = Database(spark, target)
    if HISTORY_TABLE in database:
        history = database[HISTORY_TABLE]
    else:
        history = init_scd2_history(tables["product"], "product_id", TRACKED_COLUMNS)
    incoming = ValidatedImport(tables).accepted()
    versions = merge_scd2_history(
        history, incoming, "product_id", TRACKED_COLUMNS, F.lit(effective).cast("date")
    )
    return database.publish({HISTORY_TABLE: versions})[HISTORY_TABLE]
