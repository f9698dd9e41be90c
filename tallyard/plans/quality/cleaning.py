"""Data cleaning jobs. Loads preserve raw text, so cleaning is a separate, explicit step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.contacts import COUNTRIES, email_domain, full_name, phone_digits
from tallyard.functions.sizes import size_range
from tallyard.functions.text import (
    canonicalize,
    has_mojibake,
    needs_repair,
    repair,
    squeeze,
)
from tallyard.operators.frames import union_all
from tallyard.operators.ordering import Lead, Lag, RunningTotal, with_window_measures
from tallyard.schema import SALES
from tallyard.sources.tables import Source, Tables, open_tables


def _get_text_columns(table: str) -> list[str]:
    return [field.name for field in SALES[table].fields if field.is_text]


def _select_with_row_identifiers(tables: Tables, name: str, *columns) -> DataFrame:
    """Select ``table_name`` and ``row_key`` for a table, followed by ``columns``."""
    key = F.col(SALES[name].key).alias("row_key")
    return tables[name].select(F.lit(name).alias("table_name"), key, *columns)


def normalize_text(
    spark: SparkSession, source: Source, table: str = "product"
) -> DataFrame:
    """Remove extra spaces from text columns, set empty strings to null and flag changed rows."""
    columns = _get_text_columns(table)
    cleaned_struct = F.struct(*[squeeze(column).alias(column) for column in columns])
    is_changed = F.col("cleaned") != F.struct(*columns)
    df = open_tables(spark, source)[table].withColumn("cleaned", cleaned_struct)
    return df.select(SALES[table].key, "cleaned.*", is_changed.alias("changed"))


def repair_text(
    spark: SparkSession,
    source: Source,
    table_names: Sequence[str] = ("client", "product"),
) -> DataFrame:
    """Fix leftover backslash escapes and double-encoded characters (mojibake) in all text columns.

    Returns the values that changed, and those that are still ``damaged`` because a byte was lost.
    """
    tables = open_tables(spark, source)
    values_df = union_all(
        _select_with_row_identifiers(tables, name, *_get_text_columns(name)).unpivot(
            ["table_name", "row_key"], None, "column_name", "value"
        )
        for name in table_names
    )
    value = F.col("value")
    return (
        values_df.filter(needs_repair(value) | has_mojibake(value))
        .select("table_name", "row_key", "column_name", repair(value).alias("repaired"))
        .withColumn("damaged", has_mojibake(F.col("repaired")))
    )


def conform_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Map the country of each office and client to its canonical English name.

    ``outcome`` is ``mapped``, ``missing`` or ``unmapped``. Unmapped countries keep their raw value.
    """
    tables = open_tables(spark, source)
    raw = F.col("raw_country")
    canonical = canonicalize(raw, COUNTRIES)
    has_value = F.trim(raw) != ""
    outcome = (
        F.when(canonical.isNotNull(), "mapped")
        .when(has_value, "unmapped")
        .otherwise("missing")
    )
    return union_all(
        _select_with_row_identifiers(
            tables, name, F.col("country").alias("raw_country")
        )
        for name in ("office", "client")
    ).withColumns(
        {"country": F.coalesce(canonical, F.when(has_value, raw)), "outcome": outcome}
    )


def parse_size_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each product's size into numeric bounds, or classify it as a label or missing."""
    products_df = open_tables(spark, source)["product"]
    return products_df.withColumn("size", size_range("size")).select(
        "product_id", "size.*"
    )


def standardize_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee and client contacts with full name, phone digits and email domain."""
    tables = open_tables(spark, source)
    clients_df = _select_with_row_identifiers(
        tables,
        "client",
        full_name("contact_first_name", "contact_last_name").alias("full_name"),
        phone_digits("phone").alias("phone_digits"),
    )
    employees_df = _select_with_row_identifiers(
        tables,
        "employee",
        full_name("first_name", "last_name1", "last_name2").alias("full_name"),
        email_domain("email").alias("email_domain"),
    )
    return union_all([clients_df, employees_df])


def renumber_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Renumber each order's lines consecutively from 1 and flag duplicate original line numbers."""
    lines_df = open_tables(spark, source)["order_line"]
    lines_df = lines_df.select(
        "order_line_id", "order_id", F.col("line_number").alias("old_number")
    )
    numbered_df = with_window_measures(
        lines_df,
        by=["order_id"],
        order_by=["old_number", "order_line_id"],
        place=RunningTotal(F.lit(1)),
        before=Lag("old_number"),
        after=Lead("old_number"),
    )
    return numbered_df.select(
        *lines_df.columns,
        F.col("place").cast("int").alias("new_number"),
        F.expr("old_number <=> before OR old_number <=> after").alias("collided"),
    )
