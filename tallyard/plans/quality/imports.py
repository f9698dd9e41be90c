"""Validate ``product_import``, an export of the catalogue, against the product table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.comparison import reconcile
from tallyard.operators.constraints import (
    ConstraintError,
    apply_defaults,
    check_length,
    check_not_null,
    check_numeric_range,
    check_primary_key,
    enforce_constraints,
    cast_to_declared_types,
)
from tallyard.schema import PRODUCT, SALES
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables


class ValidatedImport:
    """Product import rows annotated with their constraint violations."""

    def __init__(self, tables: Tables) -> None:
        import_df = tables["product_import"]
        self.delivered_columns = [
            name for name in PRODUCT.columns if name in import_df.columns
        ]
        validated_df = enforce_constraints(import_df, PRODUCT, SALES, parents=tables)
        self.rows = checkpoint(validated_df).withColumn(
            "accepted", F.size("violations") == 0
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows, conformed to the product schema."""
        return cast_to_declared_types(
            apply_defaults(self.rows.filter("accepted"), PRODUCT), PRODUCT
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their original values and their ``violations``."""
        return self.rows.filter("NOT accepted").drop("accepted").hint("rebalance")

    def violation_counts(self) -> DataFrame:
        violations = self.rows.select(F.explode("violations").alias("violation"))
        return violations.groupBy("violation").agg(F.count("*").alias("row_count"))


def apply_column_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Align the import with the declared columns, filling missing columns with their defaults."""
    return apply_defaults(open_tables(spark, source)["product_import"], PRODUCT)


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """List every null in a required column of the import."""
    return check_not_null(apply_column_defaults(spark, source), PRODUCT)


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """List imported strings that exceed their column's length limit, ignoring trailing spaces."""
    return check_length(apply_column_defaults(spark, source), PRODUCT)


def check_numeric_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """List imported numeric values that would overflow their declared type."""
    return check_numeric_range(
        apply_column_defaults(spark, source), PRODUCT, "decimal(24,4)"
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the import's null and duplicate product ids. ``versions = 1`` means identical rows."""
    return check_primary_key(open_tables(spark, source)["product_import"], PRODUCT)


def enforce_import_constraints(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_error: str = "quarantine",
) -> DataFrame:
    """Validate the import against all constraints, and report every violation for each row.

    Writes ``accepted_products``, ``rejected_products`` and ``violation_counts``. With
    ``on_error="fail"``, any rejected row raises :class:`ConstraintError` and nothing is written.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    validated = ValidatedImport(open_tables(spark, source))
    counts = validated.violation_counts()
    if on_error == "fail" and (violations := dict(counts.collect())):
        raise ConstraintError("The product import", violations)
    Database(spark, target).publish(
        {
            "accepted_products": validated.accepted(),
            "rejected_products": validated.rejected(),
            "violation_counts": counts,
        }
    )
    return validated.rows.select("row_id", "product_id", "accepted", "violations")


def reconcile_product_import(spark: SparkSession, source: Source) -> DataFrame:
    """Count the product table's matched, missing and extra rows against the import, per product id.

    A changed product has one missing and one extra row. Numbers are compared without rounding.
    """
    tables = open_tables(spark, source)
    import_df = tables["product_import"].drop("row_id")
    return reconcile(
        import_df, tables["product"].select(import_df.columns), by=["product_id"]
    )
