"""Profile the stored tables and audit their constraints, business rules and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.constraints import check_rules, enforce_constraints
from tallyard.operators.frames import union_all
from tallyard.operators.profiling import (
    summarize_key_collisions,
    find_key_gaps,
    profile_tables,
)
from tallyard.schema import DELIVERED, PENDING, SALES
from tallyard.sources.tables import Source, open_tables

# Conditions that every order must satisfy, keyed by the violation name reported on failure.
ORDER_RULES = {
    "expected_before_ordered": "expected_date >= order_date",
    "delivered_before_ordered": "delivery_date >= order_date",
    "delivered_without_date": f"status != '{DELIVERED}' OR delivery_date IS NOT NULL",
    "pending_with_date": f"status != '{PENDING}' OR delivery_date IS NULL",
}

# Candidate natural keys. None of them has a unique constraint.
NATURAL_KEYS = (
    ("office", ["code"]),
    ("employee", ["email"]),
    ("product", ["code"]),
    ("payment", ["transaction_id"]),
    ("order_line", ["order_id", "line_number"]),
    ("order_line", ["order_id", "product_id"]),
)


def audit_declared_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored rows that violate each declared constraint, with the lowest violating key.

    Parquet does not enforce constraints, so run this on tables written outside the load jobs.
    Numeric values are checked in their stored types, which may be wider than the declared types.
    """
    tables = open_tables(spark, source, as_stored=True)
    violations = union_all(
        enforce_constraints(tables[spec.name], spec, SALES, parents=tables)
        .select(F.lit(spec.name), spec.key, F.explode_outer("violations"))
        .toDF("table_name", "row_key", "violation")
        for spec in SALES
    )
    return (
        violations.dropna(subset="violation")
        .groupBy("table_name", "violation")
        .agg(F.count("*").alias("row_count"), F.min("row_key").alias("first_key"))
    )


def check_order_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List orders with inconsistent dates or status, one row per violated rule."""
    violations = check_rules(open_tables(spark, source)["sales_order"], ORDER_RULES)
    return violations.select("order_id", "rule_name", "client_id")


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row, null, exact distinct and empty string counts and max length for each column."""
    tables = open_tables(spark, source)
    return profile_tables({name: tables[name] for name in SALES.names})


def audit_natural_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check each candidate natural key for uniqueness by counting its collisions."""
    tables = open_tables(spark, source)
    return union_all(
        summarize_key_collisions(tables[name], columns).select(
            F.lit(f"{name}.{'+'.join(columns)}").alias("candidate"), "*"
        )
        for name, columns in NATURAL_KEYS
    )


def identity_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the gaps in each table's primary key sequence, which indicate rejected or lost rows."""
    tables = open_tables(spark, source)
    keys = union_all(
        tables[spec.name].select(F.lit(spec.name), spec.key).toDF("table_name", "key")
        for spec in SALES
    )
    return find_key_gaps(keys).withColumn(
        "missing_keys", F.expr("gap_end - gap_start + 1")
    )
