"""Approximate distinct counts, quantiles and heavy hitters from mergeable sketches of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, month_start
from tallyard.operators.frames import union_all
from tallyard.operators.profiling import SKETCH_PRECISION, estimate_cardinality
from tallyard.plans.orders import get_order_totals, get_enriched_order_lines
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

CLIENT_SKETCHES = "active_client_sketches"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Amounts below this limit round-trip through a double without losing cent precision.
MAX_EXACT_AS_DOUBLE = 10**13


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-null count and approximate distinct count of every stored column."""
    tables = open_tables(spark, source)
    return union_all(
        estimate_cardinality(tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in SALES.names
    )


def approx_active_clients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    trailing_months: int = 12,
) -> DataFrame:
    """Estimate distinct active clients per category, by month and over a trailing window.

    Writes ``active_client_sketches``, with one HLL sketch of at most 16 KB per category and month.
    :func:`estimate_distinct_clients` uses these to query any month range without rescanning orders.
    """
    tables = open_tables(spark, source)
    orders = tables["sales_order"].select("order_id", "client_id", "order_date")
    monthly_sketches = (
        get_enriched_order_lines(tables, orders)
        .groupBy("category_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("client_id", SKETCH_PRECISION).alias("clients"),
        )
    )
    sketches = Database(spark, target).publish({CLIENT_SKETCHES: monthly_sketches})[
        CLIENT_SKETCHES
    ]
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(trailing_months)))))
        .groupBy("category_id", F.add_months("month", "age").alias("month"))
        .agg(
            F.max(F.when(is_current_month, F.col("lines"))).alias("lines"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("clients"))).alias(
                "month_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("trailing_clients"),
        )
        .dropna(subset="lines")
    )


def estimate_distinct_clients(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct ``clients`` per category between two month start dates, inclusive."""
    return (
        sketches.filter(F.col("month").between(first_month, last_month))
        .groupBy("category_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"))
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of order value per year. Each estimate is an actual order total."""
    tables = open_tables(spark, source)
    order_years = tables["sales_order"].select(
        "order_id", F.year("order_date").alias("order_year")
    )
    order_totals = get_order_totals(tables).join(order_years, "order_id")
    order_totals = order_totals.withColumn(
        "estimate", F.col("order_total").cast("double")
    )
    estimates = F.percentile_approx(
        "estimate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    quantiles = checkpoint(
        order_totals.groupBy("order_year")
        .agg(F.count("*").alias("orders"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "order_year", "orders", F.inline(F.arrays_zip("percentile", "estimate"))
        )
    )
    group_cols = ["order_year", "percentile", "orders"]
    if quantiles.filter(F.abs("estimate") >= MAX_EXACT_AS_DOUBLE).isEmpty():
        return quantiles.select(*group_cols, amount("estimate").alias("order_value"))
    # Join back to recover the lost cent precision. Broadcasting is safe with a few rows per year.
    matched_orders = order_totals.join(
        F.broadcast(quantiles), ["order_year", "estimate"]
    )
    return matched_orders.groupBy(group_cols).agg(
        amount(F.max("order_total")).alias("order_value")
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return every product on at least ``share`` of the order lines, with its approximate count.

    The error is under ``share / 8`` of all lines, so no product below ``share / 2`` is reported.
    """
    top_k = ceil(2 / share)
    max_tracked = ceil(32 / share)
    return (
        open_tables(spark, source)["order_line"]
        .selectExpr(
            f"approx_top_k(product_id, {top_k}, {max_tracked}) AS top",
            "count(*) AS lines",
        )
        .select(F.inline("top"), "lines")
        .toDF("product_id", "estimated_lines", "total_lines")
        .filter(F.col("estimated_lines") >= F.col("total_lines") * (0.75 * share))
    )
