"""Shared helpers for filtering orders and calculating order totals and revenue."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import line_revenue, coalesce_zero, total
from tallyard.operators.skew import skew_aware_join
from tallyard.schema import REJECTED
from tallyard.sources.tables import Source, Tables, open_tables


def filter_orders_by_status(tables: Tables, statuses: Sequence[str]) -> DataFrame:
    return tables["sales_order"].filter(F.col("status").isin(list(statuses)))


def load_sales_tables(
    spark: SparkSession, source: Source, statuses: Sequence[str] | None
) -> Tables:
    """Load the source tables, filtering order lines by order status if ``statuses`` is given."""
    tables = open_tables(spark, source)
    if statuses is None:
        return tables
    orders_df = filter_orders_by_status(tables, statuses).select("order_id")
    lines_df = skew_aware_join(tables["order_line"], orders_df, "order_id", "left_semi")
    return ChainMap({"order_line": lines_df}, tables)


def get_billable_orders(tables: Tables) -> DataFrame:
    """Return the orders that were not rejected."""
    return tables["sales_order"].filter(F.col("status") != REJECTED)


def get_order_totals(tables: Tables) -> DataFrame:
    """Return ``order_id, order_total`` for each order with lines. Orders do not store a total."""
    return (
        tables["order_line"]
        .groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("order_total"))
    )


def with_order_totals(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Add an ``order_total`` column, defaulting to 0 for orders without lines.

    Lines are pre-aggregated, so the join is one-to-one regardless of how many lines an order has.
    """
    joined_df = orders_df.join(get_order_totals(tables), "order_id", "left")
    return joined_df.withColumn("order_total", coalesce_zero("order_total"))


def aggregate_client_purchases(tables: Tables) -> DataFrame:
    """Return ``last_order_date``, ``orders`` and ``revenue`` per client with billable orders.

    Clients missing from the ``client`` table are excluded.
    """
    return (
        with_order_totals(get_billable_orders(tables), tables)
        .groupBy("client_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("orders"),
            total("order_total").alias("revenue"),
        )
        .join(tables["client"].select("client_id"), "client_id")
    )


def aggregate_sales_by_client(tables: Tables) -> DataFrame:
    """Return ``lines`` and ``revenue`` per ``client_id``, which is null for orphaned order lines.

    Pre-aggregating at each level keeps joins one-to-one, even for very large orders or clients.
    """
    return (
        tables["order_line"]
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum(line_revenue()).alias("revenue"))
        .join(tables["sales_order"], "order_id", "left")
        .groupBy("client_id")
        .agg(F.sum("lines").alias("lines"), total("revenue").alias("revenue"))
    )


def get_enriched_order_lines(tables: Tables, orders_df: DataFrame) -> DataFrame:
    """Inner join lines to products and ``orders_df``, adding ``category_id`` and order columns."""
    products_df = tables["product"].select("product_id", "category_id")
    lines_df = tables["order_line"]
    enriched_df = skew_aware_join(
        lines_df, products_df, "product_id", "inner", bounded=True
    )
    return skew_aware_join(
        enriched_df, orders_df, "order_id", "inner", like=lines_df, bounded=True
    )
