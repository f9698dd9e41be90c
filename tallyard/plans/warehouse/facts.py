"""Build the sales and payment facts. All source rows are kept; unmatched dimension keys become 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, date_key, line_revenue, coalesce_zero
from tallyard.operators.relations import denormalize
from tallyard.operators.skew import skew_aware_join
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.tables import Source, Tables, open_tables

PARTITION_COLUMNS = {"fact_sales": "order_year", "fact_payment": "payment_year"}

# Lookup paths for the dimension keys that orders and payments resolve through client_id.
CLIENT_KEY_PATHS = {
    "client_key": "client_id.client_id",
    "employee_key": "client_id.sales_rep_id.employee_id",
}


def sales_fact(tables: Tables) -> DataFrame:
    orders = denormalize(tables, SALES, "sales_order", CLIENT_KEY_PATHS)
    products = tables["product"].select("product_id", "product_id", "cost_price")
    products = products.toDF("product_id", "product_key", "cost_price")
    lines = tables["order_line"]
    lines = skew_aware_join(
        skew_aware_join(lines, products, "product_id"), orders, "order_id", like=lines
    )
    date_columns = ("order_date", "expected_date", "delivery_date")
    return lines.select(
        "order_line_id",
        "order_id",
        *[
            coalesce_zero(key).alias(key)
            for key in ("product_key", "client_key", "employee_key")
        ],
        *[date_key(column).alias(f"{column}_key") for column in date_columns],
        "status",
        "quantity",
        amount(line_revenue()).alias("revenue"),
        amount(F.col("quantity") * F.col("cost_price")).alias("cost"),
        F.year("order_date").alias("order_year"),
    )


def payment_fact(tables: Tables) -> DataFrame:
    return denormalize(tables, SALES, "payment", CLIENT_KEY_PATHS).select(
        "payment_id",
        *[coalesce_zero(key).alias(key) for key in ("client_key", "employee_key")],
        date_key("payment_date").alias("date_key"),
        "method",
        "transaction_id",
        "amount",
        F.year("payment_date").alias("payment_year"),
    )


def build_sales_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``fact_sales`` partitioned by year: one row per order line with keys, revenue and cost.

    Cost uses the product's current cost price and is null when that price is unknown.
    """
    fact = {"fact_sales": sales_fact(open_tables(spark, source))}
    return Database(spark, target).publish(fact, PARTITION_COLUMNS)["fact_sales"]


def build_payment_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``fact_payment`` partitioned by year: one row per payment with its dimension keys."""
    fact = {"fact_payment": payment_fact(open_tables(spark, source))}
    return Database(spark, target).publish(fact, PARTITION_COLUMNS)["fact_payment"]
