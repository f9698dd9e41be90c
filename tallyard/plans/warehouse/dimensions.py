"""Build the product, client, employee and date dimensions.

Each dimension reuses its source key, normalizes text columns, and has an unknown member (key 0) for
facts with a null or unmatched foreign key. Each ``build_`` job overwrites its dimension in the
target and returns the written table.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.contacts import clean_country, full_name
from tallyard.functions.measures import date_key, coalesce_zero
from tallyard.functions.text import squeeze
from tallyard.operators.frames import union_all
from tallyard.operators.relations import denormalize
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.tables import Source, Tables, open_tables


def _normalize_text_columns(*columns: str) -> list[Column]:
    return [squeeze(column).alias(column) for column in columns]


def _with_unknown_member(
    members: DataFrame, label_column: str | None = None
) -> DataFrame:
    key_field = members.schema[0]
    unknown = members.sparkSession.sql(
        f"SELECT CAST(0 AS {key_field.dataType.simpleString()})"
    )
    unknown = unknown.toDF(key_field.name)
    return union_all(
        [
            members,
            (
                unknown.withColumn(label_column, F.lit("Unknown"))
                if label_column
                else unknown
            ),
        ]
    )


def product_dimension(tables: Tables) -> DataFrame:
    products = denormalize(
        tables, SALES, "product", {"category_name": "category_id.name"}
    )
    members = products.select(
        F.col("product_id").alias("product_key"),
        *_normalize_text_columns("code", "name", "size", "supplier"),
        "category_id",
        *_normalize_text_columns("category_name"),
        "list_price",
        "cost_price",
    )
    return _with_unknown_member(members, "name")


def client_dimension(tables: Tables) -> DataFrame:
    members = tables["client"].select(
        F.col("client_id").alias("client_key"),
        *_normalize_text_columns("name", "city", "region"),
        clean_country("country").alias("country"),
        *_normalize_text_columns("postal_code"),
        "sales_rep_id",
        "credit_limit",
    )
    return _with_unknown_member(members, "name")


def employee_dimension(tables: Tables) -> DataFrame:
    full_name_expr = full_name("first_name", "last_name1", "last_name2")
    enriched_tables = ChainMap(
        {"employee": tables["employee"].withColumn("full_name", full_name_expr)}, tables
    )
    lookup_paths = {
        "office_city": "office_id.city",
        "office_country": "office_id.country",
        "manager_key": "manager_id.employee_id",
        "manager_name": "manager_id.full_name",
    }
    members = denormalize(enriched_tables, SALES, "employee", lookup_paths).select(
        F.col("employee_id").alias("employee_key"),
        "full_name",
        *_normalize_text_columns("job_title"),
        "office_id",
        *_normalize_text_columns("office_city"),
        clean_country("office_country").alias("office_country"),
        coalesce_zero("manager_key").alias("manager_key"),
        "manager_name",
    )
    return _with_unknown_member(members, "full_name")


def date_dimension(tables: Tables) -> DataFrame:
    order_dates = F.explode(F.array("order_date", "expected_date", "delivery_date"))
    payment_dates = tables["payment"].select("payment_date")
    dates = tables["sales_order"].select(order_dates).union(payment_dates).toDF("day")
    date_range = dates.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    members = date_range.select(F.explode("days").alias("day")).select(
        date_key("day").alias("date_key"),
        F.col("day").alias("calendar_date"),
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        (F.weekday("day") + 1).alias("iso_weekday"),
    )
    return _with_unknown_member(members)


DIMENSIONS = {
    "dim_product": product_dimension,
    "dim_client": client_dimension,
    "dim_employee": employee_dimension,
    "dim_date": date_dimension,
}


def _publish_dimension(
    name: str, spark: SparkSession, source: Source, target: str | None
) -> DataFrame:
    dimension = DIMENSIONS[name](open_tables(spark, source))
    return Database(spark, target).publish({name: dimension})[name]


def build_product_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``dim_product``: all products, including unsold ones, with their category names."""
    return _publish_dimension("dim_product", spark, source, target)


def build_client_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``dim_client``: all clients with normalized locations and English country names."""
    return _publish_dimension("dim_client", spark, source, target)


def build_employee_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``dim_employee``: all employees with their office and direct manager."""
    return _publish_dimension("dim_employee", spark, source, target)


def build_date_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``dim_date``: one row per day from the earliest to the latest order or payment date."""
    return _publish_dimension("dim_date", spark, source, target)
