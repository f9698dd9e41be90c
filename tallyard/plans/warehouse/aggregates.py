"""Sales aggregate tables, one per grouping because distinct order counts are non-additive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.frames import union_all
from tallyard.plans.reports.sales import enrich_order_lines, aggregate_sales
from tallyard.sources.database import Database
from tallyard.sources.scratch import stage
from tallyard.sources.tables import Source, open_tables

# Grouping attributes, mapped to their foreign key paths from the order line table.
ATTRIBUTE_PATHS = {
    "product_id": "product_id",
    "category_id": "product_id.category_id",
    "supplier": "product_id.supplier",
    "year": "order_id.order_date:year",
    "quarter": "order_id.order_date:quarter",
    "month": "order_id.order_date:month",
    "status": "order_id.status",
    "client_id": "order_id.client_id",
    "client_country": "order_id.client_id.country",
    "sales_rep_id": "order_id.client_id.sales_rep_id",
    "office_id": "order_id.client_id.sales_rep_id.office_id",
    "office_country": "order_id.client_id.sales_rep_id.office_id.country",
}

GROUPINGS = {
    "client": ["client_id"],
    "month": ["month"],
    "rep_month": ["sales_rep_id", "month"],
    "country_category": ["office_country", "category_id"],
}


def build_sales_aggregates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    groupings: Mapping[str, Sequence[str]] = GROUPINGS,
    attributes: Mapping[str, str] = ATTRIBUTE_PATHS,
) -> DataFrame:
    """Write distinct orders, units and revenue to ``sales_by_<grouping>`` and return the union.

    Each grouping lists keys of ``attributes``, which can be any columns reachable from an order
    line. Unmatched lines are kept and grouped under null. The joins run once for all groupings.
    """
    group_cols = list(
        dict.fromkeys(name for names in groupings.values() for name in names)
    )
    lines = enrich_order_lines(
        open_tables(spark, source), {name: attributes[name] for name in group_cols}
    )
    lines = stage(
        lines.select(
            *dict.fromkeys(["order_id", "quantity", "unit_price", *group_cols])
        )
    )
    published_tables = Database(spark, target).publish(
        {
            f"sales_by_{grouping}": aggregate_sales(lines, by)
            for grouping, by in groupings.items()
        }
    )
    labelled_aggregates = (
        published_tables[f"sales_by_{grouping}"].withColumn(
            "grouping_name", F.lit(grouping)
        )
        for grouping in groupings
    )
    return union_all(labelled_aggregates).select(
        "grouping_name", *group_cols, "orders", "units", "revenue"
    )
