"""Revenue reports by category, sales organisation and time period.

Duplicate and negative lines are included as is. Orders are only filtered if ``statuses`` is set.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import (
    amount,
    line_revenue,
    month_start,
    month_range,
    coalesce_zero,
    safe_divide,
    total,
)
from tallyard.model import EMPTY_MAPPING
from tallyard.operators.relations import denormalize
from tallyard.operators.skew import reduce_groups
from tallyard.plans.orders import (
    load_sales_tables,
    aggregate_sales_by_client,
    get_enriched_order_lines,
)
from tallyard.schema import SALES
from tallyard.sources.tables import Source, Tables

PERIODS = ("year", "quarter", "month", "week")

# Sales hierarchy levels, coarsest first, mapped to their foreign key paths from the client table.
ORGANISATION_PATHS = {
    "country": "sales_rep_id.office_id.country",
    "office_id": "sales_rep_id.office_id.office_id",
    "sales_rep_id": "sales_rep_id.employee_id",
}


def enrich_order_lines(tables: Tables, attributes: Mapping[str, str]) -> DataFrame:
    """Add ``attributes``, a mapping of column names to foreign key paths, to all order lines.

    A path without a dot refers to an order line column. A date path may end in ``:year``,
    ``:quarter``, ``:month`` or ``:week`` to truncate the date to the start of that period.
    """
    parsed_attributes = {
        name: path.partition(":")[::2] for name, path in attributes.items()
    }
    if invalid_periods := {period for _, period in parsed_attributes.values()} - {
        "",
        *PERIODS,
    }:
        raise ValueError(f"A period is one of {PERIODS}, not {sorted(invalid_periods)}")
    join_paths = {
        f"_{name}": path for name, (path, _) in parsed_attributes.items() if "." in path
    }
    columns = {}
    for name, (path, period) in parsed_attributes.items():
        column = F.col(f"_{name}" if "." in path else path)
        columns[name] = F.trunc(column, period) if period else column
    lines = denormalize(tables, SALES, "order_line", join_paths)
    return lines.withColumns(columns).drop(*join_paths) if columns else lines


def sales_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        total(line_revenue()).alias("revenue"),
    ]


def aggregate_sales(
    lines: DataFrame, by: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`sales_measures` per group, limiting the number of orders each task counts.

    If ``lines`` is the result of a join, pass the source order line table as ``like``.
    """
    partial_aggregates = reduce_groups(
        lines, ["order_id"], lambda df: df.groupBy(*by).agg(*sales_measures()), like
    )
    # The input is split by order_id, so the partial distinct order counts can safely be summed.
    return partial_aggregates.groupBy(*by).agg(
        coalesce_zero(F.sum("orders")).alias("orders"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    )


def sales_summary(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    also_by: Mapping[str, str] = EMPTY_MAPPING,
    by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate orders, units and revenue by product category and order year, or custom attributes.

    Lines without a matching order, product or category are excluded. An order counts once per
    category it has lines in. ``also_by`` adds grouping columns as foreign key paths from the order
    line, e.g. ``{"country": "order_id.client_id.country"}``.

    ``by`` replaces the default grouping, e.g. ``{"month": "order_id.order_date:month"}``.
    All lines are then included, and unmatched lines are grouped under null.
    """
    tables = load_sales_tables(spark, source, statuses)
    if by is not None:
        by = {**by, **also_by}
        return aggregate_sales(
            enrich_order_lines(tables, by), list(by), tables["order_line"]
        )
    enriched_tables = ChainMap(
        {"order_line": enrich_order_lines(tables, also_by)}, tables
    )
    order_years = tables["sales_order"].select(
        "order_id", F.year("order_date").alias("order_year")
    )
    group_cols = ["order_year", "category_id", *also_by]
    summary = aggregate_sales(
        get_enriched_order_lines(enriched_tables, order_years),
        group_cols,
        tables["order_line"],
    )
    category_names = tables["category"].select(
        "category_id", F.col("name").alias("category_name")
    )
    return summary.join(category_names, "category_id").select(
        "category_id",
        "order_year",
        "category_name",
        *also_by,
        "orders",
        "units",
        "revenue",
    )


def sales_rollup(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    levels: Mapping[str, str] = ORGANISATION_PATHS,
) -> DataFrame:
    """Roll up line counts and revenue by office country, office and sales rep, with subtotals.

    ``level`` is the number of grouping columns, which distinguishes subtotals from null keys. Lines
    with no matching rep or office are grouped under null, so every level sums to total sales.
    """
    tables = load_sales_tables(spark, source, statuses)
    clients = denormalize(tables, SALES, "client", levels).select("client_id", *levels)
    return (
        aggregate_sales_by_client(tables)
        .join(clients, "client_id", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("lines").alias("lines"),
            total("revenue").alias("revenue"),
        )
        .select("level", *levels, "lines", "revenue")
    )


def category_sales_growth(
    spark: SparkSession, source: Source, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly revenue per category, with year-to-date totals and year-over-year growth.

    Each category has a row for every month from the first order to the last, even with no sales.
    """
    tables = load_sales_tables(spark, source, statuses)
    orders = tables["sales_order"].select(
        "order_id", month_start("order_date").alias("month")
    )
    grouped_lines = get_enriched_order_lines(tables, orders).groupBy(
        "category_id", "month"
    )
    months = orders.agg(month_range(F.min("month"), F.max("month"))).scalar()
    monthly = (
        tables["category"]
        .select("category_id", months.alias("months"))
        .select("category_id", F.explode("months").alias("month"))
        .join(
            grouped_lines.agg(F.sum(line_revenue()).alias("revenue")),
            ["category_id", "month"],
            "left",
        )
        .withColumn("revenue", amount(coalesce_zero("revenue")))
    )
    # Each window partition has one row per month, regardless of sales volume.
    category_window = Window.partitionBy("category_id").orderBy("month")
    ytd_window = Window.partitionBy("category_id", F.year("month")).orderBy("month")
    prior_year_revenue = F.lag("revenue", 12).over(category_window)
    return monthly.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "prior_year_revenue": prior_year_revenue,
            "growth": safe_divide(
                F.col("revenue") - prior_year_revenue, prior_year_revenue
            ),
        }
    )
