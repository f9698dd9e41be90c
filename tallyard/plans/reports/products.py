"""Product profitability and sales performance reports.

Duplicate and negative lines are included as is. Orders are only filtered if ``statuses`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import (
    amount,
    line_revenue,
    coalesce_zero,
    safe_divide,
    total,
)
from tallyard.operators.baskets import find_frequent_pairs
from tallyard.operators.frames import union_all
from tallyard.operators.ordering import RunningTotal, running_in_slices
from tallyard.operators.skew import (
    skew_aware_join,
    materialize_for_stats,
    reduce_groups,
)
from tallyard.plans.orders import load_sales_tables
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables


def _aggregate_product_sales(tables: Tables) -> DataFrame:
    return (
        tables["order_line"]
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            total(line_revenue()).alias("revenue"),
        )
    )


def gross_margin(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    by: Sequence[str] = ("supplier", "category_id"),
) -> DataFrame:
    """Compute revenue minus current cost, by supplier and category or by other product columns.

    Lines with a null cost only contribute to ``uncosted_lines``. Zero is a valid cost.
    """
    tables = load_sales_tables(spark, source, statuses)
    has_cost = F.isnotnull("cost_price")
    margin = amount(F.col("revenue") - F.col("cost"))
    return (
        _aggregate_product_sales(tables)
        .join(tables["product"], "product_id")
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum(F.when(has_cost, F.col("lines")))).alias(
                "costed_lines"
            ),
            coalesce_zero(F.sum(F.when(~has_cost, F.col("lines")))).alias(
                "uncosted_lines"
            ),
            total(F.when(has_cost, F.col("revenue"))).alias("revenue"),
            total(F.col("units") * F.col("cost_price")).alias("cost"),
        )
        .withColumns({"margin": margin, "margin_rate": safe_divide(margin, "revenue")})
    )


def price_variance(
    spark: SparkSession, source: Source, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Compare each order line's unit price with the product's current list price."""
    tables = load_sales_tables(spark, source, statuses)
    prices = tables["product"].select("product_id", "list_price")
    variance = F.col("unit_price") - F.col("list_price")
    direction = (
        F.when(variance < 0, "below").when(variance > 0, "above").otherwise("at")
    )
    return skew_aware_join(tables["order_line"], prices, "product_id", "inner").select(
        "order_line_id",
        "product_id",
        "unit_price",
        "list_price",
        amount(variance).alias("unit_variance"),
        amount(variance * F.col("quantity")).alias("line_variance"),
        safe_divide(variance, "list_price").alias("variance_rate"),
        direction.alias("direction"),
    )


def top_products(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` products by units and by revenue, overall and within each category.

    Ties are broken by ascending product id.
    """
    tables = load_sales_tables(spark, source, statuses)
    products = tables["product"].select("product_id", "category_id", "name")
    candidates = (
        _aggregate_product_sales(tables)
        .join(products, "product_id")
        .withColumn("scope", F.explode(F.lit(["overall", "category"])))
        .withColumn("measure", F.explode(F.lit(["units", "revenue"])))
    )
    category_key = F.when(F.col("scope") == "category", F.col("category_id"))
    measure_value = F.when(F.col("measure") == "units", amount("units")).otherwise(
        F.col("revenue")
    )
    rank_window = Window.partitionBy("scope", "measure", category_key).orderBy(
        measure_value.desc(), "product_id"
    )
    # Spark applies the rank limit before the shuffle, so no task receives a full window partition.
    top_k = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return top_k.select(
        "scope",
        "measure",
        "product_id",
        "rank",
        "category_id",
        "name",
        "units",
        "revenue",
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share for inventory planning.

    A product is ``A`` if higher-ranked products account for less than ``a_percent`` of revenue,
    ``B`` if less than ``b_percent``, else ``C``. Those with revenue <= 0 are ``D`` and unranked.
    """
    tables = load_sales_tables(spark, source, statuses)
    product_revenue = checkpoint(
        tables["product"]
        .join(_aggregate_product_sales(tables), "product_id", "left")
        .select("product_id", amount(coalesce_zero("revenue")).alias("revenue"))
    )
    products_with_revenue = product_revenue.filter("revenue > 0")
    ranked = running_in_slices(
        products_with_revenue.withColumn("falling", -F.col("revenue")),
        by=[],
        order_by=["falling", "product_id"],
        rank=RunningTotal(F.lit(1)),
        so_far=RunningTotal("revenue"),
    ).withColumn("whole", products_with_revenue.agg(F.sum("revenue")).scalar())
    preceding_revenue_x100 = (F.col("so_far") - F.col("revenue")) * 100
    total_revenue = F.col("whole")
    abc_class = F.when(preceding_revenue_x100 < total_revenue * a_percent, "A").when(
        preceding_revenue_x100 < total_revenue * b_percent, "B"
    )
    classified = ranked.select(
        "product_id",
        "revenue",
        "rank",
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
    return union_all(
        [
            classified,
            product_revenue.filter("revenue <= 0").withColumn("abc_class", F.lit("D")),
        ]
    )


def products_bought_together(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] | None = None,
    min_orders: int = 3,
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Products are deduplicated within each order. ``confidence`` is the fraction of orders
    containing ``product_a`` that also contain ``product_b``.
    """
    lines = load_sales_tables(spark, source, statuses)["order_line"]
    frequent_products = materialize_for_stats(
        lines.groupBy("product_id").count().filter(F.col("count") >= min_orders)
    )
    keys = ["order_id", "product_id"]
    candidates = skew_aware_join(
        lines, frequent_products, "product_id", "left_semi", bounded=True
    ).select(keys)
    items = reduce_groups(candidates, keys, lambda df: df.distinct(), like=lines)
    items = checkpoint(items.toDF("basket", "item"))
    support = checkpoint(items.groupBy("item").count())
    pairs = find_frequent_pairs(items, min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    pairs = checkpoint(pairs)
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs, support.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    confidence = safe_divide("orders_both", "orders_a")
    orders = reduce_groups(
        lines.select("order_id"), ["order_id"], lambda df: df.distinct()
    )
    basket_count = orders.agg(F.count("order_id")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = safe_divide(
        F.col("orders_both").cast("double") * basket_count, lift_denominator
    )
    return pairs.withColumns({"confidence": confidence, "lift": lift})
