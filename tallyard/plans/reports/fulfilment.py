"""Fulfilment reports: delivery performance, backlog, status history and inventory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, coalesce_zero
from tallyard.operators.constraints import add_membership_flag
from tallyard.operators.ordering import (
    Lead,
    Lag,
    Scan,
    RunningTotal,
    apply_window_passes,
    with_window_measures,
    running_in_slices,
)
from tallyard.operators.relations import denormalize
from tallyard.operators.skew import skew_aware_join, materialize_for_stats
from tallyard.plans.orders import filter_orders_by_status, with_order_totals
from tallyard.schema import DELIVERED, PENDING, SALES
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

SALES_OFFICE_PATHS = {"office_id": "client_id.sales_rep_id.office_id"}


def delivery_performance(
    spark: SparkSession, source: Source, by: Mapping[str, str] = SALES_OFFICE_PATHS
) -> DataFrame:
    """Count early, on-time, late and undated orders and average their lead time and delay.

    Groups by office and year. The office is that of the client's sales rep, or null if there is
    none. Use ``by`` to group by other attributes reachable from an order through foreign keys.
    """
    tables = open_tables(spark, source)
    delay = F.datediff("delivery_date", "expected_date")
    return (
        denormalize(tables, SALES, "sales_order", by)
        .groupBy(*by, F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay == 0).alias("on_time"),
            F.count_if(delay > 0).alias("late"),
            F.count_if(F.isnull("delivery_date")).alias("undated"),
            F.avg(F.datediff("delivery_date", "order_date")).alias("mean_lead_days"),
            F.avg(delay).alias("mean_delay_days"),
        )
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of open and overdue orders, and the total value of open orders.

    A pending or delivered order is open from its order date until the day before its delivery.
    Each order contributes three deltas to a running total, which avoids one row per open day.
    """
    tables = open_tables(spark, source)
    order_date = F.col("order_date")
    delivery_date = F.col("delivery_date")
    still_pending = (F.col("status") == PENDING) & delivery_date.isNull()
    backlog_orders = filter_orders_by_status(tables, [PENDING, DELIVERED]).filter(
        still_pending | (delivery_date > order_date)
    )
    overdue_from = F.greatest(order_date, F.date_add("expected_date", 1))
    overdue_flag = (delivery_date.isNull() | (delivery_date > overdue_from)).cast("int")

    def build_delta(day: Column, opened: int = 0, overdue: Column | int = 0) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(overdue).alias("overdue"),
            (F.col("order_total") * opened).alias("value"),
        )

    deltas = F.array(
        build_delta(order_date, opened=1),
        build_delta(overdue_from, overdue=overdue_flag),
        build_delta(delivery_date, opened=-1, overdue=-overdue_flag),
    )
    daily_deltas = (
        with_order_totals(backlog_orders, tables)
        .select(F.inline(deltas))
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("opened", "overdue", "value")])
    )
    date_range = tables["sales_order"].agg(
        F.sequence(F.min(order_date), F.max(order_date)).alias("days")
    )
    backlog = running_in_slices(
        date_range.select(F.explode("days").alias("day")).join(
            daily_deltas, "day", "left"
        ),
        by=[],
        order_by=["day"],
        open_orders=RunningTotal(coalesce_zero("opened")),
        overdue_orders=RunningTotal(coalesce_zero("overdue")),
        open_value=RunningTotal(amount(coalesce_zero("value"))),
    )
    return backlog.select("day", "open_orders", "overdue_orders", "open_value")


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each order's status periods from the order change feed.

    Changes are deduplicated and sorted by event time, not arrival time. Returning to an earlier
    status starts a new period, and the latest period has a null ``valid_to``.
    """
    feed = open_tables(spark, source)["order_feed"]
    changes = feed.select("order_id", "changed_at", "change_id", "status").distinct()
    return apply_window_passes(changes, ["order_id"], _build_status_periods)


def _build_status_periods(changes: DataFrame, scan: Scan) -> DataFrame:
    partition_cols = ["order_id"]
    sort_cols = ["changed_at", "change_id"]
    status = F.col("status")
    change_struct = F.struct("status", "changed_at")
    changes = scan(
        changes,
        partition_cols,
        sort_cols,
        before=Lag(status),
        after=Lead(change_struct),
    )
    is_period_start = ~status.eqNullSafe(F.col("before"))
    period_end = F.when(status != F.col("after.status"), F.col("after.changed_at"))
    return (
        scan(
            changes,
            partition_cols,
            sort_cols,
            period=RunningTotal(is_period_start.cast("int")),
        )
        .groupBy("order_id", F.col("period").cast("int").alias("period_no"), "status")
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(period_end).alias("valid_to"),
            F.count("*").alias("changes"),
        )
    )


def _get_pending_lines(tables: Tables) -> DataFrame:
    pending_orders = filter_orders_by_status(tables, [PENDING]).select(
        "order_id", "order_date"
    )
    return skew_aware_join(tables["order_line"], pending_orders, "order_id", "inner")


def inventory_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock value at cost and list price, pending demand and shortfall per product."""
    tables = open_tables(spark, source)
    demand = (
        _get_pending_lines(tables)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    stock = F.col("stock")
    pending_units = coalesce_zero("units")
    return (
        tables["product"]
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "stock",
            amount(stock * F.col("cost_price")).alias("value_at_cost"),
            amount(stock * F.col("list_price")).alias("value_at_list"),
            pending_units.alias("pending_units"),
            F.greatest(pending_units - stock, F.lit(0)).alias("shortfall"),
        )
    )


def allocate_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate current stock to pending order lines in FIFO order.

    A line may be partially filled. ``order_complete`` is true if its order has no backordered
    units. Stock allocated to an incomplete order is not released.
    """
    tables = open_tables(spark, source)
    line_cols = ["order_line_id", "order_id", "product_id", "quantity"]
    demand = (
        _get_pending_lines(tables)
        .filter("quantity > 0")
        .select(*line_cols, "order_date")
    )
    stock = tables["product"].select("product_id", "stock")
    demand_with_stock = skew_aware_join(
        demand, stock, "product_id", like=tables["order_line"]
    )
    cumulative_demand = with_window_measures(
        checkpoint(demand_with_stock),
        ["product_id"],
        ["order_date", "order_id", "order_line_id"],
        asked=RunningTotal("quantity"),
    )
    remaining_stock = coalesce_zero("stock") - (F.col("asked") - F.col("quantity"))
    allocated = F.least("quantity", F.greatest(remaining_stock, F.lit(0))).cast("int")
    backordered = F.col("quantity") - allocated
    allocations = checkpoint(
        cumulative_demand.select(
            *line_cols, allocated.alias("allocated"), backordered.alias("backordered")
        )
    )
    incomplete_orders = materialize_for_stats(
        allocations.filter("backordered > 0").select("order_id").distinct()
    )
    flagged_lines = add_membership_flag(
        allocations, "order_id", incomplete_orders, "short"
    )
    return flagged_lines.withColumn("order_complete", ~F.col("short")).drop("short")
