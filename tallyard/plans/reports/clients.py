"""Client activity, RFM scoring and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import (
    amount,
    month_start,
    month_range,
    coalesce_zero,
    safe_divide,
)
from tallyard.operators.ordering import RunningTotal, running_in_slices
from tallyard.operators.skew import skew_aware_join
from tallyard.plans.orders import get_billable_orders, aggregate_client_purchases
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables


def client_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each client's orders and payments, and classify the client by activity type."""
    tables = open_tables(spark, source)
    clients = tables["client"].select("client_id")
    for table, column in (("sales_order", "orders"), ("payment", "payments")):
        counts = tables[table].groupBy("client_id").agg(F.count("*").alias(column))
        clients = clients.join(counts, "client_id", "left")
    has_orders = F.col("orders") > 0
    has_payments = F.col("payments") > 0
    activity = (
        F.when(has_orders & has_payments, "both")
        .when(has_orders, "orders_only")
        .when(has_payments, "payments_only")
    )
    return clients.fillna(0).withColumn("activity", activity.otherwise("neither"))


def client_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each purchasing client from 1 to 5 (best) on recency, frequency and monetary value.

    Each score is a quintile based on the number of clients with a strictly lower value,
    so ties get the same score. Rejected orders are excluded.
    """
    clients = checkpoint(aggregate_client_purchases(open_tables(spark, source)))
    measures = {
        "recency_score": amount(F.unix_date("last_order_date")),
        "frequency_score": amount("orders"),
        "monetary_score": F.col("revenue"),
    }
    # Rank distinct values rather than clients so that a very common value cannot skew the sort.
    histogram = clients.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    histogram = histogram.groupBy("measure", "value").count()
    ranked = running_in_slices(
        histogram, ["measure"], ["value"], at_most=RunningTotal("count")
    )
    quintile = F.expr(
        f"CAST(1 + 5 * (at_most - count) DIV {max(clients.count(), 1)} AS INT)"
    )
    scores = checkpoint(ranked.select("measure", "value", quintile.alias("score")))
    for measure, value in measures.items():
        score_lookup = scores.filter(F.col("measure") == measure).select(
            "value", "score"
        )
        clients = skew_aware_join(
            clients.withColumn("value", value),
            score_lookup.toDF("value", measure),
            "value",
        )
    return clients.drop("value")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts of clients grouped by the month of their first order.

    Months in which a cohort placed no orders are included. Rejected orders are excluded.
    """
    orders = get_billable_orders(open_tables(spark, source))
    month = month_start("order_date")
    # collect_set stays small: one entry per calendar month, regardless of a client's order count.
    active_counts = (
        orders.groupBy("client_id")
        .agg(F.collect_set(month).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = (
        active_counts.groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active"
            )
        )
        .withColumn("last_month", orders.agg(F.max(month)).scalar())
        .withColumn("months", month_range(F.col("cohort_month"), F.col("last_month")))
        .select(
            "cohort_month",
            "active",
            F.posexplode("months").alias("months_since", "month"),
        )
    )
    cohort_size = F.try_element_at("active", "cohort_month")
    active_clients = coalesce_zero(F.try_element_at("active", "month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_clients.alias("active_clients"),
        safe_divide(active_clients, cohort_size).alias("retention"),
    )
