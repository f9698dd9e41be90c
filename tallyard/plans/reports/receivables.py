"""Accounts receivable reports: client billings, payments and outstanding balances.

Payments reference a client, not an order. Orders and payments are therefore unioned and then
aggregated or matched; joining them would fan out both sides. Rejected orders are never billed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, month_start, coalesce_zero, total
from tallyard.operators.frames import union_all
from tallyard.operators.ordering import (
    LastNonNull,
    Scan,
    RunningTotal,
    apply_window_passes,
    with_window_measures,
)
from tallyard.operators.skew import skew_aware_join
from tallyard.plans.orders import get_billable_orders, with_order_totals
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

# Inclusive age ranges, in days, for unpaid amounts; the last bucket has no upper bound.
AGING_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}


def client_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's billed, paid and outstanding amounts, flagging over-limit balances.

    ``over_limit`` is null for a client without a credit limit.
    """
    tables = open_tables(spark, source)
    bills = with_order_totals(get_billable_orders(tables), tables).select(
        "client_id", "order_total"
    )
    accounts = (
        union_all([bills, tables["payment"].select("client_id", "amount")])
        .groupBy("client_id")
        .agg(F.sum("order_total").alias("billed"), F.sum("amount").alias("paid"))
    )
    billed = amount(coalesce_zero("billed"))
    paid = amount(coalesce_zero("paid"))
    return (
        tables["client"]
        .join(accounts, "client_id", "left")
        .select(
            "client_id",
            billed.alias("billed"),
            paid.alias("paid"),
            amount(billed - paid).alias("balance"),
            "credit_limit",
            (billed - paid > F.col("credit_limit")).alias("over_limit"),
        )
    )


def payment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly payments with a running total, as one series per client and per method.

    ``change`` is the difference from the previous month with payments in the same series.
    """
    monthly = (
        open_tables(spark, source)["payment"]
        .withColumn("month", month_start("payment_date"))
        .groupingSets(
            [["client_id", "month"], ["method", "month"]],
            "client_id",
            "method",
            "month",
        )
        .agg(
            F.when(F.grouping("method") == 1, "client")
            .otherwise("method")
            .alias("series"),
            F.count("*").alias("payments"),
            total("amount").alias("total"),
        )
    )
    # Each window partition has one row per month, regardless of payment volume.
    series_window = Window.partitionBy("series", "client_id", "method").orderBy("month")
    return monthly.select(
        "series",
        "client_id",
        "method",
        "month",
        "payments",
        "total",
        F.sum("total").over(series_window).alias("running_total"),
        amount(F.col("total") - F.lag("total").over(series_window)).alias("change"),
    )


def _get_receivables(tables: Tables) -> DataFrame:
    return with_order_totals(get_billable_orders(tables), tables).filter(
        "order_total > 0"
    )


def allocate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each client's payments to its orders in FIFO order.

    Returns one row per (payment, order) pair with a positive allocation. Any overpayment has a
    null ``order_id``. Refunds and orders with a non-positive total are excluded.

    Debts and payments are each mapped to consecutive intervals of their per-client running total.
    Each interval start begins an allocation, which ends when the current debt or payment ends,
    whichever is first. This takes two window passes and avoids a many-to-many join.
    """
    tables = open_tables(spark, source)
    entry_cols = ["client_id", "is_debt", "day", "id", "amount"]
    debts = _get_receivables(tables).select(
        "client_id", F.lit(True), "order_date", "order_id", "order_total"
    )
    payments = tables["payment"].filter("amount > 0")
    payments = payments.select(
        "client_id", F.lit(False), "payment_date", "payment_id", "amount"
    )
    # Give each paying client a final, open-ended sentinel debt (null id) to absorb overpayments.
    sentinel_debts = (
        payments.select("client_id").distinct().withColumn("is_debt", F.lit(True))
    )
    entries = checkpoint(
        union_all([debts.toDF(*entry_cols), payments.toDF(*entry_cols), sentinel_debts])
    )
    return apply_window_passes(entries, ["client_id"], _allocate_payments_fifo)


def _allocate_payments_fifo(entries: DataFrame, scan: Scan) -> DataFrame:
    is_debt = F.col("is_debt")
    entry_amount = coalesce_zero("amount")
    entries_with_offsets = scan(
        entries.withColumn("is_surplus", F.isnull("id")),
        ["client_id"],
        ["is_surplus", "day", "id", "is_debt"],
        billed=RunningTotal(F.when(is_debt, entry_amount).otherwise(0)),
        paid=RunningTotal(F.when(~is_debt, entry_amount).otherwise(0)),
    ).withColumn(
        "start",
        F.when(is_debt, F.col("billed")).otherwise(F.col("paid")) - entry_amount,
    )
    interval = F.struct("id", (F.col("start") + F.col("amount")).alias("end"))
    matched = scan(
        entries_with_offsets.select(
            "client_id", "start", "is_debt", interval.alias("span")
        ),
        ["client_id"],
        ["start", "is_debt"],
        debt=LastNonNull(F.when(is_debt, F.col("span"))),
        payment=LastNonNull(F.when(~is_debt, F.col("span"))),
    )
    allocations = matched.filter("debt IS NOT NULL AND payment IS NOT NULL").select(
        F.col("payment.id").alias("payment_id"),
        F.col("debt.id").alias("order_id"),
        "client_id",
        amount(F.least("debt.end", "payment.end") - F.col("start")).alias("allocated"),
    )
    return allocations.filter("allocated > 0")


def receivables_aging(
    spark: SparkSession, source: Source, as_of: str = "2024-12-31"
) -> DataFrame:
    """Split each client's outstanding balance on ``as_of`` into aging buckets by order date.

    Payments, net of refunds, settle the oldest orders first. Clients that owe nothing are omitted.
    """
    tables = open_tables(spark, source)
    as_of_date = F.lit(as_of).cast("date")
    credits = (
        tables["payment"]
        .filter(F.col("payment_date") <= as_of_date)
        .groupBy("client_id")
        .agg(F.sum("amount").alias("credit"))
    )
    # Pre-aggregate to limit each client's partition to one row per day, regardless of order volume.
    daily_due = (
        _get_receivables(tables)
        .filter(F.col("order_date") <= as_of_date)
        .groupBy("client_id", "order_date")
        .agg(F.sum("order_total").alias("due"))
    )
    cumulative_due = F.sum("due").over(
        Window.partitionBy("client_id").orderBy("order_date")
    )
    unpaid = (
        daily_due.join(credits, "client_id", "left")
        .withColumn(
            "unpaid", F.least("due", cumulative_due - F.greatest("credit", F.lit(0)))
        )
        .filter("unpaid > 0")
    )

    def sum_bucket(min_days: int, max_days: int | None) -> Column:
        age = F.datediff(as_of_date, "order_date")
        in_bucket = (
            age >= min_days if max_days is None else age.between(min_days, max_days)
        )
        return total(F.when(in_bucket, F.col("unpaid")))

    aged_balances = unpaid.groupBy("client_id").agg(
        total("unpaid").alias("outstanding"),
        *[sum_bucket(*bounds).alias(name) for name, bounds in AGING_BUCKETS.items()],
        F.min("order_date").alias("oldest_unpaid_date"),
    )
    return aged_balances.join(tables["client"].select("client_id"), "client_id")


def credit_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Return accepted orders that left the client above its credit limit.

    ``exposure`` is the client's running order total minus payments on or before the order date.
    """
    tables = open_tables(spark, source)
    orders = with_order_totals(get_billable_orders(tables), tables).select(
        "order_id", "client_id", "order_date", F.col("order_total").alias("change")
    )
    # Payments have a null order_id, so they sort before orders on the same day.
    payments = (
        tables["payment"]
        .groupBy("client_id", F.col("payment_date").alias("order_date"))
        .agg((-F.sum("amount")).alias("change"))
    )
    ledger = with_window_measures(
        checkpoint(union_all([orders, payments])),
        ["client_id"],
        ["order_date", "order_id"],
        exposure=RunningTotal("change"),
    )
    limits = tables["client"].select("client_id", "credit_limit").dropna()
    return (
        skew_aware_join(
            ledger.filter("order_id IS NOT NULL"), limits, "client_id", "inner"
        )
        .filter("exposure > credit_limit")
        .select(
            "order_id",
            "client_id",
            "order_date",
            amount("change").alias("order_total"),
            amount("exposure").alias("exposure"),
            "credit_limit",
        )
    )
