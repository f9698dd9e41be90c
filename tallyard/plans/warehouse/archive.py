"""Archive old orders and payments from the live tables while preserving each client's balance."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import line_revenue, coalesce_zero, total
from tallyard.operators.constraints import add_membership_flag
from tallyard.operators.frames import union_all
from tallyard.schema import DELIVERED, REJECTED
from tallyard.sources.database import Database
from tallyard.sources.scratch import stage
from tallyard.sources.tables import Source, open_tables

LIVE_TABLES = ("sales_order", "order_line", "payment")
ARCHIVE_TABLES = tuple(f"archived_{name}" for name in LIVE_TABLES)
CARRIED_BALANCE_TABLE = "carried_balance"


def archive_closed_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Archive orders closed and payments made before ``cutoff``, and return a per-client summary.

    Order lines are archived with their order, and ``carried_balance`` stores the net balance of
    each client's archived rows. Live tables missing from the target are initialized from the
    source. All seven tables are committed atomically, so every row is always either live or
    archived. Rerunning with a later cutoff only appends to the archive.
    """
    database = Database(spark, target)
    orders, lines, payments = map(
        ChainMap(database, open_tables(spark, source)).get, LIVE_TABLES
    )
    cutoff_date = F.lit(cutoff).cast("date")
    is_closed = F.col("status").isin(DELIVERED, REJECTED)
    orders = orders.withColumn(
        "old", is_closed & (F.greatest("order_date", "delivery_date") < cutoff_date)
    )
    lines = stage(
        add_membership_flag(
            lines, "order_id", orders.filter("old").select("order_id"), "old"
        )
    )
    flagged_dfs = (
        orders,
        lines,
        payments.withColumn("old", F.col("payment_date") < cutoff_date),
    )

    archive_dfs = [df.filter("old").drop("old") for df in flagged_dfs]
    live_dfs = [df.filter("old IS NOT TRUE").drop("old") for df in flagged_dfs]
    balances = [
        _build_ledger_entries(*archive_dfs, "moved").selectExpr(
            "client_id", f"moved_balance AS {CARRIED_BALANCE_TABLE}"
        )
    ]
    balances += (
        [database[CARRIED_BALANCE_TABLE]] if CARRIED_BALANCE_TABLE in database else []
    )
    carried_balances = (
        union_all(balances)
        .groupBy("client_id")
        .agg(total(CARRIED_BALANCE_TABLE).alias(CARRIED_BALANCE_TABLE))
    )
    replacement_files = database.write_all(
        {**dict(zip(LIVE_TABLES, live_dfs)), CARRIED_BALANCE_TABLE: carried_balances}
    )
    database.commit(
        replacement_files | database.append_all(dict(zip(ARCHIVE_TABLES, archive_dfs)))
    )

    tables_by_prefix = {"archived": ARCHIVE_TABLES, "live": LIVE_TABLES}
    entries = [
        _build_ledger_entries(*map(database.get, names), prefix)
        for prefix, names in tables_by_prefix.items()
    ]
    count_columns = [
        f"{prefix}_{entity}"
        for prefix in tables_by_prefix
        for entity in ("orders", "lines", "payments")
    ]
    return (
        union_all([*entries, database[CARRIED_BALANCE_TABLE]])
        .groupBy("client_id")
        .agg(
            *(coalesce_zero(F.sum(column)).alias(column) for column in count_columns),
            *(
                total(column).alias(column)
                for column in (CARRIED_BALANCE_TABLE, "live_balance")
            ),
        )
    )


def _build_ledger_entries(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, prefix: str
) -> DataFrame:
    """Return each order's and payment's contribution to its client's row counts and balance."""
    line_aggs = F.count("*").alias("lines"), F.sum(line_revenue()).alias("revenue")
    order_entries = orders.join(
        lines.groupBy("order_id").agg(*line_aggs), "order_id", "left"
    ).selectExpr(
        "client_id",
        f"1 AS {prefix}_orders",
        f"lines AS {prefix}_lines",
        f"if(status = '{REJECTED}', 0, revenue) AS {prefix}_balance",
    )
    payment_entries = payments.selectExpr(
        "client_id", f"1 AS {prefix}_payments", f"-amount AS {prefix}_balance"
    )
    return union_all([order_entries, payment_entries])
