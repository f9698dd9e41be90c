"""Incrementally update the sales fact from order changes, rewriting only affected year partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, line_revenue
from tallyard.operators.changes import get_latest_per_key
from tallyard.operators.membership import KeySet
from tallyard.operators.skew import (
    is_small,
    skew_aware_join,
    materialize_for_stats,
    reduce_groups,
)
from tallyard.session import run_in_parallel
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

FACT_TABLE = "fact_sales_current"
ORDER_STATE_TABLE = "fact_sales_orders"
PARTITION_COLUMNS = {FACT_TABLE: "order_year", ORDER_STATE_TABLE: "order_year"}
ORDER_VALUE_COLUMNS = ["client_id", "order_date", "delivery_date", "status"]


def refresh_sales_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split_at: str = "2025-02-01",
) -> DataFrame:
    """Apply the order change feed to the sales fact in two batches, and return the updated table.

    The first batch holds changes received before ``split_at``, and the second those received at or
    after it. The fact table is initialized from the source if missing from the target. ``changed``
    flags the lines that now differ from the initial load.
    """
    tables = open_tables(spark, source)
    warehouse = Database(spark, target)
    if FACT_TABLE not in warehouse:
        write_initial_fact(tables, warehouse)
    feed = tables["order_feed"]
    is_before_split = F.col("received_at") < F.lit(split_at).cast("timestamp_ntz")
    for batch in (feed.filter(is_before_split), feed.filter(~is_before_split)):
        apply_order_changes(batch, warehouse)
    return warehouse[FACT_TABLE]


def write_initial_fact(tables: Tables, warehouse: Database) -> None:
    """Write one fact row per order line and one state row per order that has lines.

    The state table records each order's year partition, initial values and last applied change, so
    a batch can identify what to update without scanning the fact table.
    """
    orders = tables["sales_order"].select(
        "order_id", *ORDER_VALUE_COLUMNS, F.year("order_date").alias("order_year")
    )
    lines = tables["order_line"]
    fact = skew_aware_join(lines, orders, "order_id", bounded=True).select(
        "order_line_id",
        "order_id",
        *ORDER_VALUE_COLUMNS,
        amount(line_revenue()).alias("revenue"),
        "order_year",
        F.lit(False).alias("changed"),
    )
    null_change = F.lit(None).cast(
        "struct<changed_at: timestamp_ntz, change_id: bigint>"
    )
    order_ids_with_lines = reduce_groups(
        lines.select("order_id"), ["order_id"], lambda ids: ids.distinct()
    )
    state = (
        skew_aware_join(
            order_ids_with_lines, orders, "order_id", like=lines, bounded=True
        )
        .select(
            "order_id",
            "order_year",
            F.struct(*ORDER_VALUE_COLUMNS).alias("first_values"),
        )
        .withColumn("last_change", null_change)
    )
    warehouse.publish({FACT_TABLE: fact, ORDER_STATE_TABLE: state}, PARTITION_COLUMNS)


def apply_order_changes(batch: DataFrame, warehouse: Database) -> set[int | None]:
    """Apply each order's latest change to its lines, and return the rewritten partition years.

    Changes no newer than an order's last applied change are ignored, so late or replayed batches
    are safe. Lines move between year partitions in a single commit. Only the lines of orders that
    may have changed are shuffled; the rest of each partition is copied without a shuffle.
    """
    changes = batch.select(
        "order_id",
        F.struct("changed_at", "change_id").alias("change"),
        F.struct(*ORDER_VALUE_COLUMNS).alias("values"),
    )
    is_newer = F.isnull("last_change") | (F.col("change") > F.col("last_change"))
    update_struct = F.struct(
        "values.*",
        F.year("values.order_date").alias("order_year"),
        (F.col("values") != F.col("first_values")).alias("changed"),
        F.col("change").alias("last_change"),
    )
    latest_changes = materialize_for_stats(
        get_latest_per_key(changes, "order_id", ["change"])
    )
    updates = checkpoint(
        KeySet(latest_changes, "order_id")
        .join(warehouse[ORDER_STATE_TABLE])
        .filter(is_newer)
        .select("order_id", "order_year", update_struct.alias("update"))
    )
    old_and_new_years = F.explode(F.array("order_year", "update.order_year"))
    affected_years = {
        year for (year,) in updates.select(old_and_new_years).distinct().collect()
    }
    if not affected_years:
        return affected_years
    updated_order_ids = KeySet(updates.select("order_id"), "order_id")

    def apply_updates(df: DataFrame, reference_df: DataFrame) -> DataFrame:
        new_values = {
            column: F.when(F.isnull("update"), F.col(column)).otherwise(
                F.col("update")[column]
            )
            for column in updates.schema["update"].dataType.names
            if column in df.columns
        }
        joined_df = skew_aware_join(
            df, updates.drop("order_year"), "order_id", like=reference_df, bounded=True
        )
        return joined_df.withColumns(new_values).drop("update")

    def read_unaffected_rows(name: str, year: int | None) -> DataFrame:
        df = warehouse.read(warehouse.files[name].only([year]))
        unaffected_df = updated_order_ids.flag_possible(df, "_possible").filter(
            "NOT _possible"
        )
        # A literal year lets the writer skip sorting by the partition column.
        return unaffected_df.select(df.columns).withColumn(
            "order_year", F.lit(year).cast("int")
        )

    def build_replacement_dfs(name: str) -> list[DataFrame]:
        df = warehouse.read(warehouse.files[name].only(affected_years))
        if is_small(df):
            return [apply_updates(df, df)]
        existing_years = [
            year
            for year in affected_years
            if warehouse.files[name].only([year]).folders
        ]
        unaffected_dfs = [read_unaffected_rows(name, year) for year in existing_years]
        return [apply_updates(updated_order_ids.possible(df), df), *unaffected_dfs]

    pending_writes = [
        (name, df, partition_by)
        for name, partition_by in PARTITION_COLUMNS.items()
        for df in build_replacement_dfs(name)
    ]
    written_files = run_in_parallel(
        warehouse.spark, lambda write_args: warehouse.write(*write_args), pending_writes
    )
    table_files = {
        name: warehouse.files[name].without(affected_years)
        for name in PARTITION_COLUMNS
    }
    for (name, _, _), files in zip(pending_writes, written_files):
        table_files[name] += files
    warehouse.commit(table_files)
    return affected_years
