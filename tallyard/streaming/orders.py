"""Streaming jobs for ``order_feed``, which delivers changes at least once and in any order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.changes import get_latest_per_key
from tallyard.schema import SALES_ORDER
from tallyard.sources.database import Database, TableFiles
from tallyard.sources.tables import Source, open_tables
from tallyard.streaming.feed import FeedJob, BatchUpdate, Upsert


class OrderUpsert(FeedJob):
    """Upsert each order's latest change into a copy of ``sales_order``.

    Each row is versioned by the change that produced it and the latest version is kept. Duplicate
    and late changes are therefore harmless, and a batch is applied without reading the table.
    """

    name = "order_upsert"
    feed = "order_feed"
    VERSION = ["last_changed_at", "last_change_id"]

    def initial_tables(self) -> Mapping[str, TableFiles]:
        null_version = [F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")]
        orders_df = self.tables["sales_order"].withColumns(
            dict(zip(self.VERSION, null_version))
        )
        return {"sales_order": self.database.write("sales_order", orders_df)}

    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        changes_df = batch_df.select(*SALES_ORDER.columns, "changed_at", "change_id")
        changes_df = changes_df.toDF(*SALES_ORDER.columns, *self.VERSION)
        latest_df = get_latest_per_key(changes_df, "order_id", self.VERSION)
        return BatchUpdate(
            upsert={"sales_order": Upsert(latest_df, "order_id", self.VERSION)}
        )

    def result(self) -> DataFrame:
        return self.database["sales_order"].drop("last_changed_at")


class DailyStatusCounts(FeedJob):
    """Count changes by day and status, and append those over 24 hours late to ``late_changes``.

    Lateness is derived from each change's timestamps rather than from a watermark, so nothing is
    dropped and the counts do not depend on batch boundaries.
    """

    name = "daily_status_counts"
    feed = "order_feed"
    message_id = "change_id"

    def initial_tables(self) -> Mapping[str, TableFiles]:
        schema_ddl = (
            "change_day date, status string, timely_changes bigint, late_changes bigint"
        )
        return {self.name: TableFiles.empty(schema_ddl)}

    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        is_late = F.expr("received_at > changed_at + INTERVAL 24 HOURS")
        increments_df = batch_df.select(
            F.col("changed_at").cast("date").alias("change_day"),
            "status",
            (~is_late).cast("bigint").alias("timely_changes"),
            is_late.cast("bigint").alias("late_changes"),
        )
        counts_df = self.counts_plus(self.name, increments_df, ["change_day", "status"])
        return BatchUpdate(
            replace={self.name: counts_df},
            append={"late_changes": batch_df.filter(is_late)},
        )

    def result(self) -> DataFrame:
        return self.database[self.name]


def stream_order_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert possibly duplicate and out-of-order changes into the order table, and return it.

    The latest change is kept, with ties broken by the highest ``change_id``. No rows are deleted.
    """
    return OrderUpsert(Database(spark, target), open_tables(spark, source)).catch_up(
        inbox
    )


def stream_daily_status_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily counts of on-time and late (over 24 hours) order changes by status."""
    return DailyStatusCounts(
        Database(spark, target), open_tables(spark, source)
    ).catch_up(inbox)
