"""Track pending orders from the change feed, and flag those not closed by their deadline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.membership import cluster_by_key, prune_to_batch_keys
from tallyard.operators.skew import skew_aware_join
from tallyard.schema import DELIVERED, PENDING, REJECTED
from tallyard.sources.database import Database, TableFiles
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables
from tallyard.streaming.feed import FeedJob, BatchUpdate, Upsert

DEADLINE_EXPR = "opened_at + INTERVAL 14 DAYS"


class OrderTurnaround(FeedJob):
    """Maintain ``order_turnaround``: each pending order's open time, close time and state.

    A late change can move an order's open time earlier, which may also alter its closing change. So
    opening and closing changes are stored in ``turnaround_changes``, and each batch recomputes the
    affected orders. Deadlines use event time (the latest ``changed_at`` seen), not processing time.

    A batch scans only the changes in its orders' key ranges, and only the days of
    ``turnaround_deadlines`` that event time has advanced through. It never reads the stored states.
    """

    name = "order_turnaround"
    feed = "order_feed"
    message_id = "change_id"
    CHANGES, DEADLINES = "turnaround_changes", "turnaround_deadlines"
    CLOCK = "clock of order_turnaround"

    def initial_tables(self) -> Mapping[str, TableFiles]:
        return {
            self.CHANGES: TableFiles.empty(
                "change_id bigint, order_id bigint, changed_at timestamp_ntz, status string"
            ),
            self.DEADLINES: TableFiles.empty("order_id bigint, day date"),
            self.name: TableFiles.empty(
                "order_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, "
                "closing_status string, state string, revision bigint"
            ),
        }

    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        prev_event_time = _timestamp_literal(self.database.notes.get(self.CLOCK))
        event_time = batch_df.agg(
            F.greatest(F.max("changed_at"), prev_event_time).cast("string")
        ).first()[0]
        is_due = F.col("day").between(
            prev_event_time.cast("date"), _timestamp_literal(event_time).cast("date")
        )
        due_ids_df = self.database[self.DEADLINES].filter(is_due).select("order_id")

        history_df = self.database[self.CHANGES]
        new_changes_df = batch_df.filter(
            F.col("status").isin(PENDING, DELIVERED, REJECTED)
        )
        new_changes_df = new_changes_df.select(history_df.columns)
        affected_ids_df = checkpoint(
            new_changes_df.select("order_id").union(due_ids_df).distinct()
        )
        prior_changes_df = skew_aware_join(
            prune_to_batch_keys(affected_ids_df, history_df, "order_id"),
            affected_ids_df,
            "order_id",
            "left_semi",
        )

        state = (
            F.when(F.col("closed_at") <= F.expr(DEADLINE_EXPR), "in_time")
            .when(F.isnotnull("closed_at"), "closed_late")
            .when(_timestamp_literal(event_time) > F.expr(DEADLINE_EXPR), "overdue")
            .otherwise("waiting")
        )
        revision = F.lit(self.database.version).cast("bigint")
        updated_df = _get_open_and_close_events(
            checkpoint(new_changes_df.union(prior_changes_df))
        )
        updated_df = updated_df.withColumns({"state": state, "revision": revision})
        open_events_df = new_changes_df.filter(F.col("status") == PENDING).select(
            "order_id", "changed_at"
        )
        open_events_df = open_events_df.toDF("order_id", "opened_at")
        deadlines_df = open_events_df.selectExpr(
            "order_id", f"date({DEADLINE_EXPR}) AS day"
        )
        return BatchUpdate(
            append={
                self.CHANGES: cluster_by_key(new_changes_df, "order_id"),
                self.DEADLINES: cluster_by_key(deadlines_df, "day"),
            },
            upsert={self.name: Upsert(updated_df, "order_id", ["revision"])},
            notes={self.CLOCK: event_time},
        )

    def result(self) -> DataFrame:
        return self.database[self.name].drop("revision")


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _get_open_and_close_events(changes_df: DataFrame) -> DataFrame:
    """Return each order's first pending change and the first closing change at or after it."""
    is_pending = F.col("status") == PENDING
    opened_at = F.min("changed_at").alias("opened_at")
    open_events_df = changes_df.filter(is_pending).groupBy("order_id").agg(opened_at)
    is_closing = ~is_pending & (F.col("changed_at") >= F.col("opened_at"))
    return (
        skew_aware_join(changes_df, open_events_df, "order_id", "inner")
        .groupBy("order_id", "opened_at")
        .agg(
            F.min(
                F.when(is_closing, F.struct("changed_at", "change_id", "status"))
            ).alias("closing")
        )
        .select("order_id", "opened_at", "closing.changed_at", "closing.status")
        .toDF("order_id", "opened_at", "closed_at", "closing_status")
    )


def stream_order_turnaround(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track whether each pending order is delivered or rejected within 14 days.

    ``state`` is ``in_time`` or ``closed_late`` for closed orders, and ``waiting`` or ``overdue``
    for open orders.
    """
    return OrderTurnaround(
        Database(spark, target), open_tables(spark, source)
    ).catch_up(inbox)
