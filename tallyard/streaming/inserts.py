"""Streaming jobs for ``insert_queue``, which delivers inserts at least once and in any order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount
from tallyard.operators.frames import union_all
from tallyard.operators.inserts import (
    coerce_types,
    fault_column,
    judge_values,
    outcome,
    require_parents,
)
from tallyard.operators.membership import cluster_by_key, prune_to_batch_keys
from tallyard.operators.skew import is_small
from tallyard.plans.reports.receivables import client_balance
from tallyard.schema import PAYMENT, QUEUED_TABLES, SALES
from tallyard.sources.database import Database, TableFiles
from tallyard.sources.scratch import checkpoint, stage
from tallyard.sources.tables import Source, Tables, open_tables
from tallyard.streaming.feed import FeedJob, BatchUpdate, Upsert


def _parse_inserts(inserts_df: DataFrame, table: str) -> DataFrame:
    return coerce_types(inserts_df.filter(F.col("target_table") == table), SALES[table])


def _get_rejected_inserts(validated_df: DataFrame) -> DataFrame:
    error_columns = {"outcome": outcome(), "column_name": fault_column()}
    return (
        validated_df.filter("fault IS NOT NULL")
        .withColumns(error_columns)
        .drop("fault")
    )


class InsertQueueJob(FeedJob):
    """Base job for inserts into ``targets``, with foreign keys checked against the source tables."""

    feed = "insert_queue"
    message_id = "insert_id"
    targets: tuple[str, ...]

    @cached_property
    def parent_keys(self) -> Tables:
        """The parent tables' keys, clustered once so that a batch scans only relevant key ranges."""
        parents = {
            field.parent
            for table in self.targets
            for field in SALES[table].foreign_keys
        }
        keys_by_table = {
            name: self.tables[name].select(SALES[name].key) for name in parents
        }
        return {
            name: df if is_small(df) else stage(cluster_by_key(df, SALES[name].key))
            for name, df in keys_by_table.items()
        }

    def judged(self, batch_df: DataFrame) -> DataFrame:
        """Validate inserts and add a ``fault`` column. Tables not in ``targets`` count as unknown."""
        known_table = F.when(
            F.col("target_table").isin(*self.targets), F.col("target_table")
        )
        inserts_df = judge_values(
            batch_df.withColumn("known", known_table), SALES, "known"
        )
        inserts_df = checkpoint(inserts_df.drop("known"))
        validated_dfs = [
            require_parents(
                _parse_inserts(inserts_df, table), SALES[table], SALES, self.parent_keys
            )
            for table in self.targets
        ]
        validated_dfs.append(inserts_df.filter("fault = 'unknown_table'"))
        return checkpoint(
            union_all(df.select(inserts_df.columns) for df in validated_dfs)
        )


class InsertIntake(InsertQueueJob):
    """Append valid inserts to ``landed_<table>``, quarantine the rest and count all by outcome."""

    name = "insert_intake"
    targets = QUEUED_TABLES
    COUNTS, REFUSED = "intake_counts", "refused_inserts"

    def initial_tables(self) -> Mapping[str, TableFiles]:
        schema_ddl = (
            "received_day date, target_table string, outcome string, inserts bigint"
        )
        return {self.COUNTS: TableFiles.empty(schema_ddl)}

    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        validated_df = self.judged(batch_df)
        accepted_df = validated_df.filter("fault IS NULL")
        landing_tables = {
            f"landed_{table}": _parse_inserts(accepted_df, table).drop(
                "target_table", "vals", "fault"
            )
            for table in QUEUED_TABLES
        }
        increments_df = validated_df.select(
            F.col("received_at").cast("date").alias("received_day"),
            "target_table",
            outcome().alias("outcome"),
            F.lit(1).alias("inserts"),
        )
        counts_df = self.counts_plus(
            self.COUNTS, increments_df, by=increments_df.columns[:-1]
        )
        appends = {self.REFUSED: _get_rejected_inserts(validated_df), **landing_tables}
        return BatchUpdate(replace={self.COUNTS: counts_df}, append=appends)

    def result(self) -> DataFrame:
        return self.database[self.COUNTS]


class ClientBalances(InsertQueueJob):
    """Deduct payments from ``client_balance``; quarantine invalid ones in ``refused_payments``."""

    name = "client_balance"
    targets = (PAYMENT.name,)
    wanted = "target_table = 'payment'"
    REFUSED = "refused_payments"

    def initial_tables(self) -> Mapping[str, TableFiles]:
        balances_df = client_balance(self.spark, self.tables).select(
            "client_id",
            F.col("balance").alias("opening_balance"),
            F.lit(0).cast("bigint").alias("new_payments"),
            amount(F.lit(0)).alias("new_amount"),
            "balance",
            "over_limit",
            "credit_limit",
        )
        return {
            self.name: self.database.write(
                self.name, cluster_by_key(balances_df, "client_id")
            )
        }

    def apply(self, batch_df: DataFrame) -> BatchUpdate:
        validated_df = self.judged(batch_df)
        payments_df = _parse_inserts(validated_df.filter("fault IS NULL"), PAYMENT.name)
        payment_totals_df = payments_df.groupBy("client_id").agg(
            F.count("*").alias("payments"), F.sum("amount").alias("paid")
        )
        new_balance = amount(F.col("balance") - F.col("paid"))
        updated_columns = {
            "new_payments": F.col("new_payments") + F.col("payments"),
            "new_amount": amount(F.col("new_amount") + F.col("paid")),
            "balance": new_balance,
            "over_limit": new_balance > F.col("credit_limit"),
        }
        balances_df = prune_to_batch_keys(
            payments_df, self.database[self.name], "client_id"
        )
        updated_df = balances_df.join(payment_totals_df, "client_id").withColumns(
            updated_columns
        )
        upsert = Upsert(
            updated_df.select(balances_df.columns), "client_id", ["new_payments"]
        )
        return BatchUpdate(
            upsert={self.name: upsert},
            append={self.REFUSED: _get_rejected_inserts(validated_df)},
        )

    def result(self) -> DataFrame:
        return self.database[self.name].drop("credit_limit")


def stream_insert_intake(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate queued inserts as they arrive, and count them by day, table and outcome.

    Valid rows are cast and appended to a landing table per target, and invalid rows are
    quarantined. Each row is written exactly once.
    """
    return InsertIntake(Database(spark, target), open_tables(spark, source)).catch_up(
        inbox
    )


def stream_client_balance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each client's balance and over-limit flag as queued payments arrive."""
    return ClientBalances(Database(spark, target), open_tables(spark, source)).catch_up(
        inbox
    )
