"""Test that streaming output is unaffected by batch boundaries, ordering, replays and crashes."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyard import SALES, Database, open_tables
from tallyard.operators.frames import union_all
from tallyard.operators.membership import prune_to_batch_keys
from tallyard.schema import QUEUED_TABLES
from tallyard.sources.scratch import stage
from tallyard.streaming.inserts import ClientBalances, InsertIntake
from tallyard.streaming.orders import DailyStatusCounts, OrderUpsert
from tallyard.streaming.turnaround import OrderTurnaround
from tests.support import (
    REFERENCE_SQL,
    Crash,
    make_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_sorted,
    rows_scanned,
)


@pytest.fixture
def run_with_crashes(spark, awkward, target, tmp_path):
    """Run a job on two out-of-order files, crashing once before a commit and once after."""

    def run(job_class):
        tables = open_tables(spark, awkward)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job_class(Database(spark, target), tables).start(
            str(input_dir)
        ).awaitTermination()
        feed = pq.read_table(f"{awkward}/{job_class.feed}.parquet")
        pq.write_table(feed.slice(150), input_dir / "a.parquet")
        pq.write_table(feed.slice(0, 200), input_dir / "b.parquet")
        for fail_after_commit in (False, True):
            job = job_class(
                make_failing_database(spark, target, fail_after_commit), tables
            )
            with pytest.raises(StreamingQueryException, match="Crash"):
                job.start(str(input_dir), max_files=1).awaitTermination()
        job = job_class(Database(spark, target), tables)
        job.start(str(input_dir), max_files=1).awaitTermination()
        return job

    return run


def make_failing_database(spark, path: str, fail_after_commit: bool) -> Database:
    class FailingDatabase(Database):
        def commit(self, *args):
            if fail_after_commit:
                super().commit(*args)
            raise Crash

    return FailingDatabase(spark, path)


def ids(path: str, sql: str) -> list[tuple]:
    return sorted(connect_duckdb(path).sql(sql).fetchall())


def test_each_insert_is_ingested_or_rejected_exactly_once(run_with_crashes, awkward):
    job = run_with_crashes(InsertIntake)
    assert_matches_sql(job.result(), REFERENCE_SQL["stream_insert_intake"], awkward)
    table_names = ["refused_inserts", *[f"landed_{table}" for table in QUEUED_TABLES]]
    processed_ids = collect_sorted(
        union_all(job.database[name].select("insert_id") for name in table_names)
    )
    assert processed_ids == ids(awkward, "SELECT DISTINCT insert_id FROM insert_queue")
    for table in QUEUED_TABLES:
        assert job.database[f"landed_{table}"].schema[2:] == SALES[table].schema[1:]


def test_each_payment_is_applied_or_rejected_exactly_once(run_with_crashes, awkward):
    job = run_with_crashes(ClientBalances)
    assert_matches_sql(job.result(), REFERENCE_SQL["stream_client_balance"], awkward)
    applied_count = sum(row.new_payments for row in job.result().collect())
    queued_sql = (
        "SELECT DISTINCT insert_id FROM insert_queue WHERE target_table = 'payment'"
    )
    assert applied_count + job.database["refused_payments"].count() == len(
        ids(awkward, queued_sql)
    )


def test_each_late_change_is_quarantined_exactly_once(run_with_crashes, awkward):
    job = run_with_crashes(DailyStatusCounts)
    assert_matches_sql(
        job.result(), REFERENCE_SQL["stream_daily_status_counts"], awkward
    )
    late_sql = "SELECT DISTINCT change_id FROM order_feed WHERE received_at - changed_at > '24 hours'"
    assert collect_sorted(job.database["late_changes"].select("change_id")) == ids(
        awkward, late_sql
    )


@pytest.mark.parametrize("job_class", [OrderUpsert, OrderTurnaround])
def test_replaying_order_changes_is_idempotent(run_with_crashes, awkward, job_class):
    job = run_with_crashes(job_class)
    assert_matches_sql(job.result(), REFERENCE_SQL[f"stream_{job.name}"], awkward)


def test_running_stream_corrects_order_state_on_late_changes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = OrderTurnaround(Database(spark))
    query = job.start(str(input_dir), every="100 milliseconds")

    def send_and_get_state(order_id: int, status: str, day: int) -> str:
        change = {
            "order_id": order_id,
            "status": status,
            "changed_at": datetime(2025, 1, day),
        }
        pq.write_table(
            make_arrow_table("order_feed", [{**change, "change_id": day}]),
            tmp_path / "next",
        )
        (tmp_path / "next").rename(input_dir / f"{day}.parquet")
        query.processAllAvailable()
        return job.result().filter("order_id = 1").first().state

    try:
        assert send_and_get_state(1, "Pendiente", 5) == "waiting"
        assert send_and_get_state(2, "En revisión", 25) == "overdue"
        assert send_and_get_state(1, "Entregado", 19) == "in_time"
        assert send_and_get_state(1, "Pendiente", 2) == "closed_late"
    finally:
        query.stop()


def test_order_upsert_writes_only_orders_in_batch(spark, source_of):
    change = {"order_id": 2, "status": "Entregado", "changed_at": "2025-01-01"}
    source = source_of(sales_order=[{}] * 3, order_feed=[change, change])
    job = OrderUpsert(Database(spark), open_tables(spark, source))
    job.database.commit(job.initial_tables())
    initial_paths = set(job.database.paths(job.database.files["sales_order"]))
    job.process(job.tables["order_feed"])
    new_paths = (
        set(job.database.paths(job.database.files["sales_order"])) - initial_paths
    )
    assert spark.read.parquet(*new_paths).count() == 1
    orders_df = open_tables(spark, job.database.folder)["sales_order"]
    assert collect_sorted(orders_df.select("order_id", "status")) == [
        (1, "x"),
        (2, "Entregado"),
        (3, "x"),
    ]


def test_replayed_batch_leaves_row_counts_unchanged(spark, awkward):
    job = OrderTurnaround(Database(spark), open_tables(spark, awkward))
    job.database.commit(job.initial_tables())
    counts = []
    for _ in range(2):
        job.process(job.tables["order_feed"])
        counts.append({name: df.count() for name, df in job.database.items()})
    assert counts[0] == counts[1]


def test_single_payment_batch_prunes_balance_and_client_scans(cluster, source_of):
    values = ["70000", "Giro", "op", "2025-01-01", "5"]
    source = source_of(
        client=[{}], insert_queue=[{"target_table": "payment", "vals": values}]
    )
    tables = dict(open_tables(cluster, source))
    permuted_ids = F.explode(
        F.expr("transform(sequence(0L, 199999L), n -> n * 7919 % 200000)")
    )
    tables["client"] = stage(tables["client"].withColumn("client_id", permuted_ids))
    job = ClientBalances(Database(cluster), tables)
    job.database.commit(job.initial_tables())

    balances_df = job.apply(tables["insert_queue"]).upsert[job.name].rows
    assert [(row.client_id, row.balance) for row in balances_df.collect()] == [
        (70_000, -5)
    ]
    batch_df = make_df(cluster, client_id=[70_000])
    parent_keys_df = prune_to_batch_keys(
        batch_df, job.parent_keys["client"], "client_id"
    )
    assert (70_000,) in parent_keys_df.collect()
    assert (
        0 < rows_scanned(balances_df) < 45_000
        and 0 < rows_scanned(parent_keys_df) < 45_000
    )
