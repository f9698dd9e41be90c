"""Check that the edge-case dataset covers every outcome, so comparisons cannot pass vacuously."""

import pytest

from tests.support import REFERENCE_SQL, connect_duckdb


def test_every_reference_query_returns_rows(awkward):
    connection = connect_duckdb(awkward)
    assert [
        job for job, sql in REFERENCE_SQL.items() if not connection.sql(sql).fetchall()
    ] == []


@pytest.mark.parametrize(
    "job, column, outcomes",
    [
        ("quarantine_rejected_inserts", "reason", 8),
        ("stream_insert_intake", "outcome", 7),
        ("append_queued_inserts", "outcome", 6),
        ("stream_order_turnaround", "state", 4),
        ("check_order_rules", "rule_name", 4),
        ("parse_size_ranges", "kind", 4),
        ("reporting_paths", "chain_state", 3),
        ("similar_client_names", "distance", 3),
    ],
)
def test_edge_cases_cover_every_outcome(awkward, job, column, outcomes):
    actual = (
        connect_duckdb(awkward)
        .sql(f"SELECT DISTINCT {column} FROM ({REFERENCE_SQL[job]})")
        .fetchall()
    )
    assert len(actual) == outcomes
