"""Helpers for building small test datasets and comparing results with reference SQL."""

import re
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.jobs import JOB_MODULES
from tallyard.schema import RAW_INPUTS, SALES

TABLE_SCHEMAS = {
    **{
        s.name: ", ".join(f"{f.name} {f.type.simpleString()}" for f in s.fields)
        for s in SALES
    },
    **RAW_INPUTS,
}

# Reference queries that define the expected results, keyed by job name. Not every job has one.
REFERENCE_SQL = {
    name: getattr(sql_module, name.upper())
    for job_module in JOB_MODULES
    if find_spec(f"{job_module.__name__}.sql")
    for sql_module in [import_module(f"{job_module.__name__}.sql")]
    for name in job_module.__all__
    if hasattr(sql_module, name.upper())
}

_DEFAULT_VALUES = {"string": "x", "date": "2024-01-01"}


@cache
def arrow_schema(table: str) -> pa.Schema:
    ddl = TABLE_SCHEMAS[table].replace("timestamp_ntz", "timestamp")
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE t ({ddl.replace('array<string>', 'string[]')})")
    return connection.table("t").to_arrow_table().schema


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling omitted IDs (numbered from 1) and required values."""
    schema = arrow_schema(table)
    fields = SALES[table].fields if table in SALES.names else ()
    if table == "order_feed":
        fields = SALES["sales_order"].fields
    defaults = {
        f.name: _DEFAULT_VALUES.get(f.type.simpleString(), 1)
        for f in fields
        if f.required
    }
    rows = [
        {**defaults, schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    columns = {
        f.name: [_coerce_value(row.get(f.name), f.type) for row in rows] for f in schema
    }
    return pa.table(columns, schema)


def _coerce_value(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_dump_lines(*lines: str) -> list[dict]:
    return [{"file_name": "script.sql", "line_text": line} for line in lines]


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples with nulls first, ignoring floats so rounding cannot affect the order."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df) -> list[tuple]:
    return sort_rows(df.collect())


def assert_matches_sql(df, sql: str, folder) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    actual, expected = df.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert _normalize_types(actual) == _normalize_types(expected)
    actual, expected = (
        sort_rows(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row
    assert len(actual) == len(expected)


def _normalize_types(table: pa.Table) -> list:
    return [[t.value_type] if pa.types.is_list(t) else t for t in table.schema.types]


def evaluate_column_function(spark, function, values: list) -> list:
    """Apply a column function to string values and collect the results."""
    texts_df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return [
        result for (result,) in texts_df.select(function(texts_df["text"])).collect()
    ]


def make_df(spark, **columns: list):
    return spark.createDataFrame(pa.table(columns))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df, key: str) -> set[int]:
    """Return the partition counts of planned shuffles whose first partitioning key is ``key``."""
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def _sum_plan_metric(df, node_name: str, metric: str) -> int:
    """Sum a metric over plan nodes of the given type. ``df`` must already have been collected."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def rows_shuffled(df) -> int:
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def bytes_shuffled(df) -> int:
    return _sum_plan_metric(df, "Exchange", "dataSize")


def rows_scanned(df) -> int:
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


class Crash(Exception):
    """Raised to simulate the job being killed."""
