"""Jobs for ``insert_queue``, an at-least-once queue of new rows held as positional strings."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyard.functions.coercion import cast_from_text
from tallyard.model import EMPTY_MAPPING, Model, TableSpec
from tallyard.operators.frames import create_literal_df, union_all
from tallyard.operators.inserts import (
    as_table,
    bind_values,
    coerce_types,
    fault_column,
    judge_values,
    outcome,
    reject_descendants,
    require_parents,
)
from tallyard.operators.membership import prune_to_batch_keys
from tallyard.operators.ordering import assign_identity
from tallyard.plans.loading.loader import INSERTS_READ
from tallyard.schema import DATE, INT, KEY, MONEY, QUEUED_TABLES, SALES, SMALLINT
from tallyard.session import run_in_parallel
from tallyard.sources.database import Database, TableFiles
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

INSERT_LOG = "insert_log"
INSERT_LOG_SCHEMA = (
    "insert_id bigint, table_name string, row_key bigint, outcome string"
)
REJECTED_INSERTS = "rejected_inserts"

# Maps each output column for cast values to the declared types it holds.
VALUE_COLUMNS = {
    "integer_value": [KEY, INT, SMALLINT],
    "money_value": [MONEY],
    "date_value": [DATE],
}


def deduplicate_inserts(queue_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the distinct inserts into ``targets``. Rows sharing an ``insert_id`` are identical."""
    queue_df = queue_df.select("insert_id", "received_at", "target_table", "vals")
    return queue_df.filter(F.col("target_table").isin(list(targets))).distinct()


def bind_positional_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "sales_order",
) -> DataFrame:
    """Map the positional values of queued inserts to named columns, keeping them as raw strings.

    Appends the bound rows to ``staged_<table>`` and rows with too few or too many values to
    ``unbound_<table>``, skipping inserts already written by a previous run.
    """
    spec = SALES[table]
    database = Database(spark, target)
    inserts_df = deduplicate_inserts(
        open_tables(spark, source)["insert_queue"], [table]
    )
    bound_df = checkpoint(bind_values(inserts_df, spec))
    outputs = {
        f"staged_{table}": bound_df.filter("arity_ok").select(
            "insert_id", *spec.columns[1:]
        ),
        f"unbound_{table}": bound_df.filter("NOT arity_ok").select(
            "insert_id", "value_count", "vals"
        ),
    }
    to_append = {
        name: _exclude_existing_inserts(df, database, name)
        for name, df in outputs.items()
    }
    database.commit(database.append_all(to_append))
    return bound_df.select("insert_id", "value_count", "arity_ok", *spec.columns[1:])


def coerce_declared_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast queued integer, money and date strings to their declared types and flag failed casts.

    Returns one row per non-string column of each insert with the expected number of values.
    Null values never count as failures.
    """
    inserts_df = deduplicate_inserts(
        open_tables(spark, source)["insert_queue"], SALES.names
    )
    values_df = (
        inserts_df.withColumns(
            {"table_name": F.col("target_table"), "value_count": F.size("vals")}
        )
        .join(F.broadcast(_typed_columns(spark, SALES)), ["table_name", "value_count"])
        .withColumn("raw_value", F.get("vals", F.col("position").cast("int")))
    )

    def cast_if_type_matches(data_type: DataType) -> Column:
        cast_value = cast_from_text(F.col("raw_value"), data_type)
        return F.when(F.col("type") == data_type.simpleString(), cast_value)

    cast_columns = {
        name: F.coalesce(*map(cast_if_type_matches, types))
        for name, types in VALUE_COLUMNS.items()
    }
    all_casts_null = " AND ".join(f"{name} IS NULL" for name in VALUE_COLUMNS)
    cast_failed = F.expr(f"raw_value IS NOT NULL AND {all_casts_null}").alias("failed")
    return values_df.withColumns(cast_columns).select(
        "insert_id",
        "column_name",
        "table_name",
        "raw_value",
        *cast_columns,
        cast_failed,
    )


def _typed_columns(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per non-string value field, with its position in the table's value list."""
    columns = [
        {
            "table_name": spec.name,
            "value_count": len(spec.value_fields),
            "position": position,
            "column_name": field.name,
            "type": field.type.simpleString(),
        }
        for spec in model
        for position, field in enumerate(spec.value_fields)
        if not field.is_text
    ]
    return create_literal_df(spark, columns)


def append_queued_inserts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append queued clients, orders, lines and payments, continuing each table's key sequence.

    Any of these four tables missing from the target is initialized from the source. Returns the key
    and outcome of every insert processed so far. Rerunning a batch is idempotent.
    """
    tables = open_tables(spark, source)
    database = Database(spark, target)
    if missing_tables := [name for name in QUEUED_TABLES if name not in database]:
        database.publish({name: tables[name] for name in missing_tables})
    append_batch(tables["insert_queue"], database, other_tables=tables)
    return database.read(
        database.files.get(INSERT_LOG) or TableFiles.empty(INSERT_LOG_SCHEMA)
    )


def append_batch(
    queue_df: DataFrame,
    database: Database,
    *,
    targets: Sequence[str] = QUEUED_TABLES,
    model: Model = SALES,
    other_tables: Tables = EMPTY_MAPPING,
) -> None:
    """Assign keys to a batch of inserts, validate it and append it to ``targets`` in one commit.

    Keys continue from the highest key ever assigned, ordered by ``received_at`` and ``insert_id``.
    A rejected insert still consumes a key and is written to ``rejected_inserts``. A foreign key
    must reference a row in the database, in ``other_tables`` or accepted from this batch. Every
    insert is recorded in ``insert_log``, and inserts that are already logged are skipped.
    """
    inserts_df = _exclude_existing_inserts(
        deduplicate_inserts(queue_df, targets), database, INSERT_LOG
    )
    keyed_df, counts = assign_identity(
        inserts_df,
        ["received_at", "insert_id"],
        within="target_table",
        store=lambda df: checkpoint(judge_values(df, model, "target_table")),
    )
    if not counts:
        return
    last_keys = _get_key_high_watermarks(database, [model[name] for name in counts])
    validated = _validate_in_dependency_order(
        keyed_df, last_keys, model, ChainMap(database, other_tables)
    )

    accepted = {
        t: as_table(df.filter("fault IS NULL"), model[t]) for t, df in validated.items()
    }
    results_df = union_all(df.select(keyed_df.columns) for df in validated.values())
    results_df = results_df.withColumnRenamed("target_table", "table_name")
    log_columns = ["insert_id", "table_name", "row_key", outcome().alias("outcome")]
    rejected_df = results_df.filter("fault IS NOT NULL").select(
        *log_columns, fault_column().alias("column_name"), "received_at", "vals"
    )
    to_append = {
        **accepted,
        INSERT_LOG: results_df.select(log_columns),
        REJECTED_INSERTS: rejected_df,
    }
    key_watermarks = {
        last_key_metadata_name(name): last_keys[name] + count
        for name, count in counts.items()
    }
    database.commit(database.append_all(to_append), key_watermarks)


def _validate_in_dependency_order(
    keyed_df: DataFrame,
    last_keys: Mapping[str, int],
    model: Model,
    existing_tables: Tables,
) -> dict[str, DataFrame]:
    """Return each table's typed inserts with their final keys and validation errors.

    Accepted inserts count as parent rows in foreign key checks.
    """
    validated = {}
    parents = ChainMap({}, existing_tables)

    def validate_table(spec: TableSpec) -> None:
        df = coerce_types(keyed_df.filter(F.col("target_table") == spec.name), spec)
        df = df.withColumn("row_key", F.col("row_key") + last_keys[spec.name])
        existing_keys_df = existing_tables[spec.name].select(spec.key)
        candidate_parents = parents.new_child(
            {spec.name: existing_keys_df.union(df.select("row_key"))}
        )
        df = require_parents(df, spec, model, candidate_parents)
        df = validated[spec.name] = checkpoint(
            reject_descendants(df, spec, "reference")
        )
        parents[spec.name] = existing_keys_df.union(
            df.filter("fault IS NULL").select("row_key")
        )

    for level in model.levels():
        run_in_parallel(
            keyed_df.sparkSession,
            validate_table,
            [spec for spec in level if spec.name in last_keys],
        )
    return validated


def _exclude_existing_inserts(
    inserts_df: DataFrame, database: Database, table: str
) -> DataFrame:
    if table not in database:
        return inserts_df
    existing_df = prune_to_batch_keys(
        inserts_df, database[table].select("insert_id"), "insert_id"
    )
    return inserts_df.join(existing_df, "insert_id", "left_anti")


def last_key_metadata_name(table: str) -> str:
    return f"last key of {table}"


def get_last_assigned_key(database: Database, table: str) -> int:
    """Return the last key assigned by a load or append, including keys of rejected inserts."""
    inserts_read = database.notes.get(INSERTS_READ, {}).get(table, 0)
    return max(inserts_read, database.notes.get(last_key_metadata_name(table), 0))


def _get_key_high_watermarks(
    database: Database, specs: Sequence[TableSpec]
) -> Mapping[str, int]:
    """Return each table's highest assigned key, across both stored and rejected rows."""

    def get_high_watermark(spec: TableSpec) -> tuple[str, int]:
        max_stored_key = database[spec.name].agg(F.max(spec.key)).first()[0] or 0
        return spec.name, max(
            max_stored_key, get_last_assigned_key(database, spec.name)
        )

    return dict(run_in_parallel(database.spark, get_high_watermark, specs))
