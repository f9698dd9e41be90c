"""Register a published database in the Spark catalog so that SQL can query its tables by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyard.sources import files
from tallyard.sources.database import Database
from tallyard.sources.scratch import allocate_scratch_folder

log = logging.getLogger(__name__)


def register_database(
    database: Database, database_name: str, tables: Mapping[str, str] | None = None
) -> None:
    """Register external Parquet tables in ``database_name``, replacing all its existing tables.

    ``tables`` maps catalog table names to table names in ``database``. By default, every table is
    registered under its own name. The catalog supports one location per table, so tables that span
    multiple directories are compacted first. Call this again whenever the database changes.
    """
    spark = database.spark
    tables = dict(zip(database, database)) if tables is None else tables
    tables_to_compact = [
        table
        for table in tables.values()
        if len(database.paths(database.files[table])) != 1
        or database.files[table].partition_by
        or database.files[table].recent
    ]
    if tables_to_compact:
        database.publish({table: database[table] for table in tables_to_compact})

    location_args = {
        "location": files.qualify_path(spark, f"{database.folder}/catalog")
    }
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database_name)} LOCATION :location",
        location_args,
    )
    for existing_table in list_tables(spark, database_name):
        _unregister_table(spark, database_name, existing_table)
    for catalog_table, table in tables.items():
        (folder,), schema = (
            database.paths(database.files[table]),
            database[table].schema,
        )
        path = files.qualify_path(spark, folder)
        file_format = database.files[table].format
        spark.catalog.createTable(
            _quote_identifier(database_name, catalog_table), path, file_format, schema
        )


def list_tables(spark: SparkSession, database_name: str) -> list[str]:
    rows = spark.sql(f"SHOW TABLES IN {_quote_identifier(database_name)}").collect()
    return [row.tableName for row in rows if not row.isTemporary]


def describe_table(
    spark: SparkSession, database_name: str, table: str
) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type`` and ``Location``."""
    rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(database_name, table)}"
    ).collect()
    return {key: value for key, value, _ in rows}


def _unregister_table(spark: SparkSession, database_name: str, table: str) -> None:
    """Drop a table from the catalog without deleting its data files, even for a managed table."""
    metadata = describe_table(spark, database_name, table)
    qualified_name = _quote_identifier(database_name, table)
    if metadata["Type"] == "MANAGED":
        log.warning(
            "%s is dropped, and its files stay in %s",
            qualified_name,
            metadata["Location"],
        )
        scratch_location_args = {
            "location": files.qualify_path(
                spark, allocate_scratch_folder(spark, "dropped")
            )
        }
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION :location",
            scratch_location_args,
        )
    spark.sql(
        f"DROP {'VIEW' if metadata['Type'] == 'VIEW' else 'TABLE'} {qualified_name}"
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)
