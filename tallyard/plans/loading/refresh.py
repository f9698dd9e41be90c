"""Fully refresh a database from tables that are already typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.model import Model
from tallyard.operators.constraints import cast_to_declared_types
from tallyard.operators.frames import union_all
from tallyard.schema import SALES
from tallyard.sources import files
from tallyard.sources.database import Database
from tallyard.sources.tables import Source, Tables, open_tables


def replace_database(tables: Tables, database: Database, model: Model = SALES) -> None:
    """Publish the declared tables, including empty ones, and drop all others in the same commit."""
    typed_tables = {
        spec.name: cast_to_declared_types(tables[spec.name], spec) for spec in model
    }
    database.publish(typed_tables, drop_others=True)


def full_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the target database with the eight source tables and return its column statistics.

    Rows are not validated or cleaned. All previous tables and rows are removed from the database.
    The job is idempotent.
    """
    database = Database(spark, target)
    replace_database(open_tables(spark, source), database)
    return describe_tables(database)


def describe_tables(tables: Tables) -> DataFrame:
    """Return one row per column with its position, data type, table row count and null count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"named_struct('column_name', '{column}', 'position', {position}, "
            f"'data_type', '{data_type}', 'row_count', count(*), "
            f"'null_count', count(*) - count(`{column}`))"
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        )
        stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
        return stats_df.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def list_unused_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the database folders that are no longer referenced by any table, with their sizes.

    Nothing is deleted. Pass the list to the storage retention job, and run that only while no job
    is writing to the database.
    """
    folders = Database(spark, source).unused_folders()
    sizes = [(folder, files.get_folder_size(spark, folder)) for folder in folders]
    return spark.createDataFrame(sizes, "folder string, bytes bigint")
