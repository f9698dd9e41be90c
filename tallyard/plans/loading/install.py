"""Load a script into a catalog database that can be queried without this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.model import EMPTY_MAPPING
from tallyard.operators.frames import union_all
from tallyard.plans.loading.loader import load_script
from tallyard.schema import SALES
from tallyard.sources.catalog import list_tables, register_database, describe_table
from tallyard.sources.database import Database
from tallyard.sources.script import read_script
from tallyard.sources.tables import Source


def install_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str = "trade",
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Load a script, replace the catalog database ``name`` and return a summary of each table.

    Tables are registered under the names used in the script, which ``aliases`` maps to the declared
    names. The quarantine table stays in the target and is not registered. The target's previous
    tables are retired only after the new ones are registered. ``file_rows`` is the row count an
    external tool gets by reading all files under a table's location.
    """
    database = Database(spark, target)
    previous_files = list(database.files.values())
    load_script(read_script(spark, source), database, aliases=aliases)
    script_names = {declared: alias for alias, declared in aliases.items()}
    register_database(
        database, name, {script_names.get(table, table): table for table in SALES.names}
    )
    for table_files in previous_files:
        if table_files not in database.files.values():
            database.retire(table_files)

    def summarize_table(table: str) -> DataFrame:
        table_df = spark.table(f"`{name}`.`{table}`")
        location = describe_table(spark, name, table)["Location"]
        parquet_df = spark.read.schema(table_df.schema).parquet(
            location, recursiveFileLookup=True
        )
        return table_df.agg(
            F.lit(table.lower()).alias("table_name"),
            F.lit(table_df.columns).alias("column_names"),
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum(table_df.columns[0])).alias("key_sum"),
            parquet_df.agg(F.count("*")).scalar().alias("file_rows"),
        )

    return union_all(map(summarize_table, list_tables(spark, name)))
