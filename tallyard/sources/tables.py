"""Load a job's input tables from any supported source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyard.schema import RAW_INPUTS, SALES, SMALLINT
from tallyard.sources import files
from tallyard.sources.database import Database

Tables = Mapping[str, DataFrame]
Source = str | Tables


class ParquetFolder(Tables):
    """A folder with one ``<table>.parquet`` file or subfolder per table.

    Known tables are read with their declared schema, and numeric overflow fails the job. Other
    tables use the schema stored in their files, as do all tables when ``as_stored`` is set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, as_stored: bool = False
    ) -> None:
        self.spark, self.as_stored = spark, as_stored
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not files.exists(self.spark, path):
            raise KeyError(f"No table {name} in {self.folder}")
        if name not in SALES.names:
            return self.spark.read.load(
                path, format="parquet", schema=RAW_INPUTS.get(name)
            )
        schema = (
            self.spark.read.parquet(path).schema
            if self.as_stored
            else SALES[name].schema
        )
        # Read smallint columns as bigint: the Parquet reader would silently wrap larger values.
        smallint_columns = [
            field.name for field in schema if field.dataType == SMALLINT
        ]
        widened_fields = [
            StructField(f.name, LongType()) if f.name in smallint_columns else f
            for f in schema
        ]
        df = self.spark.read.load(
            path, format="parquet", schema=StructType(widened_fields)
        )
        if self.as_stored or not smallint_columns:
            return df
        return df.withColumns(
            {column: _cast_to_smallint(name, column) for column in smallint_columns}
        )

    def __iter__(self) -> Iterator[str]:
        entries = files.list_names(self.spark, self.folder)
        return (
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


def _cast_to_smallint(table: str, column: str) -> Column:
    error_expr = (
        f"raise_error('{table}.{column} does not fit a smallint: ' || {column})"
    )
    return F.expr(
        f"if({column} NOT BETWEEN -32768 AND 32767, {error_expr}, smallint({column}))"
    )


def open_tables(spark: SparkSession, source: Source, as_stored: bool = False) -> Tables:
    """Return the tables in a Parquet folder, a published database or a mapping of DataFrames."""
    if isinstance(source, Mapping):
        return source
    database = Database(spark, source)
    return database if database.version else ParquetFolder(spark, source, as_stored)


def create_views(spark: SparkSession, source: Source) -> None:
    """Register every table of ``source`` as a temporary view, for use in ``spark.sql``."""
    for name, df in open_tables(spark, source).items():
        df.createOrReplaceTempView(name)
