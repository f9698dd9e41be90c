"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame from literal rows, such as column metadata. Safe to broadcast."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
