"""Profile table columns and keys. Long strings are compared without truncation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.frames import create_literal_df, union_all
from tallyard.operators.ordering import Lag, running_in_slices

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column.

    String columns also get an empty-string count and a maximum length. Each table is read once,
    and values from all tables are counted in a single shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        fields = list(enumerate(df.schema, len(column_metadata)))
        stack_args = ", ".join(
            f"{column_id}, {_encode_value_sql(field)}" for column_id, field in fields
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(fields)}, {stack_args}) AS (column, number, text)"
            )
        )
        column_metadata += [
            {
                "column": column_id,
                "table_name": table_name,
                "column_name": field.name,
                "is_text": isinstance(field.dataType, StringType),
            }
            for column_id, field in fields
        ]
    is_null = F.isnull("number") & F.isnull("text")
    occurrences = F.col("count")
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column", "number", "text")
        .count()
        .groupBy("column")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(is_null, occurrences)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(F.col("text") == "", occurrences)).alias("empty_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    profile_df = create_literal_df(stats_df.sparkSession, column_metadata).join(
        stats_df, "column", "left"
    )
    return profile_df.select(
        "table_name",
        "column_name",
        *[
            coalesce_zero(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ],
        F.when(F.col("is_text"), coalesce_zero("empty_count")).alias("empty_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _encode_value_sql(field: StructField) -> str:
    """Return SQL that encodes a value as a bigint where lossless, and as a string otherwise."""
    column = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return f"bigint({column}), string(NULL)"
    if isinstance(data_type, DateType):
        return f"bigint(unix_date({column})), string(NULL)"
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return f"bigint({column} * {10**data_type.scale}), string(NULL)"
    return f"bigint(NULL), string({column})"


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return ``non_null_count`` and ``distinct_estimate`` per column, shuffling only HLL sketches.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    stats_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'non_null_count', count(`{name}`), "
        f"'distinct_estimate', hll_sketch_estimate(hll_sketch_agg("
        f"nvl2(`{name}`, xxhash64(`{name}`), NULL), {SKETCH_PRECISION})))"
        for name in df.columns
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").select(F.inline("columns"))


def summarize_key_collisions(df: DataFrame, candidate_key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicates in the ``candidate_key`` columns."""
    group_size = F.col("count")
    return (
        df.groupBy(*candidate_key)
        .count()
        .agg(
            coalesce_zero(F.sum(group_size)).alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.count_if(group_size > 1).alias("colliding_groups"),
            coalesce_zero(F.sum(F.when(group_size > 1, group_size))).alias(
                "colliding_rows"
            ),
            coalesce_zero(F.max(group_size)).alias("largest_group"),
        )
    )


def find_key_gaps(keys_df: DataFrame) -> DataFrame:
    """Return ``gap_start, gap_end`` for each gap in a table's key sequence, starting from 1.

    ``keys_df`` has the columns ``table_name, key``. Keys are packed into 64-bit words before the
    shuffle, and only the runs of set bits are sorted.
    """
    words_df = keys_df.groupBy("table_name", F.expr("key & -64").alias("base")).agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")
    )
    starts_sql = (
        "filter(sequence(0, 63), i -> getbit(bits & ~shiftleft(bits, 1), i) = 1)"
    )
    ends_sql = "filter(sequence(0, 63), i -> getbit(bits & ~shiftrightunsigned(bits, 1), i) = 1)"
    runs_df = (
        words_df.withColumns(
            {
                "first": F.expr(f"if(bits = -1, array(0), {starts_sql})"),
                "last": F.expr(f"if(bits = -1, array(63), {ends_sql})"),
            }
        )
        .select("table_name", "base", F.inline(F.arrays_zip("first", "last")))
        .selectExpr("table_name", "base + first AS first", "base + last AS last")
    )
    runs_df = running_in_slices(runs_df, ["table_name"], ["first"], before=Lag("last"))
    gaps_df = runs_df.selectExpr(
        "table_name", "nvl(before, 0) + 1 AS gap_start", "first - 1 AS gap_end"
    )
    return gaps_df.filter("gap_start <= gap_end")
