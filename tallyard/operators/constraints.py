"""Validate typed rows against a table spec: defaults, nulls, lengths, ranges and keys.

Input columns may have wider types than the declared ones. The first column is the row id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.coercion import trimmed_length, overflows
from tallyard.model import Field, Model, TableSpec
from tallyard.operators.skew import skew_aware_join, materialize_for_stats


class Check(NamedTuple):
    """A constraint of a given ``kind``, and the condition under which a row violates it."""

    kind: str
    field: Field | None
    fails: Column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.field.name}" if self.field else self.kind


class ConstraintError(Exception):
    """Raised when a whole batch is rejected. ``counts`` has row counts per violated constraint."""

    def __init__(self, subject: str, counts: Mapping[str, int]) -> None:
        self.counts = dict(sorted(counts.items()))
        details = ", ".join(
            f"{name} ({row_count})" for name, row_count in self.counts.items()
        )
        super().__init__(f"{subject} was refused: {details}")


def required_checks(fields: Iterable[Field]) -> list[Check]:
    return [Check("required", f, F.isnull(f.name)) for f in fields if f.required]


def length_checks(fields: Iterable[Field]) -> list[Check]:
    return [
        Check("length", f, trimmed_length(f.name) > f.limit) for f in fields if f.limit
    ]


def range_checks(fields: Iterable[Field]) -> list[Check]:
    return [
        Check("range", f, overflows(F.col(f.name), f.type))
        for f in fields
        if f.is_number
    ]


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the declared columns missing from ``df`` with their defaults, preserving explicit nulls.

    Undeclared columns come first, followed by the declared ones in spec order.
    """
    existing_cols = df.columns
    defaults = {
        f.name: F.lit(f.default).cast(f.type)
        for f in spec.fields
        if f.name not in existing_cols
    }
    undeclared_cols = [column for column in existing_cols if column not in spec.columns]
    return df.withColumns(defaults).select(*undeclared_cols, *spec.columns)


def cast_to_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the declared columns, cast to their declared types. Assumes the values fit."""
    return df.selectExpr(
        [
            f"CAST(`{f.name}` AS {f.type.simpleString()}) AS `{f.name}`"
            for f in spec.fields
        ]
    )


def _find_check_failures(
    df: DataFrame,
    spec: TableSpec,
    checks: Sequence[Check],
    get_details: Callable[[Field], list[Column]] = lambda field: [],
) -> DataFrame:
    """Return one row per violation: row id, ``column_name``, key and ``get_details`` columns."""
    checks = checks or [Check("none", spec.fields[0], F.lit(False))]
    failures = [
        F.when(
            fails,
            F.struct(
                F.lit(field.name).alias("column_name"), spec.key, *get_details(field)
            ),
        )
        for _, field, fails in checks
    ]
    row_id_cols = [column for column in df.columns[:1] if column != spec.key]
    return df.select(*row_id_cols, F.inline(F.array_compact(F.array(*failures))))


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as null."""
    return _find_check_failures(df, spec, required_checks(spec.fields))


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find strings over their length limit, reporting the limit, actual length and full value."""

    def get_details(field: Field) -> list[Column]:
        return [
            F.lit(field.limit).cast("int").alias("declared_limit"),
            trimmed_length(field.name).alias("actual_length"),
            F.col(field.name).cast("string").alias("value"),
        ]

    return _find_check_failures(df, spec, length_checks(spec.fields), get_details)


def check_numeric_range(
    df: DataFrame, spec: TableSpec, value_type: str = "string"
) -> DataFrame:
    """Find numbers that overflow their declared type, reporting the value as ``value_type``."""

    def get_details(field: Field) -> list[Column]:
        return [F.col(field.name).cast(value_type).alias("value")]

    return _find_check_failures(df, spec, range_checks(spec.fields), get_details)


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate and null primary keys. ``versions`` counts the distinct records per key."""
    row_id_col, *other_cols = df.columns
    value_cols = [column for column in other_cols if column != spec.key]
    versions_df = df.groupBy(spec.key, *value_cols).agg(
        F.count("*").alias("_copies"), F.min(row_id_col).alias("_first")
    )
    violation = F.when(F.isnull(spec.key), "missing").when(
        F.sum("_copies") > 1, "repeated"
    )
    return (
        versions_df.groupBy(spec.key)
        .agg(
            violation.alias("problem"),
            F.sum("_copies").alias("row_count"),
            F.min("_first").alias(f"first_{row_id_col}"),
            F.count("*").alias("versions"),
        )
        .filter("problem IS NOT NULL")
    )


def check_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per SQL predicate it violates, identified by ``rule_name``.

    As with a SQL ``CHECK`` constraint, a predicate that evaluates to null passes.
    """
    violations = [F.when(~F.expr(predicate), name) for name, predicate in rules.items()]
    return df.withColumn("rule_name", F.explode(F.array(*violations))).filter(
        "rule_name IS NOT NULL"
    )


def add_membership_flag(
    df: DataFrame,
    column: str,
    keys_df: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``: whether ``column`` is in the distinct ``keys_df``, or null for a null key."""
    flagged_df = skew_aware_join(
        df, keys_df.toDF(column).withColumn(flag_col, F.lit(True)), column, like=like
    )
    return flagged_df.withColumn(
        flag_col, F.when(F.isnotnull(column), F.isnotnull(flag_col))
    )


def enforce_constraints(
    df: DataFrame, spec: TableSpec, model: Model, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``violations``, a sorted array of ``kind:column`` for each constraint a row violates.

    The kinds are ``required``, ``length``, ``range``, ``repeated`` (all rows with a duplicate key)
    and ``reference`` (a foreign key with no match in ``parents``). Missing columns are validated
    using their defaults.
    """
    duplicate_keys_df = materialize_for_stats(
        df.groupBy(spec.key).count().filter("count > 1").select(spec.key)
    )
    with_defaults_df = apply_defaults(df, spec)
    flagged_df = add_membership_flag(
        with_defaults_df, spec.key, duplicate_keys_df, "_repeated"
    )
    checks = [
        *required_checks(spec.fields),
        *length_checks(spec.fields),
        *range_checks(spec.fields),
        Check("repeated", spec.fields[0], F.col("_repeated")),
    ]
    for field in spec.foreign_keys:
        parent_keys_df = parents[field.parent].select(model[field.parent].key)
        flagged_df = add_membership_flag(
            flagged_df,
            field.name,
            parent_keys_df,
            f"_has_{field.name}",
            like=with_defaults_df,
        )
        checks.append(Check("reference", field, ~F.col(f"_has_{field.name}")))
    labels = [
        F.when(c.fails, c.label) for c in sorted(checks, key=lambda check: check.label)
    ]
    return flagged_df.select(
        *df.columns, F.array_compact(F.array(*labels)).alias("violations")
    )
