"""Denormalization, referential integrity checks and subsetting based on a model's foreign keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.model import Field, Model, TableSpec
from tallyard.operators.constraints import add_membership_flag
from tallyard.operators.frames import union_all
from tallyard.operators.graph import propagate_to_descendants, propagate_to_ancestors
from tallyard.operators.skew import is_small, skew_aware_join
from tallyard.session import run_in_parallel
from tallyard.sources.scratch import checkpoint

Frames = Mapping[str, DataFrame]


def denormalize(
    tables: Frames, model: Model, root: str, paths: Mapping[str, str]
) -> DataFrame:
    """Join columns from ancestor tables onto the ``root`` table.

    ``paths`` maps each output column to a path of foreign keys ending in a source column, as in
    ``{"city": "order_id.client_id.city"}``. Existing columns of the same name are replaced. Only
    tables on a path are read, the row count is preserved, and null or dangling keys yield nulls.

    Parents are denormalized first, so the large root table is joined once per direct foreign key
    rather than once per hop. Columns added by a join pass through every later shuffle, so parents
    are joined from narrowest to widest, followed by small parents that can be broadcast.
    """
    paths_by_fk = defaultdict(dict)
    for name, path in paths.items():
        column, _, remaining_path = path.partition(".")
        paths_by_fk[column][f"_{name}"] = remaining_path

    parents = {}
    for column, parent_paths in paths_by_fk.items():
        parent = model[model[root][column].parent]
        nested_paths = {
            name: path for name, path in parent_paths.items() if "." in path
        }
        selected_cols = [
            name if name in nested_paths else path
            for name, path in parent_paths.items()
        ]
        parent_df = denormalize(tables, model, parent.name, nested_paths).select(
            parent.key, *selected_cols
        )
        parents[column] = parent_df.toDF(column, *parent_paths)

    df = root_df = tables[root]
    for column in sorted(
        parents, key=lambda c: (is_small(parents[c]), _estimate_row_bytes(parents[c]))
    ):
        df = skew_aware_join(df, parents[column], column, like=root_df, bounded=True)
    added_cols = [
        name for parent_paths in paths_by_fk.values() for name in parent_paths
    ]
    df = df.select([f"`{column}`" for column in root_df.columns + added_cols])
    return df.drop(*paths).withColumnsRenamed({f"_{name}": name for name in paths})


def _estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the size of one row in bytes."""
    return sum(32 if dtype == "string" else 8 for _, dtype in df.dtypes)


def find_orphans(tables: Frames, model: Model, spec: TableSpec, fk: Field) -> DataFrame:
    """Return the primary key and ``fk`` of rows whose non-null ``fk`` matches no parent row."""
    child_df = tables[spec.name].select(spec.key, fk.name).filter(F.isnotnull(fk.name))
    return skew_aware_join(
        child_df, _select_parent_keys(tables, model, fk), fk.name, "left_anti"
    )


def find_unreferenced_parents(
    tables: Frames, model: Model, spec: TableSpec, fk: Field
) -> DataFrame:
    """Return the keys of parent rows that no row of ``spec`` references through ``fk``."""
    parent_key = model[fk.parent].key
    referenced_df = (
        tables[spec.name].select(F.col(fk.name).alias(parent_key)).distinct()
    )
    return (
        tables[fk.parent]
        .select(parent_key)
        .join(referenced_df, parent_key, "left_anti")
    )


def cascade_orphans(tables: Frames, model: Model) -> dict[str, DataFrame]:
    """Return, per table, the key and ``distance`` of rows to reject for referential integrity.

    Orphans have distance 0. Any other rejected row has its nearest rejected parent's distance + 1.
    """
    rejected: dict[str, DataFrame] = {}

    def add_rejected_rows(spec: TableSpec) -> None:
        keys_df = tables[spec.name].select(
            spec.key, *[fk.name for fk in spec.foreign_keys]
        )
        df = keys_df.withColumn("distance", F.lit(None).cast("int"))
        for fk in spec.foreign_keys:
            df = add_membership_flag(
                df, fk.name, _select_parent_keys(tables, model, fk), "_exists", keys_df
            )
            distances = ["distance", F.when(~F.col("_exists"), 0)]
            if fk != spec.self_key:
                rejected_parents_df = rejected[fk.parent].toDF(fk.name, "_above")
                df = skew_aware_join(df, rejected_parents_df, fk.name, like=keys_df)
                distances.append(F.col("_above") + 1)
            df = df.withColumn("distance", F.least(*distances)).drop(
                "_exists", "_above"
            )
        if spec.self_key:
            df = propagate_to_descendants(
                checkpoint(df), spec.key, spec.self_key.name, "distance"
            )
        df = df.filter("distance IS NOT NULL")
        rejected[spec.name] = checkpoint(df.select(spec.key, "distance"))

    for level in model.levels():
        run_in_parallel(tables[level[0].name].sparkSession, add_rejected_rows, level)
    return rejected


def extract_consistent_subset(
    tables: Frames, model: Model, root: str, seed_df: DataFrame
) -> Frames:
    """Return the ``seed_df`` rows of ``root``, their descendants, and all rows they reference."""
    owned_tables = _select_with_descendants(tables, model, root, seed_df)
    subset = {
        spec.name: owned_tables.get(spec.name, tables[spec.name].filter("false"))
        for spec in model
    }

    def add_referenced_rows(spec: TableSpec) -> None:
        # Skip a child's sole owner foreign key: the rows it references are already in the subset.
        referenced_dfs = [
            subset[child.name].select(F.col(fk.name).alias(spec.key))
            for child in model
            for fk in child.outward_keys
            if fk.parent == spec.name
            and _get_owner_foreign_keys(child, owned_tables) != [fk]
        ]
        if referenced_dfs or spec.self_key:
            keys_df = union_all(
                [subset[spec.name].select(spec.key), *referenced_dfs]
            ).distinct()
            if spec.self_key:
                keys_df = propagate_to_ancestors(
                    tables[spec.name], spec.key, spec.self_key.name, keys_df
                )
            subset[spec.name] = checkpoint(
                tables[spec.name].join(keys_df, spec.key, "left_semi")
            )

    for level in reversed(model.levels()):
        run_in_parallel(seed_df.sparkSession, add_referenced_rows, level)
    return subset


def _get_owner_foreign_keys(spec: TableSpec, owned_tables: Frames) -> list[Field]:
    return [fk for fk in spec.outward_keys if fk.parent in owned_tables]


def _select_with_descendants(
    tables: Frames, model: Model, root: str, seed_df: DataFrame
) -> Frames:
    """Return the ``seed_df`` rows and their descendants, keyed by table name."""
    owned_tables = {root: checkpoint(seed_df)}

    def add_children(spec: TableSpec) -> None:
        child_dfs = [
            skew_aware_join(
                tables[spec.name],
                _select_parent_keys(owned_tables, model, fk),
                fk.name,
                "left_semi",
            )
            for fk in _get_owner_foreign_keys(spec, owned_tables)
        ]
        df = union_all(child_dfs)
        owned_tables[spec.name] = checkpoint(
            df.distinct() if len(child_dfs) > 1 else df
        )

    for level in model.levels():
        run_in_parallel(
            seed_df.sparkSession,
            add_children,
            [s for s in level if _get_owner_foreign_keys(s, owned_tables)],
        )
    return owned_tables


def _select_parent_keys(tables: Frames, model: Model, fk: Field) -> DataFrame:
    """Select the primary key of the table that ``fk`` references, aliased to ``fk.name``."""
    return tables[fk.parent].select(F.col(model[fk.parent].key).alias(fk.name))
