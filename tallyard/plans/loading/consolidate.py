"""Merge a second database, delivered as an insert script, into the existing database."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.model import EMPTY_MAPPING, TableSpec
from tallyard.operators.frames import union_all
from tallyard.operators.membership import KeySet
from tallyard.plans.loading.loader import KeyedScript
from tallyard.plans.loading.queue import last_key_metadata_name, get_last_assigned_key
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.scratch import stage
from tallyard.sources.script import read_script
from tallyard.sources.tables import Source, Tables, open_tables

KEY_MAP = "consolidated_keys"
REFUSED = "consolidation_quarantine"


def consolidate_databases(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Append a script's rows to the database with remapped keys and return the keys of all rows.

    Each table's primary keys, and the foreign keys that reference them, are shifted by the same
    offset, past every assigned or referenced key. This preserves relationships and prevents
    orphaned rows from matching a new parent. Tables missing from the target are initialized from
    the source. The rows, ``consolidated_keys`` and ``consolidation_quarantine`` are committed
    atomically, and the same script is never appended twice.

    ``script_key`` is null for rows that did not come from this script.
    """
    database = Database(spark, target)
    script = KeyedScript(read_script(spark, source), aliases=aliases)
    script_id = script.fingerprint(sorted(aliases.items()))
    if script_id not in database.notes:
        _append_script(
            script, script_id, database, ChainMap(database, open_tables(spark, source))
        )

    keys_df = union_all(
        database[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_key"),
            F.array([f.name for f in spec.foreign_keys])
            .cast("array<bigint>")
            .alias("parent_keys"),
        )
        for spec in SALES
    )
    key_map_df = database[KEY_MAP].filter(F.col("script_id") == script_id)
    joined_df = keys_df.join(key_map_df, ["table_name", "row_key"], "left")
    return joined_df.select("table_name", "row_key", "script_key", "parent_keys")


def _get_key_offsets(tables: Tables, database: Database) -> dict[str, int]:
    """Return the highest stored, referenced or previously assigned key for each table."""

    def unpivot_keys(spec: TableSpec) -> DataFrame:
        pairs = (
            expr
            for c, table in spec.key_columns.items()
            for expr in (F.lit(table), F.col(c))
        )
        keys_df = tables[spec.name].select(
            F.stack(F.lit(len(spec.key_columns)), *pairs)
        )
        return keys_df.toDF("table_name", "key")

    max_keys = dict(
        union_all(map(unpivot_keys, SALES)).groupBy("table_name").max("key").collect()
    )
    return {
        name: max(max_keys.get(name) or 0, get_last_assigned_key(database, name))
        for name in SALES.names
    }


def _append_script(
    script: KeyedScript, script_id: str, database: Database, existing_tables: Tables
) -> None:
    offsets = _get_key_offsets(existing_tables, database)
    quarantine_df = stage(script.quarantine())
    rejected_ids = KeySet(quarantine_df.select("line_id"), "line_id")
    script_id_col = F.lit(script_id)
    to_append = {REFUSED: quarantine_df.withColumn("script_id", script_id_col)}
    key_map_dfs = []
    for spec in SALES:
        shifted_keys = {
            column: F.col(column) + offsets[t] for column, t in spec.key_columns.items()
        }
        df = script.accepted(spec, rejected_ids).withColumns(shifted_keys)
        table_exists = spec.name in database
        to_append[spec.name] = (
            df if table_exists else existing_tables[spec.name].unionByName(df)
        )
        key = F.col(spec.key)
        key_map_df = df.select(
            script_id_col, F.lit(spec.name), key - offsets[spec.name], key
        )
        key_map_dfs.append(
            key_map_df.toDF("script_id", "table_name", "script_key", "row_key")
        )
    key_watermarks = {
        last_key_metadata_name(name): offsets[name] + script.counts[name]
        for name in SALES.names
    }
    table_files = database.append_all({**to_append, KEY_MAP: union_all(key_map_dfs)})
    database.commit(table_files, {script_id: offsets, **key_watermarks})
