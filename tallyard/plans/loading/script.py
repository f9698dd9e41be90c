"""Jobs that read an insert script from the ``dump_line`` table or a folder of text files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.model import EMPTY_MAPPING
from tallyard.operators.frames import create_literal_df, union_all
from tallyard.operators.ordering import assign_identity
from tallyard.plans.loading.loader import (
    INSERTS_READ,
    QUARANTINE,
    KeyedScript,
    ScriptRefused,
    declared_table,
    load_script,
)
from tallyard.plans.loading.refresh import replace_database
from tallyard.plans.reports.sales import sales_summary
from tallyard.schema import SALES
from tallyard.sources.database import Database
from tallyard.sources.script import find_inserts, read_script, with_values
from tallyard.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

QUARANTINE_COUNTS = "quarantine_counts"


def parse_insert_script(spark: SparkSession, source: Source) -> DataFrame:
    """Parse a script into one row per insert, with its table and values, without executing it.

    DDL, comments and blank lines are skipped. ``vals`` is null where ``well_formed`` is false.
    """
    return with_values(find_inserts(read_script(spark, source))).select(
        "line_id",
        "file_name",
        "table_name",
        F.isnotnull("vals").alias("well_formed"),
        "vals",
    )


def assign_identity_keys(
    spark: SparkSession, source: Source, aliases: Mapping[str, str] = EMPTY_MAPPING
) -> DataFrame:
    """Assign each insert a sequential identity key, starting at 1 for each table.

    Invalid and duplicate inserts also consume a key, because foreign keys reference parent rows by
    insert position. ``aliases`` maps the script's table names to the declared names, which are used
    in the output.
    """
    table_col = declared_table(SALES, aliases).alias("table_name")
    inserts_df = find_inserts(read_script(spark, source)).select("line_id", table_col)
    inserts_df = inserts_df.filter("table_name IS NOT NULL")
    return assign_identity(inserts_df, ["line_id"], within="table_name").rows


def rebuild_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Rebuild the entire database from a script, quarantining inserts that violate a constraint.

    Returns each table's counts of inserts read, accepted and rejected, and its sum of written keys.
    ``aliases`` maps the script's table names to the declared names where they differ.
    """
    database = Database(spark, target)
    load_script(read_script(spark, source), database, aliases=aliases)
    read_counts = [
        {"table_name": t, "inserts_read": n}
        for t, n in database.notes[INSERTS_READ].items()
    ]
    return (
        create_literal_df(spark, read_counts)
        .join(_summarize_written_keys(database), "table_name")
        .selectExpr(
            "table_name",
            "inserts_read",
            "row_count AS accepted",
            "inserts_read - row_count AS rejected",
            "key_sum",
        )
    )


def quarantine_rejected_inserts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Validate a script without loading it and return each rejection's location, key and reason.

    Writes ``quarantine``, which keeps each line's text for correction, and ``quarantine_counts``
    per table and reason. The reason is the first match among ``unknown_table``, ``malformed``,
    ``arity``, ``type``, ``required``, ``length``, ``missing_parent`` and ``rejected_parent``.
    """
    script = KeyedScript(read_script(spark, source), aliases=aliases)
    report_db = Database(spark, target)
    quarantine_files = report_db.write(QUARANTINE, script.quarantine())
    counts = report_db.read(quarantine_files).groupBy("table_name", "reason")
    counts = report_db.write(
        QUARANTINE_COUNTS, counts.agg(F.count("*").alias("inserts"))
    )
    report_db.commit({QUARANTINE: quarantine_files, QUARANTINE_COUNTS: counts})
    return report_db[QUARANTINE].drop("line_text")


def resume_database_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    stop_after: str = "sales_order",
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Load a script in two runs and return the order lines written by the second run.

    The first run stops after ``stop_after``. The second resumes using only the state persisted in
    the target, exactly like a restart after a crash, and leaves completed tables untouched.
    """
    database = Database(spark, target)
    load_script(
        read_script(spark, source), database, aliases=aliases, stop_after=stop_after
    )
    reopened_db = Database(spark, database.folder)
    load_script(read_script(spark, source), reopened_db, aliases=aliases)
    return reopened_db["order_line"]


def strict_load_or_abort(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    aliases: Mapping[str, str] = EMPTY_MAPPING,
    raise_if_refused: bool = False,
) -> DataFrame:
    """Replace the database from a script only if every insert passes validation.

    An empty target is first initialized from ``source``, if it contains all the declared tables.
    Returns, for each table, the invalid insert count, the first invalid line, whether the script
    was ``published`` and the target's current row count. If the script is rejected, the error types
    are logged, or raised as :class:`ScriptRefused` when ``raise_if_refused`` is set.
    """
    database = Database(spark, target)
    source_tables = open_tables(spark, source)
    if not database.version and all(name in source_tables for name in SALES.names):
        replace_database(source_tables, database)
    errors = []
    try:
        load_script(read_script(spark, source), database, aliases=aliases, strict=True)
    except ScriptRefused as exc:
        if raise_if_refused:
            raise
        log.warning("%s", exc)
        errors = exc.faults

    def summarize_errors(name: str) -> dict:
        table_errors = [error for error in errors if error.table_name == name]
        return {
            "table_name": name,
            "faulty_inserts": sum(error.inserts for error in table_errors),
            "first_faulty_line": min(
                (error.first_line for error in table_errors), default=None
            ),
        }

    error_summary_df = create_literal_df(
        spark, [summarize_errors(name) for name in SALES.names]
    )
    return error_summary_df.join(
        _summarize_written_keys(database), "table_name"
    ).select(
        "table_name",
        "faulty_inserts",
        F.col("first_faulty_line").cast("bigint"),
        F.lit(not errors).alias("published"),
        F.col("row_count").alias("target_rows"),
    )


def script_to_sales_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    aliases: Mapping[str, str] = EMPTY_MAPPING,
) -> DataFrame:
    """Load a script, then write and return its sales by category and year as ``sales_report``."""
    database = Database(spark, target)
    load_script(read_script(spark, source), database, aliases=aliases)
    return database.publish({"sales_report": sales_summary(spark, database)})[
        "sales_report"
    ]


def _summarize_written_keys(database: Database) -> DataFrame:
    """Return ``row_count`` and ``key_sum`` (null on bigint overflow) for each declared table."""
    names_df = create_literal_df(
        database.spark, [{"table_name": name} for name in SALES.names]
    )
    key_dfs = [
        database[spec.name].select(F.lit(spec.name), spec.key).toDF("table_name", "key")
        for spec in SALES
        if spec.name in database
    ]
    return (
        union_all([names_df.withColumn("key", F.lit(None).cast("bigint")), *key_dfs])
        .groupBy("table_name")
        .agg(
            F.count("key").alias("row_count"),
            F.try_sum(coalesce_zero("key")).alias("key_sum"),
        )
    )
