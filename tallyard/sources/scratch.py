"""Materialize intermediate results so that they survive executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import files

# Spark's default size estimate for a relation without statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1

# About half the size of the default encoding; row groups can be skipped or read independently.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 7,
    "parquet.writer.version": "v2",
    "parquet.block.size": 8 * 1024 * 1024,
}

_run_folders: dict[str, str] = {}
_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_or_create_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, creating it on first use."""
    sc = spark.sparkContext
    app_id = sc.applicationId
    with _lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = files.create_temporary_folder(
                spark, _get_scratch_root(spark)
            )
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(_run_folders[app_id])
        return _run_folders[app_id]


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and row order."""
    spark = rows.sparkSession
    _get_or_create_run_folder(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() <= UNKNOWN_SIZE_BYTES:
        return checkpointed_df
    # Reset the size estimate: a checkpoint inherits it, and joins multiply estimates. In a loop, its
    # digit count would double on every iteration, until planning takes longer than execution.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def stage(
    rows: DataFrame, partition_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    Prefer this to :func:`checkpoint` for wide rows when downstream steps read only a subset.
    ``compact`` trades a little extra time for smaller files.
    """
    folder = allocate_scratch_folder(rows.sparkSession, "stage")
    options = COMPACT_PARQUET_OPTIONS if compact else {}
    rows.write.options(**options).parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
