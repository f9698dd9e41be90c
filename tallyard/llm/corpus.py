"""Corpus table loading, column helpers and the shared word pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.skew import input_bytes
from tallyard.sources.tables import Source, open_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text is expensive to process, so tables below this size per core are repartitioned over all cores.
REPARTITION_BYTES_PER_CORE = 4 << 20


def read_corpus(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    docs = open_tables(spark, source)["documents"]
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if input_bytes(docs) < cores * REPARTITION_BYTES_PER_CORE
        else docs
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow special characters."""
    return F.col("`{}`".format(name.replace("`", "``")))


def pack_columns(columns: Sequence[str], without: Sequence[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with internal columns."""
    return F.struct(*(named(name) for name in columns if name.lower() not in without))
