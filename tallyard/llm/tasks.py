"""Run numpy and Arrow code inside Spark tasks, on size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tallyard
from tallyard.llm.corpus import named
from tallyard.sources import files
from tallyard.sources.scratch import allocate_scratch_folder

SLICE_BYTES = 4 << 20

# Spark's default 64 MB batch is copied several times, and every copy uses off-heap memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

Batches = Iterable[pa.RecordBatch]


@cache
def ship_library(context: SparkContext) -> None:
    """Make this library importable on executors, unless it was already loaded from an archive."""
    package_dir = Path(tallyard.__file__).parent
    if package_dir.is_dir():
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        spark = SparkSession.active()
        path = allocate_scratch_folder(spark, "library") + ".zip"
        files.create_file(spark, path, buffer.getvalue())
        context.addPyFile(path)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``mapInArrow``, using small batches unless the session configures a batch size."""
    spark = df.sparkSession
    ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def extend_schema(df: DataFrame, keep: Sequence[str], added_ddl: str) -> StructType:
    """Return the schema of the ``keep`` columns of ``df``, followed by the ``added_ddl`` fields."""
    return StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(added_ddl).fields
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    max_rows: int = 10_000,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``added_ddl`` columns derived from ``text``.

    ``func`` receives a batch of texts, with nulls replaced by empty strings, and returns one array
    per added column. An added column replaces a ``keep`` column of the same name.
    """
    added_cols = StructType.fromDDL(added_ddl).names
    keep = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_cols
    ]

    # Alias the passthrough columns to avoid name collisions and the need for quoting.
    aliases = [f"kept{i}" for i in range(len(keep))]
    aliased_df = df.select(*map(named, keep), F.col("text").cast("string")).toDF(
        *aliases, "text"
    )

    def process_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches, max_rows):
            passthrough = (
                batch["text" if name == "text" else alias]
                for name, alias in zip(keep, aliases)
            )
            yield pa.record_batch([*passthrough, *func(texts)], aliases + added_cols)

    input_df = aliased_df.drop(
        *(alias for name, alias in zip(keep, aliases) if name == "text")
    )
    return map_batches(
        input_df, process_batches, extend_schema(aliased_df, aliases, added_ddl)
    ).toDF(*keep, *added_cols)


def iter_text_slices(
    batches: Batches, max_rows: int = 10_000
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(slice, texts)`` with up to ``SLICE_BYTES`` of ``text``, or one oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for batch_slice in slice_by_size(batch, sizes, max_rows):
            yield batch_slice, batch_slice["text"].fill_null("").cast(pa.string())
    release_memory()


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, max_rows: int = 10_000
) -> Batches:
    """Yield slices whose ``sizes`` total at most ``SLICE_BYTES``, or a single oversized row."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(batch):
        num_rows = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1 - start
        )
        batch_slice = batch.slice(start, min(max(num_rows, 1), max_rows))
        yield batch_slice
        start += len(batch_slice)


def release_memory() -> None:
    """Release unused Arrow memory, which allocators would otherwise retain in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and each text's offsets into it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array with element ``i`` as ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
