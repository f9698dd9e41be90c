"""File utilities for any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

from posixpath import basename
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, without fetching the rest into Python."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new, uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/tallyard-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve_path(spark, path)
    _, destination = _resolve_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {new_path}")


# Paths of the folders allocated by this run, keyed by their unique names.
_owned_folders: dict[str, str] = {}


def allocate_folder(parent: str) -> str:
    """Allocate a unique path in ``parent`` for this run to write. A run may delete only such paths."""
    name = uuid4().hex
    return _owned_folders.setdefault(name, f"{parent}/{name}")


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this run got it from :func:`allocate_folder`; return True if so."""
    if owned_path := _owned_folders.pop(basename(folder), None):
        fs, hadoop_path = _resolve_path(spark, owned_path)
        fs.delete(hadoop_path, True)
    return owned_path is not None
