"""A folder of Parquet tables with atomic multi-table commits.

Spark cannot overwrite several tables atomically, and an interrupted overwrite destroys the
existing rows. So every write goes to a new folder under ``data/``, and a small versioned manifest
maps each table to its folders. Readers use the latest manifest: they never see a partially
written table, and a table missing from the manifest is considered dropped.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from posixpath import basename, dirname
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.model import EMPTY_MAPPING
from tallyard.operators.changes import upsert_latest
from tallyard.operators.frames import union_all
from tallyard.operators.membership import cluster_by_key
from tallyard.session import run_in_parallel
from tallyard.sources import files
from tallyard.sources.scratch import COMPACT_PARQUET_OPTIONS, allocate_scratch_folder

# The folder name under which Spark writes the rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

REPLACED = "_replaced"

# An append compacts a table's small folders once this many have accumulated.
MAX_SMALL_FOLDERS = 32
SMALL_BYTES = 128 * 1024 * 1024

# Upsert deltas are compacted once they reach both SMALL_BYTES and this fraction of the base table.
FOLD_SHARE = 0.25


@dataclass(frozen=True)
class TableFiles:
    """A table's data folders, relative to its database, and their sizes. ``a + b`` appends.

    ``recent`` folders hold upsert deltas: reads keep the latest row per ``key`` by ``order_by``.
    """

    schema: dict
    folders: dict[str, int]
    partition_by: str | None = None
    format: str = "parquet"
    recent: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    order_by: list[str] = field(default_factory=list)

    @classmethod
    def empty(cls, schema_ddl: str) -> TableFiles:
        """Create an empty table from a DDL schema such as ``"day date, orders bigint"``."""
        return cls(StructType.fromDDL(schema_ddl).jsonValue(), {})

    def __add__(self, other: TableFiles) -> TableFiles:
        return replace(self, folders=self.folders | other.folders)

    def only(self, partitions: Collection[int | None]) -> TableFiles:
        """Return the subset of the table with the given partition values."""
        names = {
            f"{self.partition_by}={NULL_PARTITION if p is None else p}"
            for p in partitions
        }
        return self.part(
            [folder for folder in self.folders if basename(folder) in names]
        )

    def without(self, partitions: Collection[int | None]) -> TableFiles:
        return self.part(self.folders.keys() - self.only(partitions).folders)

    def part(self, folders: Collection[str]) -> TableFiles:
        return replace(
            self, folders={folder: self.folders[folder] for folder in sorted(folders)}
        )


class Database(Mapping[str, DataFrame]):
    """The tables published in ``folder``, keyed by name. Supports one writer at a time.

    :meth:`write`, :meth:`append` and :meth:`upsert` return the files of a table's next version.
    Readers do not see them until :meth:`commit`, so several tables can be updated atomically.
    ``notes`` are small JSON metadata values committed along with the tables.

    Without a folder, the database uses scratch storage and is deleted when the application exits. A
    non-default ``branch`` holds work in progress that readers do not see. With ``compact``, tables
    use a more space-efficient encoding that older Parquet readers may not support.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        branch: str = "published",
        compact: bool = False,
    ):
        self.spark, self.compact = spark, compact
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else allocate_scratch_folder(spark, "database")
        )
        self.files: dict[str, TableFiles] = {}
        self.notes: dict = {}
        self.version = 0
        self._manifests = f"{self.folder}/manifests/{branch}"
        self._lock = Lock()
        if latest_name := files.find_last_name(spark, f"{self._manifests}/*.json"):
            manifest = json.loads(
                files.read_text(spark, f"{self._manifests}/{latest_name}")
            )
            self.files = {
                name: TableFiles(**entry) for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]
            self.version = int(latest_name.removesuffix(".json"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.files[name])

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def paths(self, table: TableFiles) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in table.folders | table.recent]

    def read(self, table: TableFiles) -> DataFrame:
        if table.recent:
            base = replace(table, recent={})
            deltas = TableFiles(table.schema, table.recent)
            return upsert_latest(
                self.read(base), self.read(deltas), table.key, table.order_by
            )
        schema = StructType.fromJson(table.schema)
        paths = self.paths(table)
        if not paths:
            return self.spark.range(0).select().to(schema.toNullable())
        if not table.partition_by:
            return self.spark.read.load(paths, format=table.format, schema=schema)
        return union_all(
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in groupby(sorted(paths), key=dirname)
        ).select(schema.names)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Write ``df`` as the table's full contents.

        ``partition_by`` names a low-cardinality integer column, such as a year.
        """
        folder = self._new_folder(name)
        path = f"{self.folder}/{folder}"
        options = COMPACT_PARQUET_OPTIONS if self.compact else {}
        df.write.options(**options).parquet(path, partitionBy=partition_by)
        folders = [folder]
        if partition_by:
            entries = files.list_names(self.spark, path)
            folders = [
                f"{folder}/{e}" for e in entries if e.startswith(f"{partition_by}=")
            ]
        return TableFiles(df.schema.jsonValue(), self._sizes(folders), partition_by)

    def write_text(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> TableFiles:
        """Write a single-column table as one UTF-8 text file per partition."""
        folder = self._new_folder(name)
        df.write.option("maxRecordsPerFile", 0).text(
            f"{self.folder}/{folder}", compression
        )
        return TableFiles(df.schema.jsonValue(), self._sizes([folder]), format="text")

    def append(self, name: str, df: DataFrame) -> TableFiles:
        """Append ``df`` to the table, creating the table if it does not exist."""
        if name not in self:
            return self.write(name, df)
        return self._appended(name, self.files[name], df)

    def upsert(
        self, name: str, df: DataFrame, key: str, order_by: Sequence[str]
    ) -> TableFiles:
        """Upsert ``df`` into the table, keeping the latest row per ``key`` by ``order_by``.

        Updates are spread across a table, so rewriting the affected files would rewrite all of it.
        Instead, ``df`` is stored as a delta and merged on read until the deltas are large enough
        to justify compaction.
        """
        table = self.files[name]
        deltas = self._appended(
            name, TableFiles(table.schema, table.recent), df
        ).folders
        table = replace(table, recent=deltas, key=key, order_by=list(order_by))
        if sum(deltas.values()) < max(
            SMALL_BYTES, FOLD_SHARE * sum(table.folders.values())
        ):
            return table
        return self.write(
            name, cluster_by_key(self.read(table), key), table.partition_by
        )

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] = EMPTY_MAPPING,
    ) -> dict[str, TableFiles]:
        """:meth:`write` several tables in parallel."""

        def write_table(name: str) -> TableFiles:
            return self.write(name, tables[name], partition_by.get(name))

        return dict(zip(tables, run_in_parallel(self.spark, write_table, tables)))

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """:meth:`append` to several tables in parallel."""
        appended = run_in_parallel(
            self.spark, lambda item: self.append(*item), tables.items()
        )
        return dict(zip(tables, appended))

    def commit(
        self,
        tables: Mapping[str, TableFiles],
        notes: Mapping = EMPTY_MAPPING,
        drop_others: bool = False,
    ) -> None:
        """Atomically commit the given tables and notes as a new version."""
        with self._lock:
            tables = {**({} if drop_others else self.files), **tables}
            notes = {**({} if drop_others else self.notes), **notes}
            manifest = {
                "tables": {name: asdict(t) for name, t in tables.items()},
                "notes": notes,
            }
            path = f"{self._manifests}/{self.version + 1:010d}.json"
            files.create_text_file(self.spark, path, json.dumps(manifest))
            self.version, self.files, self.notes = self.version + 1, tables, notes

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] = EMPTY_MAPPING,
        drop_others: bool = False,
    ) -> Database:
        """Write and commit tables, replacing existing tables with the same names."""
        self.commit(self.write_all(tables, partition_by), drop_others=drop_others)
        return self

    def retire(self, table: TableFiles) -> None:
        """Remove a replaced table from ``data/`` to hide it from tools that ignore the manifest.

        Folders written by this run are deleted. All others are moved to ``_replaced/``.
        """
        for folder, path in zip(table.folders | table.recent, self.paths(table)):
            if not files.remove_if_owned(self.spark, path) and files.exists(
                self.spark, path
            ):
                files.move(self.spark, path, f"{self.folder}/{REPLACED}/{folder}")

    def unused_folders(self) -> list[str]:
        """List the data folders that no current table references, for the storage retention job.

        They are left in place because a reader of an older version may still need them. Call this
        only when no write is in progress: uncommitted folders are also reported as unused.
        """
        spark = self.spark
        data_root = f"{self.folder}/data"
        referenced_paths = {
            path
            for branch in files.list_names(spark, f"{self.folder}/manifests")
            for table in Database(spark, self.folder, branch).files.values()
            for path in self.paths(table)
        }
        referenced_parents = set(map(dirname, referenced_paths))

        def find_unused(folder: str) -> Iterator[str]:
            for name in files.list_names(spark, folder):
                path = f"{folder}/{name}"
                if folder == data_root or path in referenced_parents:
                    yield from find_unused(path)
                elif path not in referenced_paths and not name.startswith("_"):
                    yield path

        replaced_root = f"{self.folder}/{REPLACED}"
        return [
            *find_unused(data_root),
            *([replaced_root] if files.exists(spark, replaced_root) else []),
        ]

    def _new_folder(self, name: str) -> str:
        return files.allocate_folder(f"{self.folder}/data/{name}").removeprefix(
            f"{self.folder}/"
        )

    def _sizes(self, folders: Sequence[str]) -> dict[str, int]:
        return {
            f: files.get_folder_size(self.spark, f"{self.folder}/{f}") for f in folders
        }

    def _appended(self, name: str, table: TableFiles, df: DataFrame) -> TableFiles:
        """Append ``df``, periodically compacting so that small files do not accumulate."""
        small_folders = {
            folder: size for folder, size in table.folders.items() if size < SMALL_BYTES
        }
        if len(small_folders) >= MAX_SMALL_FOLDERS:
            existing_df = self.read(
                TableFiles(table.schema, small_folders, table.partition_by)
            )
            df = existing_df.unionByName(df).hint("rebalance")
            table = table.part(table.folders.keys() - small_folders)
        return table + self.write(name, df, table.partition_by)
