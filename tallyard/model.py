"""Relational table definitions: the types and constraints that Parquet does not store."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter
from types import MappingProxyType

from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

# Default for optional mapping arguments. Unlike ``{}``, it cannot be mutated by accident.
EMPTY_MAPPING: Mapping = MappingProxyType({})


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``limit`` is the maximum string length in characters, ``parent`` is the table referenced by a
    foreign key, and ``default`` is the value used when the input omits the column.
    """

    name: str
    type: DataType
    required: bool = False
    limit: int | None = None
    parent: str | None = None
    default: object = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)

    @property
    def is_number(self) -> bool:
        return isinstance(self.type, NumericType)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key, which is generated at load time."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The fields an insert supplies (all but the primary key), in order."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key_columns(self) -> dict[str, str]:
        """Mapping of each primary or foreign key column to the table whose keys it holds."""
        return {self.key: self.name} | {
            field.name: field.parent for field in self.foreign_keys
        }

    @property
    def outward_keys(self) -> list[Field]:
        """The foreign keys that reference other tables."""
        return [field for field in self.foreign_keys if field.parent != self.name]

    @property
    def self_key(self) -> Field | None:
        """The self-referencing foreign key that makes this table a hierarchy, if any."""
        return next((field for field in self.fields if field.parent == self.name), None)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]


class Model:
    """A set of tables related by foreign keys. Iterates in declaration order."""

    def __init__(self, *tables: TableSpec) -> None:
        self._tables = {table.name: table for table in tables}
        for table, field in self.foreign_keys():
            if field.parent not in self._tables:
                raise ValueError(
                    f"{table.name}.{field.name} points at undeclared {field.parent}"
                )
            if field.parent == table.name and field != table.self_key:
                raise ValueError(
                    f"{table.name} points at itself through more than one column"
                )

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(self._tables.values())

    def __getitem__(self, name: str) -> TableSpec:
        return self._tables[name]

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def foreign_keys(self) -> list[tuple[TableSpec, Field]]:
        return [(table, field) for table in self for field in table.foreign_keys]

    def levels(self) -> list[list[TableSpec]]:
        """Group the tables into topological levels, with parents before their children."""
        sorter = TopologicalSorter(
            {t.name: [f.parent for f in t.outward_keys] for t in self}
        )
        sorter.prepare()
        levels = []
        while sorter.is_active():
            ready = sorter.get_ready()
            levels.append([table for table in self if table.name in ready])
            sorter.done(*ready)
        return levels
