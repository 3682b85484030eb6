"""Table definitions: columns, format, partitioning, bucketing and other metadata."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import DataType, StructField, StructType


class ColumnError(ValueError):
    """Raised when a column change is invalid for the table's layout."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Layout:
    """A table definition. ``provider=None`` uses the catalog's default. Only external tables have a ``location``."""

    columns: StructType
    provider: str | None = "parquet"
    partitioned_by: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    n_buckets: int = 0
    bucketed_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    location: str | None = None

    def to_sql(self) -> str:
        """Return the DDL that follows the table name in a ``CREATE TABLE`` statement."""
        clauses = [
            f"({self.columns.toDDL()})",
            self.provider and f"USING {self.provider}",
            self.options and f"OPTIONS ({format_properties(self.options)})",
            self.partitioned_by
            and f"PARTITIONED BY ({_format_identifiers(self.partitioned_by)})",
            self.bucketed_by
            and f"CLUSTERED BY ({_format_identifiers(self.bucketed_by)})",
            self.sorted_by and f"SORTED BY ({_format_identifiers(self.sorted_by)})",
            self.n_buckets and f"INTO {self.n_buckets} BUCKETS",
            self.location and f"LOCATION {quote_literal(self.location)}",
            self.comment and f"COMMENT {quote_literal(self.comment)}",
            self.properties and f"TBLPROPERTIES ({format_properties(self.properties)})",
        ]
        return " ".join(filter(None, clauses))

    def column_named(self, name: str) -> str:
        """Resolve a column name case-insensitively and return it as defined in the table."""
        for column in self.columns.names:
            if column.lower() == name.lower():
                return column
        raise ColumnError(f"There is no column {name}")

    def require_free(self, name: str) -> None:
        if name.lower() in map(str.lower, self.columns.names):
            raise ColumnError(f"There already is a column {name}")

    def without_column(self, name: str) -> Layout:
        name = self.column_named(name)
        if name in (*self.partitioned_by, *self.bucketed_by, *self.sorted_by):
            raise ColumnError(f"The table is partitioned or bucketed by {name}")
        if len(self.columns) - len(self.partitioned_by) == 1:
            raise ColumnError(f"{name} is the table's last data column")
        return replace(
            self,
            columns=StructType(
                [column for column in self.columns if column.name != name]
            ),
        )

    def with_column_retyped(self, name: str, data_type: DataType) -> Layout:
        old_field = self.columns[self.column_named(name)]
        new_field = StructField(
            old_field.name, data_type, old_field.nullable, old_field.metadata
        )
        return replace(
            self,
            columns=StructType(
                [
                    new_field if column == old_field else column
                    for column in self.columns
                ]
            ),
        )

    def with_column_renamed(self, old_name: str, new_name: str) -> Layout:
        old_name = self.column_named(old_name)
        self.require_free(new_name)

        def apply_rename(names: Iterable[str]) -> tuple[str, ...]:
            return tuple(new_name if name == old_name else name for name in names)

        columns = [
            StructField(name, column.dataType, column.nullable, column.metadata)
            for name, column in zip(apply_rename(self.columns.names), self.columns)
        ]
        return replace(
            self,
            columns=StructType(columns),
            partitioned_by=apply_rename(self.partitioned_by),
            bucketed_by=apply_rename(self.bucketed_by),
            sorted_by=apply_rename(self.sorted_by),
        )


def _format_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )
