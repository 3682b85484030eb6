"""Handles for catalog schemas and tables."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from urllib import parse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableguard.plans.scratch import new_scratch_path
from tableguard.warehouse.layout import Layout, quote_literal, format_properties, quote

SESSION_CATALOG = "spark_catalog"
IDENTIFIER = r"(?:`(?:[^`]|``)++`|\w++)"
QUALIFIED_NAME = rf"{IDENTIFIER}(?:\s*\.\s*{IDENTIFIER})*+"

# Spark's built-in file formats. The catalog stores the full definition of these tables, so they can be recreated.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")

# Prefix for this library's internal table properties ("marks"), which are excluded from a table's layout.
_PROPERTY_PREFIX = "tableguard."

Clock = Callable[[], datetime]


class TableError(RuntimeError):
    """Raised when a table is missing, has an invalid name or is of a type that cannot be modified safely."""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def unquote(identifier: str) -> str:
    return (
        identifier[1:-1].replace("``", "`")
        if identifier.startswith("`")
        else identifier
    )


def parse_identifiers(text: str) -> list[str]:
    """Extract and unquote the identifiers in a list or qualified name."""
    return [unquote(identifier) for identifier in re.findall(IDENTIFIER, text)]


def execute_eagerly(spark: SparkSession, statement: str) -> None:
    """Execute a statement. Queries are fully evaluated and their results discarded."""
    result_df = spark.sql(statement)
    if not result_df.isLocal():
        result_df.write.save(format="noop", mode="append")


@dataclass(frozen=True)
class Schema:
    """A catalog schema, with the clock used to timestamp its snapshots and audit rows."""

    spark: SparkSession
    name: str
    clock: Clock = utc_now
    catalog: str = SESSION_CATALOG

    def __post_init__(self) -> None:
        if self.catalog != SESSION_CATALOG and not self.spark.conf.get(
            f"spark.sql.catalog.{self.catalog}", None
        ):
            raise TableError(f"The session has no catalog {self.catalog}")

    def __str__(self) -> str:
        return f"{quote(self.catalog)}.{quote(self.name.lower())}"

    @classmethod
    def scratch(cls, spark: SparkSession, clock: Clock = utc_now) -> Schema:
        """Create an empty schema in the shared scratch directory for trial loads and dry runs."""
        schema = cls(spark, f"scratch_{uuid.uuid4().hex}", clock)
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {quote_literal(new_scratch_path(spark, 'schema'))}"
        )
        return schema

    def table(self, name: str) -> Table:
        """Resolve a table name, which may be quoted or qualified, relative to this schema."""
        parts = parse_identifiers(name)
        if len(parts) > 3 or not re.fullmatch(QUALIFIED_NAME, name):
            raise TableError(f"{name!r} does not name a table")
        catalog, schema_name, table_name = [self.catalog, self.name][
            : 3 - len(parts)
        ] + parts
        # Catalog names are case-sensitive, except for the session catalog.
        catalog = SESSION_CATALOG if catalog.lower() == SESSION_CATALOG else catalog
        return Table(
            replace(self, name=schema_name.lower(), catalog=catalog), table_name.lower()
        )

    def listing(self) -> DataFrame:
        """Return ``schema_name``, ``table_name`` and ``is_temporary`` for each table or view listed in this schema."""
        return self.spark.sql(f"SHOW TABLES IN {self}").select(
            lit(self.name).alias("schema_name"),
            col("tableName").alias("table_name"),
            col("isTemporary").alias("is_temporary"),
        )

    @contextmanager
    def made_current(self, *session_statements: str) -> Iterator[Schema]:
        """Make this the current schema within a ``with`` block and run the given USE and SET statements.

        Yields the schema that is current after those statements. Session state is restored on exit.
        """
        catalog = self.spark.catalog
        with _preserve_session_state(self.spark, settings=bool(session_statements)):
            catalog.setCurrentCatalog(self.catalog)
            catalog.setCurrentDatabase(quote(self.name))
            for statement in session_statements:
                self.spark.sql(statement)
            yield replace(
                self,
                name=unquote(catalog.currentDatabase()),
                catalog=catalog.currentCatalog(),
            )

    def execute(self, statement: str) -> None:
        """Execute a statement in this schema without taking a snapshot."""
        with self.made_current():
            execute_eagerly(self.spark, statement)


@dataclass(frozen=True)
class Table:
    """A reference to a table that may not exist. Its methods take no snapshots; callers are responsible for that."""

    schema: Schema
    name: str

    def __str__(self) -> str:
        return f"{self.schema}.{quote(self.name)}"

    @property
    def spark(self) -> SparkSession:
        return self.schema.spark

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def rows(self) -> DataFrame:
        return self.spark.table(str(self))

    def latest_rows(self) -> DataFrame:
        """Refresh the cached file listing and read the table, so writes from other sessions are included."""
        self.spark.catalog.refreshTable(str(self))
        return self.rows()

    def layout(self) -> Layout:
        """Return the layout stored in the catalog, excluding internal properties."""
        layout = self._described()
        user_properties = {
            key: value
            for key, value in layout.properties.items()
            if not key.startswith(_PROPERTY_PREFIX)
        }
        return replace(layout, properties=user_properties)

    def marks(self) -> dict[str, str]:
        properties = self._described().properties.items()
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in properties
            if key.startswith(_PROPERTY_PREFIX)
        }

    def mark(self, **marks: str) -> None:
        properties = {_PROPERTY_PREFIX + key: value for key, value in marks.items()}
        self.spark.sql(
            f"ALTER TABLE {self} SET TBLPROPERTIES ({format_properties(properties)})"
        )

    def unmark(self, key: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self} UNSET TBLPROPERTIES IF EXISTS ({quote_literal(_PROPERTY_PREFIX + key)})"
        )

    def create(self, layout: Layout) -> None:
        self.spark.sql(f"CREATE TABLE {self} {layout.to_sql()}")
        if layout.location and layout.partitioned_by:
            self.spark.catalog.recoverPartitions(str(self))

    def create_if_absent(self, layout: Layout) -> None:
        if not self.exists():
            self.create(layout)

    def insert(self, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name."""
        df.select(*map(quote, self.rows().columns)).write.insertInto(str(self))

    def rename(self, name: str) -> None:
        """Rename the table. Unsafe for partitioned tables, whose partitions may still point to the old directory."""
        self.spark.sql(
            f"ALTER TABLE {self} RENAME TO {quote(self.schema.name)}.{quote(name)}"
        )

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self}")

    def _described(self) -> Layout:
        if not self.exists():
            raise TableError(f"There is no table {self}")
        if self.schema.catalog == SESSION_CATALOG:
            return _read_session_catalog_entry(self)
        columns = self.spark.catalog.listColumns(str(self))
        partitioned_by = tuple(column.name for column in columns if column.isPartition)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())
        return Layout(self.rows().schema, None, partitioned_by, properties)


def _read_session_catalog_entry(table: Table) -> Layout:
    """Read a table's layout directly from the session catalog.

    DESCRIBE and SHOW CREATE TABLE redact properties whose keys contain words such as ``url``, so a table recreated
    from their output would lose those values.
    """
    jvm = table.spark._jvm
    entry = (
        table.spark._jsparkSession.sharedState()
        .externalCatalog()
        .getTable(table.schema.name.lower(), table.name)
    )
    table_type = entry.tableType().name()
    if table_type == "VIEW":
        raise TableError(f"{table} is a view")
    as_java = getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    as_json = getattr(
        jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )().writeValueAsString

    def from_scala(collection: JavaObject) -> list | dict:
        return json.loads(as_json(as_java(collection)))

    bucketing = {}
    if entry.bucketSpec().isDefined():
        spec = entry.bucketSpec().get()
        bucketing = {
            "n_buckets": spec.numBuckets(),
            "bucketed_by": tuple(from_scala(spec.bucketColumnNames())),
            "sorted_by": tuple(from_scala(spec.sortColumnNames())),
        }
    return Layout(
        columns=StructType.fromJson(json.loads(entry.schema().json())),
        provider=(
            entry.provider().get().lower() if entry.provider().isDefined() else None
        ),
        partitioned_by=tuple(from_scala(entry.partitionColumnNames())),
        properties=dict(from_scala(entry.properties())),
        options=dict(from_scala(entry.storage().properties())),
        comment=entry.comment().get() if entry.comment().isDefined() else None,
        location=(
            parse.unquote(entry.location().toString())
            if table_type == "EXTERNAL"
            else None
        ),
        **bucketing,
    )


@contextmanager
def _preserve_session_state(spark: SparkSession, settings: bool) -> Iterator[None]:
    """Restore the current catalog and schema on exit, along with the session config if ``settings`` is true."""
    catalog = spark.catalog.currentCatalog()
    database = spark.catalog.currentDatabase()
    original_conf = spark.conf.getAll if settings else {}
    try:
        yield
    finally:
        current_conf = spark.conf.getAll if settings else {}
        for key in current_conf.keys() - original_conf.keys():
            spark.conf.unset(key)
        for key, value in original_conf.items() - current_conf.items():
            spark.conf.set(key, value)
        spark.catalog.setCurrentCatalog(catalog)
        if database:
            spark.catalog.setCurrentDatabase(database)
