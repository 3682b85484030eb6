"""Snapshot records, stored in an append-only ledger per schema and exchanged between systems as JSON files."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tableguard import files
from tableguard.functions.names import LEDGER_TABLE
from tableguard.sources.literal import create_literal_df
from tableguard.sources.tables import SCHEMAS
from tableguard.warehouse.catalog import Schema
from tableguard.warehouse.layout import Layout

# The ledger includes all ``snapshot_records`` columns, so any snapshot analysis can also run on it.
LEDGER_SCHEMA = f"{SCHEMAS['snapshot_records']}, create_sql STRING"

# Maps the JSON keys in a record file to SnapshotRecord fields.
_FILE_FIELDS = {
    "catalog": "catalog_name",
    "schema": "schema_name",
    "original_table": "original_table",
    "backup_table": "backup_table",
    "timestamp": "stamp",
}


@dataclass(frozen=True)
class Run:
    """Identifies the commit and script that table changes are attributed to."""

    commit_id: str
    script_id: int | None = None

    def matches(self) -> Column:
        """Return a predicate matching this run's snapshot records or audit rows."""
        return (col("commit_id") == self.commit_id) & col("script_id").eqNullSafe(
            self.script_id
        )


@dataclass(frozen=True)
class SnapshotRecord:
    catalog_name: str
    schema_name: str
    original_table: str
    backup_table: str
    stamp: str
    script_id: int | None = None
    commit_id: str | None = None
    create_sql: str | None = None


def read_ledger(schema: Schema) -> DataFrame:
    ledger = schema.table(LEDGER_TABLE)
    return (
        ledger.latest_rows()
        if ledger.exists()
        else create_literal_df(schema.spark, LEDGER_SCHEMA)
    )


def append_record(schema: Schema, record: SnapshotRecord) -> None:
    ledger = schema.table(LEDGER_TABLE)
    ledger.create_if_absent(Layout(StructType.fromDDL(LEDGER_SCHEMA)))
    ledger.insert(create_literal_df(schema.spark, LEDGER_SCHEMA, [asdict(record)]))


def write_record_file(spark: SparkSession, path: str, record: SnapshotRecord) -> None:
    payload = {key: getattr(record, field) for key, field in _FILE_FIELDS.items()}
    files.write_text(spark, path, json.dumps(payload, indent=2))


def read_record_file(spark: SparkSession, path: str) -> SnapshotRecord:
    schema_ddl = ", ".join(f"`{key}` STRING" for key in _FILE_FIELDS)
    row = spark.read.json(path, schema_ddl, multiLine=True, mode="FAILFAST").first()
    missing_keys = [key for key in _FILE_FIELDS if row is None or not row[key]]
    if missing_keys:
        raise ValueError(f"The snapshot record {path} lacks {', '.join(missing_keys)}")
    return SnapshotRecord(**{field: row[key] for key, field in _FILE_FIELDS.items()})
