"""Create snapshots: full table copies that are verified and recorded in the ledger."""

from collections.abc import Iterator
from dataclasses import asdict, replace

from pyspark.sql.functions import col

from tableguard.functions.names import (
    BACKUP_MARKER,
    SNAPSHOT_TIMESTAMP_FORMAT,
    is_internal_table,
)
from tableguard.operators.inventory import get_listings
from tableguard.warehouse.catalog import FILE_FORMATS, SESSION_CATALOG, Schema
from tableguard.warehouse.copies import copy_table
from tableguard.warehouse.layout import quote
from tableguard.warehouse.ledger import Run, SnapshotRecord, append_record, read_ledger


def snapshot_table(
    schema: Schema, table_name: str, run: Run | None = None
) -> SnapshotRecord:
    """Copy a table to ``<table>_backup_<timestamp>`` and record the snapshot in the schema's ledger.

    Supports any table that Spark can read. The snapshot is a managed table with the source's partitioning and
    properties, which a restore uses to rebuild it. The snapshot is recorded only after verification against its source.
    """
    table = schema.table(table_name)
    timestamp = schema.clock().strftime(SNAPSHOT_TIMESTAMP_FORMAT)
    snapshot = copy_table(table, f"{table.name}{BACKUP_MARKER}{timestamp}")
    ddl_source = table if table.layout().provider in FILE_FORMATS else snapshot
    record = SnapshotRecord(
        catalog_name=table.schema.catalog,
        schema_name=table.schema.name,
        original_table=table.name,
        backup_table=snapshot.name,
        stamp=timestamp,
        create_sql=schema.spark.sql(f"SHOW CREATE TABLE {ddl_source}").first()[0],
        **(asdict(run) if run else {}),
    )
    append_record(schema, record)
    return record


def snapshot_schema(schema: Schema) -> list[SnapshotRecord]:
    """Snapshot every table with one shared timestamp. Rerunning at the same clock time resumes an interrupted run."""
    return list(snapshot_schema_stepwise(schema))


def snapshot_schema_stepwise(schema: Schema) -> Iterator[SnapshotRecord]:
    """Snapshot every table like :func:`snapshot_schema`, yielding each record as soon as it is stored."""
    started_at = schema.clock()
    recorded_df = read_ledger(schema).filter(
        (col("stamp") == started_at.strftime(SNAPSHOT_TIMESTAMP_FORMAT))
        & (col("schema_name") == schema.name.lower())
        & col("commit_id").isNull()
    )
    pending_df = (
        get_listings(schema.listing())
        .filter(~is_internal_table(col("table_name")))
        .select("table_name")
        .subtract(recorded_df.select("original_table"))
    )
    if schema.catalog == SESSION_CATALOG:
        # Only the session catalog includes views in its table listing.
        pending_df = pending_df.subtract(
            schema.spark.sql(f"SHOW VIEWS IN {schema}")
            .filter("NOT isTemporary")
            .select("viewName")
        )
    fixed_clock_schema = replace(schema, clock=lambda: started_at)
    for row in pending_df.orderBy("table_name").toLocalIterator():
        yield snapshot_table(fixed_clock_schema, quote(row.table_name))
