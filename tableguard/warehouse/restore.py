"""Restore tables from their snapshots. A restore never deletes the snapshot."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.names import BACKUP_MARKER
from tableguard.operators.compare import compute_checksums
from tableguard.operators.reverts import revert_restore_plan
from tableguard.sources.literal import create_literal_df
from tableguard.warehouse.catalog import FILE_FORMATS, Schema, Table, TableError
from tableguard.warehouse.copies import get_original_layout
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.ledger import SnapshotRecord, read_ledger, read_record_file
from tableguard.warehouse.staging import (
    WRITTEN_BY,
    Rewrite,
    can_create_staged,
    create_staged,
    recover_staged,
)

log = logging.getLogger(__name__)


class _ChecksumMismatch(Exception):
    """Raised when the written rows do not match the expected checksum on read-back."""


def restore_table(table: Table, snapshot: Table) -> None:
    """Restore ``table`` to the layout and rows captured in ``snapshot``, recreating it if it was dropped.

    The full snapshot is verified against its checksum before the table is modified, and the table is verified
    afterwards. A dropped, unpartitioned table needs only one check: its rows are written to a staging table, which is
    renamed only if it matches the recorded checksum. If the original format cannot be recreated or would alter values,
    the restore falls back to the snapshot's format. An interrupted restore is repaired by running it again.
    """
    recorded_checksum = snapshot.marks().get("checksum")
    snapshot_layout = snapshot.layout()
    if str(table) == str(snapshot):
        raise TableError(f"{table} cannot be restored from itself")
    snapshot_df = snapshot.latest_rows()
    original_layout = get_original_layout(snapshot)
    use_staging = recorded_checksum is not None and can_create_staged(
        table, original_layout
    )
    checksum = (
        recorded_checksum
        if use_staging
        else _verify_snapshot_checksum(snapshot, recorded_checksum)
    )

    recover_staged(table)
    current_layout = table.layout() if table.exists() else None
    if original_layout.location:
        _reregister_external_table(table, original_layout, checksum)
        return
    if current_layout and current_layout.location:
        raise TableError(
            f"{table} is external; restoring a managed table over it would abandon its files"
        )
    can_use_original = (
        original_layout.provider in FILE_FORMATS or original_layout == current_layout
    )
    for layout in (
        [original_layout, snapshot_layout]
        if can_use_original and original_layout != snapshot_layout
        else [snapshot_layout]
    ):
        rewrite = _build_reload_rewrite(layout, snapshot_df, checksum)
        try:
            if use_staging:
                create_staged(table, rewrite)
            else:
                rewrite(table)
        except _ChecksumMismatch:
            continue
        if layout != original_layout:
            log.warning(
                "%s was restored as %s, not as %s",
                table,
                layout.provider,
                original_layout.provider,
            )
        return
    if use_staging:
        _verify_snapshot_checksum(snapshot, recorded_checksum)
    raise TableError(f"The restored {table} differs from {snapshot}")


def reset_table(table: Table, layout: Layout) -> None:
    """Reset ``table`` to an empty table with ``layout``. If the layout matches, keep its catalog entry and grants."""
    if table.exists() and table.layout() == layout and WRITTEN_BY not in table.marks():
        table.truncate()
    else:
        table.drop()
        table.create(layout)


def restore_from_record(spark: SparkSession, record: SnapshotRecord) -> Table:
    """Restore the table referenced by ``record``, in the recorded catalog and schema."""
    schema = Schema(spark, record.schema_name, catalog=record.catalog_name)
    table = schema.table(record.original_table)
    restore_table(table, schema.table(record.backup_table))
    return table


def restore_from_record_file(spark: SparkSession, path: str) -> Table:
    return restore_from_record(spark, read_record_file(spark, path))


def restore_reverted(schema: Schema, message: str) -> list[Table]:
    """If ``message`` is a git revert message, restore exactly the tables that the reverted commit snapshotted."""
    commit_df = create_literal_df(
        schema.spark, "commit_id STRING, message STRING", [{"message": message}]
    )
    ledger_df = read_ledger(schema)
    restored_tables = []
    for (catalog,) in ledger_df.select("catalog_name").distinct().collect():
        for step in revert_restore_plan(
            commit_df, ledger_df.filter(ledger_df.catalog_name == catalog)
        ).toLocalIterator():
            target_schema = Schema(schema.spark, step.schema_name, catalog=catalog)
            restored_tables.append(Table(target_schema, step.table_name))
            restore_table(restored_tables[-1], Table(target_schema, step.backup_table))
    return restored_tables


def _verify_snapshot_checksum(snapshot: Table, recorded_checksum: str | None) -> str:
    """Return the snapshot's checksum, raising if a recorded checksum exists and does not match."""
    (checksum,) = compute_checksums(snapshot.rows())
    if recorded_checksum not in (None, checksum):
        raise TableError(f"{snapshot} no longer holds the rows that were copied to it")
    return checksum


def _build_reload_rewrite(layout: Layout, df: DataFrame, checksum: str) -> Rewrite:
    def reload_table(table: Table) -> None:
        reset_table(table, layout)
        table.insert(df)
        if compute_checksums(table.rows()) != [checksum]:
            raise _ChecksumMismatch

    return reload_table


def _reregister_external_table(table: Table, layout: Layout, checksum: str) -> None:
    """Restore an external table's catalog entry. Its files are managed externally, so they must be unchanged."""
    temp_table = Table(table.schema, f"{table.name}{BACKUP_MARKER}{uuid.uuid4().hex}")
    temp_table.create(layout)
    try:
        if compute_checksums(temp_table.latest_rows()) != [checksum]:
            raise TableError(
                f"{table} is external and its files have changed; copy the snapshot's rows there by hand"
            )
    finally:
        temp_table.drop()
    table.drop()
    table.create(layout)
