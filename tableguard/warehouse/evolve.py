"""Schema evolution and DML for a single table. Each operation validates and snapshots before making changes."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from tableguard.operators.feed import upsert_rows
from tableguard.warehouse import rewrites
from tableguard.warehouse.audit import AuditTrail
from tableguard.warehouse.catalog import Schema, Table
from tableguard.warehouse.layout import quote
from tableguard.warehouse.ledger import Run, SnapshotRecord
from tableguard.warehouse.snapshots import snapshot_table
from tableguard.warehouse.staging import (
    WRITTEN_BY,
    Rewrite,
    replace_table,
    require_managed,
    recover_staged,
)


class RowChange(NamedTuple):
    """The snapshot taken before a change and the number of rows that matched its condition."""

    record: SnapshotRecord
    n_rows: int


def add_column(
    schema: Schema, name: str, column: str, data_type: str, run: Run | None = None
) -> SnapshotRecord:
    """Add a column after the existing data columns. No files are rewritten; the column is null for existing rows."""
    table = _get_recovered_table(schema, name)
    table.layout().require_free(column)
    column_ddl = StructType().add(column, DataType.fromDDL(data_type)).toDDL()
    snapshot = snapshot_table(schema, name, run)
    schema.spark.sql(f"ALTER TABLE {table} ADD COLUMN {column_ddl}")
    return snapshot


def drop_column(
    schema: Schema, name: str, column: str, run: Run | None = None
) -> SnapshotRecord:
    """Drop a column, preserving all rows and the table's name, partitioning and properties."""
    return _snapshot_and_rewrite(
        schema,
        name,
        rewrites.build_drop_columns_rewrite(
            _get_recovered_table(schema, name), [column]
        ),
        run,
    )


def rename_column(
    schema: Schema, name: str, old: str, new: str, run: Run | None = None
) -> SnapshotRecord:
    """Rename a column, preserving its position, type and values."""
    return _snapshot_and_rewrite(
        schema,
        name,
        rewrites.build_rename_column_rewrite(
            _get_recovered_table(schema, name), old, new
        ),
        run,
    )


def retype_column(
    schema: Schema, name: str, column: str, data_type: str, run: Run | None = None
) -> SnapshotRecord:
    """Cast a column to another type. If any value cannot be cast, the table is left unchanged."""
    return _snapshot_and_rewrite(
        schema,
        name,
        rewrites.build_cast_column_rewrite(
            _get_recovered_table(schema, name), column, data_type
        ),
        run,
    )


def truncate_table(schema: Schema, name: str, run: Run | None = None) -> SnapshotRecord:
    """Truncate a table, preserving its columns and properties. Abort if the snapshot fails."""
    snapshot = snapshot_table(schema, name, run)
    schema.table(name).truncate()
    return snapshot


def drop_table(schema: Schema, name: str, run: Run | None = None) -> SnapshotRecord:
    """Drop a table. Abort if the snapshot fails."""
    snapshot = snapshot_table(schema, name, run)
    schema.table(name).drop()
    return snapshot


def delete_rows(schema: Schema, name: str, condition: str, run: Run) -> RowChange:
    """Delete rows matching the SQL ``condition`` and audit the attempt. Rows where the condition is null are kept."""
    with AuditTrail(schema, run).attempt(
        f"DELETE FROM {name} WHERE {condition}"
    ), schema.made_current():
        rewrite = rewrites.build_delete_rewrite(
            table := _get_recovered_table(schema, name), condition
        )
        n_rows = table.rows().filter(condition).count()
        return RowChange(_snapshot_and_rewrite(schema, name, rewrite, run), n_rows)


def update_rows(
    schema: Schema, name: str, assignments: str, condition: str, run: Run
) -> RowChange:
    """Apply SQL ``assignments``, such as ``a = 1, b = a``, to rows matching ``condition`` and audit the attempt.

    Both are evaluated against the pre-update values. If any new value cannot be cast to its column's type, the table
    is left unchanged.
    """
    with AuditTrail(schema, run).attempt(
        f"UPDATE {name} SET {assignments} WHERE {condition}"
    ), schema.made_current():
        rewrite = rewrites.build_update_rewrite(
            table := _get_recovered_table(schema, name), assignments, condition
        )
        n_rows = table.rows().filter(condition).count()
        return RowChange(_snapshot_and_rewrite(schema, name, rewrite, run), n_rows)


def merge_into(
    schema: Schema,
    name: str,
    updates_df: DataFrame,
    keys: list[str],
    on_insert: Mapping[str, Column],
    run: Run,
) -> SnapshotRecord:
    """Upsert ``updates_df`` using :func:`~tableguard.operators.feed.upsert_rows` and audit the attempt."""
    with AuditTrail(schema, run).attempt(
        f"MERGE INTO {name} ON {', '.join(map(quote, keys))}"
    ):
        table = _get_recovered_table(schema, name)
        rewrite = rewrites.build_rows_rewrite(
            table.layout(),
            upsert_rows(table.latest_rows(), updates_df, keys, on_insert),
        )
        return _snapshot_and_rewrite(schema, name, rewrite, run)


def _get_recovered_table(schema: Schema, name: str) -> Table:
    recover_staged(table := schema.table(name))
    return table


def _snapshot_and_rewrite(
    schema: Schema, name: str, rewrite: Rewrite, run: Run | None
) -> SnapshotRecord:
    require_managed(table := schema.table(name))
    snapshot = snapshot_table(schema, name, run)
    replace_table(table, rewrite, writer=snapshot.backup_table)
    table.unmark(WRITTEN_BY)
    return snapshot
