"""Execute a script's statements one at a time, guarding against silent data loss."""

import re
from collections.abc import Callable

from tableguard.warehouse.catalog import (
    FILE_FORMATS,
    QUALIFIED_NAME,
    Schema,
    Table,
    TableError,
    execute_eagerly,
)
from tableguard.warehouse.commands import Command, can_lose_rows, clauses, recognise
from tableguard.warehouse.copies import move_table
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.rewrites import parse_dropped_columns, build_command_rewrite
from tableguard.warehouse.staging import (
    WRITTEN_BY,
    rehearse,
    replace_table,
    require_managed,
    recover_staged,
)

# If set, overrides the format in a CREATE's USING clause, to support scripts written for another warehouse.
FORMAT_SETTING = "spark.tableguard.storageFormat"

SESSION_STATEMENT = re.compile(r"(?i)(?:USE|SET|RESET)\b")


class StatementRunner:
    """Executes statements, calling ``protect`` on the target table just before any destructive change.

    The runner fails closed. A destructive statement is sent to Spark only with the protected table's name substituted
    into it, and is rejected if its target table cannot be determined or does not exist.
    """

    def __init__(self, schema: Schema, protect: Callable[[Table], None]):
        self.schema = schema
        self.protect = protect
        self._preamble = []

    def execute(self, statement: str, writer: str) -> Table | None:
        """Execute a statement after replaying earlier USE and SET statements. ``writer`` is its globally unique ID.

        If the statement rewrote a table, return that table with its ``WRITTEN_BY`` marker still set to ``writer``.
        Re-executing the statement is a no-op while the marker is present.
        """
        if SESSION_STATEMENT.match(statement):
            with self.schema.made_current(*self._preamble, statement):
                self._preamble.append(statement)
            return None
        statement = self._in_storage_format(statement)
        with self.schema.made_current(*self._preamble) as current_schema:
            if (command := recognise(statement)) and command.needs_snapshot:
                return self._change(current_schema.table(command.name), command, writer)
            if not command and can_lose_rows(statement):
                raise TableError(
                    "There is no telling which table to snapshot for this statement"
                )
            execute_eagerly(current_schema.spark, statement)
            return None

    def _in_storage_format(self, statement: str) -> str:
        storage_format = self.schema.spark.conf.get(FORMAT_SETTING, None)
        groups = storage_format and clauses(r"(CREATE .*?\bUSING) \w+(.*)", statement)
        return f"{groups[0]} {storage_format} {groups[1]}" if groups else statement

    def _change(self, table: Table, command: Command, writer: str) -> Table | None:
        recover_staged(table)
        if not table.exists():
            if command.head == "CREATE OR REPLACE TABLE":
                table.spark.sql(f"CREATE TABLE {table} {command.rest}")
            elif not (
                command.verb == "DROP"
                and command.if_exists
                and command.rest.upper() in ("", "PURGE")
            ):
                raise TableError(f"There is no table {table}")
            return None
        if table.marks().get(WRITTEN_BY) == writer:
            return table
        if (layout := table.layout()).provider in FILE_FORMATS:
            return self._change_files(table, layout, command, writer)
        self.protect(table)
        table.spark.sql(command.on(table))
        return None

    def _change_files(
        self, table: Table, layout: Layout, command: Command, writer: str
    ) -> Table | None:
        rewrite = build_command_rewrite(command, table)
        alter_clause = command.rest if command.verb == "ALTER" else ""
        in_place = rewrite is None or (
            command.verb == "OVERWRITE" and _overwrites_in_place(table, layout, command)
        )
        if not in_place:
            require_managed(table)
        self.protect(table)

        new_name = clauses(rf"RENAME TO\b\s*({QUALIFIED_NAME})", alter_clause)
        if new_name and layout.partitioned_by and not layout.location:
            move_table(table, table.schema.table(new_name[0]))
        elif in_place:
            if rewrite:
                # Dry-run first, because Spark deletes the old files before it computes the new rows.
                rehearse(table, rewrite)
            table.spark.sql(command.on(table))
        elif parse_dropped_columns(table, alter_clause) != []:
            replace_table(table, rewrite, writer)
            return table
        return None


def _overwrites_in_place(table: Table, layout: Layout, command: Command) -> bool:
    """Return whether the overwrite must run in place, because the table is external or keeps some partitions."""
    options = {key.lower(): value for key, value in layout.options.items()}
    mode = options.get("partitionoverwritemode") or table.spark.conf.get(
        "spark.sql.sources.partitionOverwriteMode"
    )
    is_partial = mode.lower() == "dynamic" or command.rest.upper().startswith(
        "PARTITION"
    )
    return bool(layout.location or (layout.partitioned_by and is_partial))
