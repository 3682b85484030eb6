"""Generate rollback SQL for a DDL statement, or an explanatory comment if it cannot be reversed automatically."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from tableguard.functions.statements import NAME, NAME_BEFORE_LIST, risky_table
from tableguard.functions.text import GAP, extract_group

# DDL patterns recognized for rollback. They are case-insensitive and match anywhere in a statement.
_CREATE_TABLE = f"(?i)CREATE TABLE{GAP}(?:IF NOT EXISTS{GAP})?({NAME_BEFORE_LIST})"
_ALTER_TABLE = f"(?i)ALTER TABLE{GAP}({NAME})"
_ADD_COLUMN = f"(?i)ADD COLUMN{GAP}({NAME})"
_RENAME_COLUMN = f"(?i)RENAME COLUMN{GAP}({NAME}){GAP}TO{GAP}({NAME})"
_DROP_COLUMN = f"(?i)DROP COLUMN{GAP}({NAME})"

# Line templates for rollback scripts.
_UNDO_CREATE = "DROP TABLE IF EXISTS %s;"
_UNDO_ADD_COLUMN = "ALTER TABLE %s DROP COLUMN %s;"
_UNDO_RENAME_COLUMN = "ALTER TABLE %s RENAME COLUMN %s TO %s;"
_RESTORE_FROM_SNAPSHOT = "CREATE TABLE %s AS SELECT * FROM %s;"
_NOTE_NO_TABLE = "-- Could not detect table name for ALTER"
_NOTE_DROP_COLUMN = "-- DROP COLUMN detected on %s: manual restore required"
_NOTE_UNSUPPORTED_ALTER = "-- Unsupported ALTER operation on %s"
_NOTE_NO_SNAPSHOT = "-- Metadata not found for DROP: manual restore required"
_NOTE_UNSUPPORTED_TYPE = "-- Unsupported DDL type: %s"
_NOTE_NOTHING_TO_UNDO = "-- No rollback required"


def extract_rollback_table(statement: Column, ddl_type: Column) -> Column:
    """Extract the lowercase name of the rollback's target table, or null if it cannot be determined."""
    return (
        when(ddl_type == "CREATE", lower(extract_group(statement, _CREATE_TABLE)))
        .when(ddl_type == "ALTER", lower(extract_group(statement, _ALTER_TABLE)))
        .when(ddl_type == "DROP", risky_table(statement))
    )


def build_rollback_line(statement: Column, ddl_type: Column) -> Column:
    """Build the inverse SQL from the statement alone, or a comment if there is none; null for a non-table CREATE."""
    created_table = regexp_extract(statement, _CREATE_TABLE, 1)
    return (
        when(
            ddl_type == "CREATE",
            when(created_table != "", format_string(_UNDO_CREATE, created_table)),
        )
        .when(ddl_type == "ALTER", _build_alter_rollback(statement))
        .when(ddl_type == "DROP", _NOTE_NO_SNAPSHOT)
        .otherwise(format_string(_NOTE_UNSUPPORTED_TYPE, ddl_type))
    )


def _build_alter_rollback(statement: Column) -> Column:
    table = regexp_extract(statement, _ALTER_TABLE, 1)
    added_column = regexp_extract(statement, _ADD_COLUMN, 1)
    old_name, new_name = (
        regexp_extract(statement, _RENAME_COLUMN, group) for group in (1, 2)
    )
    return (
        when(table == "", _NOTE_NO_TABLE)
        .when(added_column != "", format_string(_UNDO_ADD_COLUMN, table, added_column))
        .when(
            old_name != "",
            format_string(_UNDO_RENAME_COLUMN, table, new_name, old_name),
        )
        .when(statement.rlike(_DROP_COLUMN), format_string(_NOTE_DROP_COLUMN, table))
        .otherwise(format_string(_NOTE_UNSUPPORTED_ALTER, table))
    )


def build_restore_lines(table: Column, backup_table: Column) -> Column:
    """Build the statements that restore a dropped table from its snapshot, or a single comment if it has none."""
    restore_lines = array(
        format_string(_UNDO_CREATE, table),
        format_string(_RESTORE_FROM_SNAPSHOT, table, backup_table),
    )
    return when(backup_table.isNotNull(), restore_lines).otherwise(
        array(lit(_NOTE_NO_SNAPSHOT))
    )


def build_rollback_script(lines: Column) -> Column:
    """Join rollback lines into a script. A null or empty array produces a "No rollback required" comment."""
    return coalesce(
        nullif(array_join(lines, "\n"), lit("")), lit(_NOTE_NOTHING_TO_UNDO)
    )
