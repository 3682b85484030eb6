"""Naming conventions for snapshots and internal metadata tables."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    right,
    substring_index,
    when,
)

# Snapshots are named <table>_backup_<yyyyMMdd_HHmmss>. The ledger table name also contains the marker, so filters
# that exclude snapshots by this marker exclude the ledger too.
BACKUP_MARKER = "_backup_"
SNAPSHOT_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
AUDIT_TABLE = "ddl_audit_log"
LEDGER_TABLE = "ddl_backup_ledger"

# Prefix of the DROP statements suggested in reports and audit rows.
DROP_TABLE_PREFIX = "DROP TABLE IF EXISTS "

_TIMESTAMP_PATTERN = r"\d{8}_\d{6}\z"
_TIMESTAMP_LENGTH = len("yyyyMMdd_HHmmss")


def is_snapshot_name(table_name: Column) -> Column:
    """Check whether a name exactly matches ``<table>_backup_<yyyyMMdd_HHmmss>``."""
    return table_name.rlike(
        f"(?s){BACKUP_MARKER}(?<=.{BACKUP_MARKER}){_TIMESTAMP_PATTERN}"
    )


def parse_snapshot_name(table_name: Column) -> dict[str, Column]:
    """Extract ``original_table`` and ``stamp`` from a name that satisfies :func:`is_snapshot_name`."""
    return {
        "original_table": left(
            table_name, length(table_name) - len(BACKUP_MARKER) - _TIMESTAMP_LENGTH
        ),
        "stamp": right(table_name, lit(_TIMESTAMP_LENGTH)),
    }


def is_internal_table(table_name: Column) -> Column:
    """Check whether a lowercase name refers to a snapshot, the ledger or the audit table."""
    return (table_name == AUDIT_TABLE) | table_name.contains(BACKUP_MARKER)


def unqualified_name(table_name: Column) -> Column:
    """Return the part of a name after its last dot, in lowercase."""
    return lower(substring_index(table_name, ".", -1))


def quote_identifier(name: Column) -> Column:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return format_string("`%s`", replace(name, lit("`"), lit("``")))


def build_drop_statement(table_name: Column) -> Column:
    """Build a DROP TABLE IF EXISTS statement for the table."""
    return concat(lit(DROP_TABLE_PREFIX), table_name)


def parse_snapshot_timestamp(timestamp_str: Column) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` snapshot timestamp, returning null if it is invalid."""
    formatted = regexp_replace(
        timestamp_str, "^(....)(..)(..)_(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return when(
        timestamp_str.rlike(f"^{_TIMESTAMP_PATTERN}"),
        formatted.try_cast("timestamp_ntz"),
    )
