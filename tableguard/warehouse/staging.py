"""Replace a non-transactional table through a staging table.

The new contents are written in full to a staging table, so a failed write leaves the target untouched. The staging
table then gets a ``WRITTEN_BY`` marker and replaces the target. Setting the marker is the commit point: if the process
crashes after it, :func:`recover_staged` completes the replacement regardless of the target's state.
"""

from collections.abc import Callable

from tableguard import files
from tableguard.functions.names import BACKUP_MARKER
from tableguard.warehouse.catalog import (
    FILE_FORMATS,
    SESSION_CATALOG,
    Table,
    TableError,
)
from tableguard.warehouse.layout import Layout

WRITTEN_BY = "written_by"

# Creates the given table and writes the new contents to it. It may read the table that is being replaced.
Rewrite = Callable[[Table], None]


def require_managed(table: Table) -> None:
    if table.layout().location:
        raise TableError(f"{table} is external; rewriting it would abandon its files")


def replace_table(table: Table, rewrite: Rewrite, writer: str) -> None:
    """Replace ``table`` using ``rewrite`` and set its ``WRITTEN_BY`` marker to ``writer``, for the caller to clear."""
    _write_staged(table, rewrite).mark(**{WRITTEN_BY: writer})
    recover_staged(table)


def can_create_staged(table: Table, layout: Layout) -> bool:
    """Return whether a staging table with ``layout`` can be renamed to ``table`` with no name or path conflict."""
    supports_rename = layout.provider in FILE_FORMATS and not (
        layout.partitioned_by or layout.location
    )
    if (
        not supports_rename
        or table.schema.catalog != SESSION_CATALOG
        or table.exists()
        or _get_staging_table(table).exists()
    ):
        return False
    schema_location = table.spark.catalog.getDatabase(str(table.schema)).locationUri
    return not files.exists(table.spark, f"{schema_location}/{table.name}")


def create_staged(table: Table, rewrite: Rewrite) -> None:
    """Create ``table``, making it visible only after ``rewrite`` succeeds. :func:`can_create_staged` must be true."""
    _write_staged(table, rewrite).rename(table.name)


def rehearse(table: Table, rewrite: Rewrite) -> None:
    """Dry-run ``rewrite`` on a staging table, raising if it fails and leaving ``table`` unchanged."""
    _write_staged(table, rewrite).drop()


def recover_staged(table: Table) -> None:
    """Complete a committed replacement of ``table``, or discard an uncommitted one."""
    staging_table = _get_staging_table(table)
    if not staging_table.exists():
        return
    layout = staging_table.layout()
    markers = staging_table.marks()
    if WRITTEN_BY in markers:
        table.drop()
        if layout.partitioned_by and not layout.location:
            table.create(layout)
            table.insert(staging_table.rows())
            table.mark(**markers)
        else:
            staging_table.rename(table.name)
    staging_table.drop()


def _write_staged(table: Table, rewrite: Rewrite) -> Table:
    staging_table = _get_staging_table(table)
    try:
        rewrite(staging_table)
    except Exception:
        staging_table.drop()
        raise
    return staging_table


def _get_staging_table(table: Table) -> Table:
    return Table(table.schema, f"{table.name}{BACKUP_MARKER}staged")
