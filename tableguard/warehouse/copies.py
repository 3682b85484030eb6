"""Copy tables with checksum verification."""

import json
from dataclasses import replace
from itertools import count

from pyspark.sql import Observation

from tableguard.operators.compare import compute_checksums, observe_checksum
from tableguard.session import clone_session
from tableguard.warehouse.catalog import (
    FILE_FORMATS,
    SESSION_CATALOG,
    Table,
    TableError,
)
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.staging import recover_staged

# Formats that round-trip every value exactly. ``None`` means the native format of a non-session catalog.
_LOSSLESS_FORMATS = ("parquet", "orc", None)


def copy_table(source: Table, name: str) -> Table:
    """Copy a table to ``name`` (or ``name_2`` and so on if it already exists) and verify the checksum.

    The copy's table properties store its checksum and the metadata needed by :func:`get_original_layout`.
    """
    recover_staged(source)
    candidates = (
        Table(source.schema, name if suffix == 1 else f"{name}_{suffix}")
        for suffix in count(1)
    )
    target = next(candidate for candidate in candidates if not candidate.exists())
    layout = source.layout()
    checksum = _write_copy(source, target, to_lossless_layout(layout))
    # Only keep options for file-based tables, since other providers' options may contain credentials.
    options = layout.options if layout.provider in FILE_FORMATS else {}
    origin = {
        "provider": layout.provider,
        "options": options,
        "location": layout.location,
    }
    target.mark(checksum=checksum, origin=json.dumps(origin))
    return target


def to_lossless_layout(layout: Layout) -> Layout:
    """Convert ``layout`` to a managed table layout in a lossless format. CSV, for example, trims strings on write."""
    managed = replace(layout, location=None)
    return (
        managed
        if layout.provider in _LOSSLESS_FORMATS
        else replace(managed, provider="parquet", options={})
    )


def get_original_layout(table_copy: Table) -> Layout:
    """Return the layout of the table that ``table_copy`` was copied from."""
    return replace(
        table_copy.layout(), **json.loads(table_copy.marks().get("origin", "{}"))
    )


def move_table(source: Table, target: Table) -> None:
    """Rename a managed table by making a verified copy and dropping the source. Safe for partitioned tables."""
    _write_copy(source, target, source.layout())
    source.drop()


def _write_copy(source: Table, target: Table, layout: Layout) -> str:
    target.create(layout)
    try:
        expected_checksum = _copy_rows(source, target)
        (actual_checksum,) = compute_checksums(target.latest_rows())
        if actual_checksum != expected_checksum:
            raise TableError(f"The copy {target} differs from {source}")
    except Exception:
        target.drop()
        raise
    return actual_checksum


def _copy_rows(source: Table, target: Table) -> str:
    """Copy the current rows of ``source`` to ``target`` and return their checksum, in a single pass if possible."""
    if target.schema.catalog != SESSION_CATALOG:
        # Other catalogs' writers may sample or shuffle, so an Observation might not see each row exactly once.
        target.insert(source.latest_rows())
        return compute_checksums(source.rows())[0]
    source.spark.catalog.refreshTable(str(source))
    # Write from a cloned session: an Observation makes its session unserializable, which breaks Spark ML models.
    source_df = clone_session(source.spark).table(str(source))
    observation = Observation()
    target.insert(observe_checksum(source_df, observation))
    return observation.get["checksum"]
