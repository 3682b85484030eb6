"""Load rows into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableguard.operators.feed import validate_lines, cast_lines
from tableguard.sources.outputs import OutputStore
from tableguard.warehouse.catalog import Table
from tableguard.warehouse.layout import Layout, quote


def load_rows(table: Table, layout: Layout, df: DataFrame) -> None:
    """Append ``df`` to the table, creating it if needed. Values that cannot be cast become null."""
    table.create_if_absent(layout)
    casts = {
        column.name: col(quote(column.name)).try_cast(column.dataType)
        for column in layout.columns
    }
    table.insert(df.withColumns(casts))


def load_lines(
    table: Table, layout: Layout, lines_df: DataFrame, outputs: OutputStore
) -> None:
    """Append ``lines_df`` to the table, creating it if needed. Lines that fail validation are quarantined in full."""
    table.create_if_absent(layout)
    table.insert(
        cast_lines(
            outputs.set_aside("lines", validate_lines(lines_df, layout.columns)),
            layout.columns,
        )
    )
