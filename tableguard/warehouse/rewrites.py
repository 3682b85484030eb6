"""Table rewrites for changes that Spark cannot apply to a file-based table in place.

Building a rewrite validates its columns and expressions without modifying the table.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType

from tableguard.operators.row_changes import (
    Action,
    apply_row_actions,
    strict_cast,
    merge,
)
from tableguard.warehouse.catalog import (
    IDENTIFIER,
    QUALIFIED_NAME,
    Table,
    TableError,
    parse_identifiers,
    unquote,
)
from tableguard.warehouse.commands import Command, clauses, split_at
from tableguard.warehouse.layout import ColumnError, Layout, quote
from tableguard.warehouse.staging import Rewrite

_ALIAS = rf"(?:(?:AS )?({IDENTIFIER})\s*)??"


def build_drop_columns_rewrite(table: Table, columns: Iterable[str]) -> Rewrite:
    layout = table.layout()
    for column in columns:
        layout = layout.without_column(column)
    return build_rows_rewrite(layout, table.latest_rows())


def build_rename_column_rewrite(table: Table, old_name: str, new_name: str) -> Rewrite:
    layout = table.layout().with_column_renamed(old_name, new_name)
    return build_rows_rewrite(
        layout, table.latest_rows().withColumn(new_name, col(quote(old_name)))
    )


def build_cast_column_rewrite(table: Table, column: str, type_name: str) -> Rewrite:
    data_type = DataType.fromDDL(type_name)
    layout = table.layout().with_column_retyped(column, data_type)
    return build_rows_rewrite(
        layout,
        table.latest_rows().withColumn(
            column, strict_cast(col(quote(column)), column, data_type)
        ),
    )


def build_delete_rewrite(table: Table, condition: str, alias: str = "") -> Rewrite:
    return build_rows_rewrite(
        table.layout(),
        apply_row_actions(_read_with_alias(table, alias), [Action(expr(condition))]),
    )


def build_update_rewrite(
    table: Table, assignments: str, condition: str, alias: str = ""
) -> Rewrite:
    action = Action(
        expr(condition),
        _resolve_assignments(table, alias, _parse_assignments(assignments)),
    )
    return build_rows_rewrite(
        table.layout(), apply_row_actions(_read_with_alias(table, alias), [action])
    )


def build_rows_rewrite(layout: Layout, df: DataFrame) -> Rewrite:
    def write(staging_table: Table) -> None:
        staging_table.create(layout)
        staging_table.insert(df)

    return write


def build_command_rewrite(command: Command, table: Table) -> Rewrite | None:
    """Return the rewrite that implements ``command``, or ``None`` if Spark supports the command natively."""
    match command.verb:
        case "ALTER":
            return _build_alter_rewrite(table, command.rest)
        case "DELETE":
            alias, condition = _require_match(
                rf"{_ALIAS}(?:WHERE\b(.+))?", command.rest
            )
            return build_delete_rewrite(table, condition or "true", alias)
        case "UPDATE":
            alias, assignments, condition = _require_match(
                rf"{_ALIAS}SET\b(.+?)(?:\bWHERE\b(.+))?", command.rest
            )
            return build_update_rewrite(table, assignments, condition or "true", alias)
        case "MERGE":
            return _build_merge_rewrite(table, command.rest)
        case "OVERWRITE":
            return lambda staging_table: _overwrite(
                staging_table, table.layout(), command
            )
        case "REPLACE":
            return lambda staging_table: staging_table.spark.sql(
                f"CREATE TABLE {staging_table} {command.rest}"
            )
    return None


def parse_dropped_columns(table: Table, alter_clause: str) -> list[str] | None:
    """Return the columns an ALTER drops, skipping missing ones under IF EXISTS, or ``None`` for any other ALTER."""
    groups = clauses(r"DROP COLUMNS?\b( IF EXISTS\b)?(.+)", alter_clause)
    if not groups:
        return None
    raw_columns = split_at(
        ",", groups[1][1:-1] if clauses(r"(\(_*\))", groups[1]) else groups[1]
    )
    columns = [
        unquote(_require_match(f"({IDENTIFIER})", column)[0]) for column in raw_columns
    ]
    existing_columns = {name.lower() for name in table.rows().columns}
    return [
        column
        for column in columns
        if column.lower() in existing_columns or not groups[0]
    ]


def _build_alter_rewrite(table: Table, alter_clause: str) -> Rewrite | None:
    if (columns := parse_dropped_columns(table, alter_clause)) is not None:
        return build_drop_columns_rewrite(table, columns)
    if groups := clauses(
        f"RENAME COLUMN ({IDENTIFIER}) TO ({IDENTIFIER})", alter_clause
    ):
        return build_rename_column_rewrite(table, *map(unquote, groups))
    if groups := clauses(
        f"(?:ALTER|CHANGE)(?: COLUMN)? ({IDENTIFIER}) TYPE (.+)", alter_clause
    ):
        return build_cast_column_rewrite(table, unquote(groups[0]), groups[1])
    return None


def _overwrite(staging_table: Table, layout: Layout, command: Command) -> None:
    staging_table.create(replace(layout, location=None))
    staging_table.spark.sql(command.on(staging_table))


def _build_merge_rewrite(table: Table, text: str) -> Rewrite:
    header, *when_clauses = split_at(r"\bWHEN(?= (?:NOT )?MATCHED\b)", text)
    alias, relation, join_condition = _require_match(
        rf"{_ALIAS}USING\b(.+?)\bON\b(.+)", header
    )
    source_df = table.spark.sql(f"SELECT * FROM {relation}")
    matched = []
    source_only = []
    target_only = []
    for when_clause in when_clauses:
        pattern = r"(NOT )?MATCHED(?: BY TARGET|( BY SOURCE))?(?: AND\b(.+))? THEN ((?:UPDATE|DELETE|INSERT)\b.*)"
        not_matched, by_source, condition, action_sql = _require_match(
            pattern, when_clause
        )
        actions = target_only if by_source else source_only if not_matched else matched
        if action_sql.upper().startswith("INSERT") != (actions is source_only):
            raise TableError(f"MERGE cannot do this: WHEN {when_clause}")
        actions.append(
            Action(
                expr(condition or "true"),
                _parse_merge_action(table, alias, source_df, action_sql),
            )
        )
    merged_df = merge(
        _read_with_alias(table, alias),
        source_df,
        expr(join_condition),
        matched,
        source_only,
        target_only,
    )
    return build_rows_rewrite(table.layout(), merged_df)


def _parse_merge_action(
    table: Table, alias: str, source_df: DataFrame, text: str
) -> dict[str, Column] | None:
    if text.upper() == "DELETE":
        return None
    if clauses(r"(UPDATE SET|INSERT)\s*\*", text):
        return {name: source_df[quote(name)] for name in table.rows().columns}
    if groups := clauses(r"UPDATE SET\b(.+)", text):
        return _resolve_assignments(table, alias, _parse_assignments(groups[0]))
    names, values = (
        split_at(",", group)
        for group in _require_match(r"INSERT\s*\((.+)\)\s*VALUES\s*\((.+)\)", text)
    )
    defaults = {
        field.name: expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
        for field in table.layout().columns
    }
    return defaults | _resolve_assignments(
        table, alias, zip(names, values, strict=True)
    )


def _parse_assignments(text: str) -> list[list[str]]:
    return [
        _require_match(rf"({QUALIFIED_NAME})\s*=(.+)", assignment)
        for assignment in split_at(",", text)
    ]


def _resolve_assignments(
    table: Table, alias: str, assignments: Iterable[Iterable[str]]
) -> dict[str, Column]:
    """Map each assigned column, named as in the table's schema, to its value expression."""
    layout, values = table.layout(), {}
    for target, value in assignments:
        *qualifiers, name = parse_identifiers(target.lower())
        if qualifiers not in ([], [unquote(alias).lower() or table.name]):
            raise ColumnError(f"Only whole columns can be assigned, not {target}")
        if (column := layout.column_named(name)) in values:
            raise ColumnError(f"{column} is assigned twice")
        values[column] = expr(value)
    return values


def _read_with_alias(table: Table, alias: str) -> DataFrame:
    return table.latest_rows().alias(unquote(alias)) if alias else table.latest_rows()


def _require_match(pattern: str, text: str) -> list[str]:
    if (groups := clauses(pattern, text)) is None:
        raise TableError(f"This part of the statement is not understood: {text}")
    return groups
