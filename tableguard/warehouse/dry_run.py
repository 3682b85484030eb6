"""Dry-run a script against live data without modifying it, so an approver can preview its effects.

Statements are executed in a scratch schema. Each table the script writes to is copied there just before its first
write; tables that are only read are exposed as views of the live tables. Existing views still read the live tables.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableguard import files
from tableguard.operators.inventory import get_listings
from tableguard.sources.literal import create_literal_df
from tableguard.warehouse.apply import parse_script_statements
from tableguard.warehouse.catalog import (
    IDENTIFIER,
    QUALIFIED_NAME,
    Schema,
    Table,
    TableError,
    parse_identifiers,
)
from tableguard.warehouse.commands import STRING_LITERAL, clauses, recognise
from tableguard.warehouse.copies import to_lossless_layout
from tableguard.warehouse.layout import quote
from tableguard.warehouse.runner import StatementRunner

_REPORT_SCHEMA = (
    "table_name STRING, rows_before BIGINT, rows_after BIGINT, lost_columns ARRAY<STRING>, failed_seq BIGINT, "
    "failure STRING"
)
_QUERY_OR_OWN_VIEW = (
    r"((?:SELECT|WITH|VALUES|DESCRIBE|SHOW)\b(?!.*\bINSERT\b)"
    rf"|(?:CREATE(?: OR REPLACE)?|DROP) VIEW (?:IF (?:NOT )?EXISTS )?+(?!IDENTIFIER\b){IDENTIFIER}(?!\s*\.)).*"
)


def dry_run_script_file(schema: Schema, path: str) -> DataFrame:
    return dry_run_script(schema, files.read_text(schema.spark, path))


def dry_run_script(schema: Schema, sql_text: str | None) -> DataFrame:
    """Dry-run a script and return one row per referenced table that exists before or after the run.

    ``rows_before`` and ``rows_after`` are null when the table does not exist, and ``lost_columns`` lists the original
    columns that are no longer present. On failure, every row has the statement's position in ``failed_seq`` and the
    error in ``failure``; if no tables are involved, the failure is reported in a row of its own. Statements that could
    modify anything outside the scratch schema fail.
    """
    statements = parse_script_statements(schema, sql_text)
    trial_schema = Schema.scratch(schema.spark, schema.clock)
    identifiers = {
        name
        for text in statements
        for name in parse_identifiers(re.sub(STRING_LITERAL, " ", text.lower()))
    }
    try:
        before = _profile_tables(schema, identifiers)
        for name in before:
            trial_schema.execute(
                f"CREATE VIEW {quote(name)} AS SELECT * FROM {Table(schema, name)}"
            )
        failure = _try_statements(statements, schema, trial_schema, set(before))
        after = _profile_tables(trial_schema, identifiers)
    finally:
        schema.spark.sql(f"DROP SCHEMA {trial_schema} CASCADE")

    def build_report_row(name: str) -> dict:
        (n_before, cols_before), (n_after, cols_after) = (
            stats.get(name, (None, [])) for stats in (before, after)
        )
        lost_cols = [
            column
            for column in cols_before
            if column.lower() not in map(str.lower, cols_after)
        ]
        return {
            "table_name": name,
            "rows_before": n_before,
            "rows_after": n_after,
            "lost_columns": lost_cols,
            **failure,
        }

    report_rows = [build_report_row(name) for name in before | after]
    return create_literal_df(
        schema.spark,
        _REPORT_SCHEMA,
        [failure] if failure and not report_rows else report_rows,
    )


def _profile_tables(
    schema: Schema, names: set[str]
) -> dict[str, tuple[int, list[str]]]:
    """Return the row count and column names of each table in ``names`` that exists in the schema."""
    existing_tables = (
        get_listings(schema.listing())
        .filter(col("table_name").isin(sorted(names)))
        .collect()
    )
    table_dfs = {
        row.table_name: Table(schema, row.table_name).latest_rows()
        for row in existing_tables
    }
    return {name: (df.count(), df.columns) for name, df in table_dfs.items()}


def _try_statements(
    statements: list[str],
    live_schema: Schema,
    trial_schema: Schema,
    uncopied_tables: set[str],
) -> dict:
    runner = StatementRunner(trial_schema, protect=lambda table: None)
    for seq, statement in enumerate(statements):
        try:
            statement = _redirect_to_trial_schema(statement, live_schema, trial_schema)
            if (
                table := _resolve_write_target(statement, trial_schema)
            ) and table.name in uncopied_tables:
                live_table = Table(live_schema, table.name)
                layout = to_lossless_layout(live_table.layout())
                trial_schema.execute(f"DROP VIEW {table}")
                table.create(layout)
                table.insert(live_table.rows())
                uncopied_tables.remove(table.name)
            runner.execute(statement, writer=str(seq))
        except Exception as error:
            return {"failed_seq": seq, "failure": str(error)}
    return {}


def _redirect_to_trial_schema(
    statement: str, live_schema: Schema, trial_schema: Schema
) -> str:
    """Rewrite names in ``statement`` that are qualified with ``live_schema`` to use ``trial_schema``."""

    def redirect(match: re.Match) -> str:
        parts = parse_identifiers((match["name"] or "").lower())
        parts = (
            parts[1:] if len(parts) > 2 and parts[0] == live_schema.catalog else parts
        )
        is_live = len(parts) > 1 and parts[0] == live_schema.name.lower()
        return (
            ".".join([str(trial_schema), *map(quote, parts[1:])])
            if is_live
            else match[0]
        )

    return re.sub(f"{STRING_LITERAL}|(?P<name>{QUALIFIED_NAME})", redirect, statement)


def _resolve_write_target(statement: str, trial_schema: Schema) -> Table | None:
    """Return the table a statement writes to, if any. Raise if it could modify anything outside ``trial_schema``."""
    if clauses(_QUERY_OR_OWN_VIEW, statement):
        return None
    if command := recognise(statement):
        tables = [
            trial_schema.table(name)
            for name in (
                command.name,
                *(clauses(r"RENAME TO\b(.+)", command.rest) or []),
            )
        ]
        in_trial_schema = all(
            str(table.schema) == str(trial_schema) and table.name != "identifier"
            for table in tables
        )
        if in_trial_schema and not clauses(
            r""".*\b(LOCATION\s*R?['"]|OPTIONS\s*\(|SERDEPROPERTIES).*""", command.rest
        ):
            return tables[0]
    raise TableError("This statement could change something outside the trial")
