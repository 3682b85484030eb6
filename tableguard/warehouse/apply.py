"""Apply a change script to a schema.

Statements run in order, including non-DDL. Each table is snapshotted once per script, just before the first statement
that alters it or could lose its data, and each attempt is audited before the next one starts. The first failure stops
the run without rolling back. Reapplying the same script from the same commit resumes it: leading statements audited
as successful are skipped, and the original snapshots remain the restore points.

If the process crashes after a statement runs but before it is audited, the statement is re-executed on resume, unless
it was a table rewrite.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, conv, lit, sha2, substring

from tableguard import files
from tableguard.functions.statements import is_ambiguous
from tableguard.operators.audit import FAILED, SUCCESS
from tableguard.operators.rollback import build_rollback_scripts
from tableguard.operators.statements import split_statements
from tableguard.sources.literal import create_literal_df
from tableguard.warehouse.audit import AuditTrail
from tableguard.warehouse.catalog import Schema, Table
from tableguard.warehouse.ledger import Run, read_ledger
from tableguard.warehouse.runner import SESSION_STATEMENT, StatementRunner
from tableguard.warehouse.snapshots import snapshot_table
from tableguard.warehouse.staging import WRITTEN_BY


class AmbiguousScript(ValueError):
    """Raised before execution when a script cannot be reliably split into statements."""

    def __init__(self, ambiguous_statements: Sequence[str]):
        super().__init__(
            "Comments, inner semicolons or open quotes in:\n"
            + "\n".join(ambiguous_statements)
        )


class StatementFailed(RuntimeError):
    """Raised when a statement fails, with the error in ``__cause__``. Earlier statements are not rolled back."""

    def __init__(self, seq: int, statement: str, cause: Exception):
        super().__init__(f"Statement {seq} failed: {statement}\n{cause}")
        self.seq, self.statement = seq, statement


def apply_script_file(schema: Schema, path: str, run: Run) -> list[str]:
    """Apply the script at ``path``. A missing or empty file is a no-op."""
    return apply_script(schema, files.read_text(schema.spark, path), run)


def apply_script(schema: Schema, sql_text: str | None, run: Run) -> list[str]:
    """Apply a script and return the statements executed by this call. The script ID defaults to a hash of the text."""
    return list(apply_stepwise(schema, sql_text, run))


def apply_stepwise(schema: Schema, sql_text: str | None, run: Run) -> Iterator[str]:
    """Like :func:`apply_script`, but yield each statement after it is applied and audited."""
    yield from apply_steps(
        schema,
        list(enumerate(parse_script_statements(schema, sql_text))),
        _ensure_script_id(run, sql_text),
    )


def apply_steps(
    schema: Schema, steps: Sequence[tuple[int, str]], run: Run
) -> Iterator[str]:
    """Like :func:`apply_stepwise`, but take already parsed and validated ``(seq, statement)`` pairs.

    Leading statements that have already succeeded may be omitted, except for USE, SET and RESET.
    """
    audit_trail = AuditTrail(schema, run)
    snapshots_df = read_ledger(schema).filter(run.matches())
    snapshotted_tables = set(
        map(
            tuple,
            snapshots_df.select(
                "catalog_name", "schema_name", "original_table"
            ).collect(),
        )
    )

    def ensure_snapshot(table: Table) -> None:
        if (
            key := (table.schema.catalog, table.schema.name, table.name)
        ) not in snapshotted_tables:
            snapshot_table(schema, str(table), run)
            snapshotted_tables.add(key)

    runner = StatementRunner(schema, ensure_snapshot)
    n_applied = audit_trail.count_applied(steps)
    for index, (seq, statement) in enumerate(steps):
        writer_id = f"{run.commit_id}/{run.script_id}/{seq}"
        if index < n_applied:
            # Replay session statements to restore the previous attempt's session state.
            if SESSION_STATEMENT.match(statement):
                runner.execute(statement, writer_id)
            continue
        try:
            rewritten_table = runner.execute(statement, writer_id)
        except Exception as error:
            audit_trail.add(statement, FAILED, seq)
            raise StatementFailed(seq, statement, error) from error
        # Keep this outside the try block so an audit write error cannot mark an applied statement as failed.
        audit_trail.add(statement, SUCCESS, seq)
        if rewritten_table:
            rewritten_table.unmark(WRITTEN_BY)
        yield statement


def derive_rollback(
    schema: Schema, sql_text: str | None, run: Run, n_statements: int | None = None
) -> str:
    """Return the rollback script for ``sql_text``, or for its first ``n_statements`` statements.

    Restore steps for a dropped table are included only once the run has snapshotted it.
    """
    run = _ensure_script_id(run, sql_text)
    script_df = create_literal_df(
        schema.spark,
        "script_id BIGINT, sql_text STRING",
        [{**vars(run), "sql_text": sql_text}],
    )
    statements_df = split_statements(script_df)
    if n_statements is not None:
        statements_df = statements_df.filter(col("seq") < n_statements)
    snapshots_df = read_ledger(schema).filter(run.matches())
    return (
        build_rollback_scripts(
            script_df.select("script_id"), statements_df, snapshots_df
        )
        .first()
        .rollback_sql
    )


def parse_script_statements(schema: Schema, sql_text: str | None) -> list[str]:
    """Split a script into statements with the same expression used for review. Raise if the split is ambiguous."""
    script_df = create_literal_df(
        schema.spark, "sql_text STRING", [{"sql_text": sql_text}]
    )
    steps = sorted(
        split_statements(script_df)
        .withColumn("doubtful", is_ambiguous(col("statement")))
        .collect()
    )
    if ambiguous_statements := [step.statement for step in steps if step.doubtful]:
        raise AmbiguousScript(ambiguous_statements)
    return [step.statement for step in steps]


def derive_script_id(sql_text: Column) -> Column:
    """Return the default script ID used by :func:`apply_script`: the first 8 SHA-256 bytes as a signed long."""
    return conv(substring(sha2(coalesce(sql_text, lit("")), 256), 1, 16), 16, -10).cast(
        "long"
    )


def _ensure_script_id(run: Run, sql_text: str | None) -> Run:
    digest = hashlib.sha256((sql_text or "").encode()).digest()
    return (
        replace(run, script_id=int.from_bytes(digest[:8], signed=True))
        if run.script_id is None
        else run
    )
