"""Generate rollback scripts for manual review. This module never executes them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
)

from tableguard.functions import statements as stmt
from tableguard.functions.aggregates import collect_ordered_list
from tableguard.functions.undo import (
    build_restore_lines,
    build_rollback_script,
    build_rollback_line,
    extract_rollback_table,
)
from tableguard.operators.statements import split_statements

_SCRIPT_TABLE_KEY = ["script_id", "table_name"]


def invert_ddl(ddls: DataFrame) -> DataFrame:
    """Return the ``undo_text`` and target ``table_name`` of each DDL statement other than a DROP."""
    statement = col("statement")
    ddl_type = col("ddl_type")
    return (
        ddls.filter(ddl_type != "DROP")
        .withColumns(
            {
                "table_name": extract_rollback_table(statement, ddl_type),
                "undo_text": build_rollback_line(statement, ddl_type),
            }
        )
        .filter(col("undo_text").isNotNull())
    )


def restore_plan(ddls: DataFrame, snapshot_records: DataFrame) -> DataFrame:
    """For each DROP, return the steps (``sub``, ``undo_text``) that restore the table from the script's snapshot."""
    drops = ddls.filter(col("ddl_type") == "DROP").withColumn(
        "table_name", stmt.risky_table(col("statement"))
    )
    lines = posexplode(
        build_restore_lines(col("table_name"), col("backup_table"))
    ).alias("sub", "undo_text")
    return drops.join(
        _get_first_snapshots(snapshot_records), _SCRIPT_TABLE_KEY, "left"
    ).select("*", lines)


def build_rollback_scripts(
    scripts: DataFrame, statements: DataFrame, snapshot_records: DataFrame
) -> DataFrame:
    """Add ``rollback_sql``, which undoes each script's ``statements`` in reverse, plus ``n_steps`` and ``n_notes``."""
    lines_per_script = (
        _build_undo_steps(statements, snapshot_records)
        .groupBy("script_id")
        .agg(flatten(collect_ordered_list(col("lines"), -col("seq"))).alias("lines"))
    )
    all_lines = coalesce("lines", array())
    return (
        scripts.join(lines_per_script, "script_id", "left")
        .withColumns(
            {
                "rollback_sql": build_rollback_script(all_lines),
                "n_steps": size(all_lines).cast("long"),
                "n_notes": size(
                    F.filter(all_lines, lambda line: line.startswith("--"))
                ).cast("long"),
            }
        )
        .drop("lines")
    )


def failed_run_rollback(
    scripts: DataFrame, stopped_runs: DataFrame, snapshot_records: DataFrame
) -> DataFrame:
    """Build a rollback script for each stopped run, covering only the ``n_applied`` statements that took effect."""
    runs = (
        scripts.select("script_id", "sql_text")
        .join(stopped_runs, "script_id")
        .withColumnRenamed("resume_seq", "n_applied")
    )
    applied = split_statements(runs).filter(col("seq") < col("n_applied"))
    return build_rollback_scripts(
        stopped_runs.select("script_id", col("resume_seq").alias("n_applied")),
        applied,
        snapshot_records,
    )


def build_changeset_rollbacks(changesets: DataFrame) -> DataFrame:
    """Add ``rollback_sql`` and ``n_lines`` to change sets. No snapshot exists yet, so a DROP yields a SQL comment."""
    lines = array_compact(
        transform(
            reverse("ddls"),
            lambda ddl: build_rollback_line(ddl["statement"], ddl["type"]),
        )
    )
    return (
        changesets.withColumn("lines", lines)
        .withColumns(
            {
                "rollback_sql": build_rollback_script(col("lines")),
                "n_lines": size("lines").cast("long"),
            }
        )
        .drop("lines")
    )


def _get_first_snapshots(snapshot_records: DataFrame) -> DataFrame:
    """Return the earliest ``backup_table`` per script and table."""
    return (
        snapshot_records.filter(col("script_id").isNotNull())
        .groupBy("script_id", lower("original_table").alias("table_name"))
        .agg(
            F.min(struct("stamp", "backup_table"))["backup_table"].alias("backup_table")
        )
    )


def _build_undo_steps(statements: DataFrame, snapshot_records: DataFrame) -> DataFrame:
    """Build the rollback ``lines`` of each statement, excluding those superseded by a restore.

    Restoring a dropped table returns it to its snapshot, which predates the script's first risky statement on it.
    Undoing statements between the snapshot and the DROP could, for instance, drop a column the restored table lacks.
    """
    effects = _get_table_effects(statements).join(
        _get_first_snapshots(snapshot_records), _SCRIPT_TABLE_KEY, "left"
    )
    table_window = Window.partitionBy(*_SCRIPT_TABLE_KEY)
    seq = col("seq")
    is_restorable_drop = (col("ddl_type") == "DROP") & col("backup_table").isNotNull()
    snapshot_seq = F.min(when(col("is_risky"), seq)).over(table_window)
    last_restore_seq = F.max(when(is_restorable_drop, seq)).over(table_window)
    lines = when(
        is_restorable_drop, build_restore_lines(col("table_name"), col("backup_table"))
    ).otherwise(array("line"))
    return (
        effects.withColumn(
            "superseded",
            ((snapshot_seq <= seq) & (seq < last_restore_seq)).eqNullSafe(True),
        )
        .filter(col("line").isNotNull() & ~col("superseded"))
        .select("script_id", "seq", lines.alias("lines"))
    )


def _get_table_effects(statements: DataFrame) -> DataFrame:
    """Return each statement's effect per ``table_name``: a rollback ``line``, an ``is_risky`` flag, or both.

    A statement with unusual syntax can put one table at risk while its rollback targets another; this yields two rows.
    """
    statement = col("statement")
    ddl_type = col("ddl_type")
    risky_table = col("at_risk")
    rollback_table = col("undone")
    line = col("line")
    parsed = statements.withColumn(
        "ddl_type", stmt.statement_type(statement)
    ).withColumns(
        {
            "at_risk": stmt.risky_table(statement),
            "undone": extract_rollback_table(statement, ddl_type),
            "line": when(
                stmt.is_ddl(statement), build_rollback_line(statement, ddl_type)
            ),
        }
    )

    def build_effect(
        table_name: Column, is_risky: Column, rollback_line: Column
    ) -> Column:
        return struct(
            table_name.alias("table_name"),
            is_risky.alias("is_risky"),
            rollback_line.alias("line"),
        )

    rollback_effect = build_effect(rollback_table, risky_table == rollback_table, line)
    risk_effect = build_effect(risky_table, lit(True), lit(None))
    effects = when(
        risky_table.eqNullSafe(rollback_table), array(rollback_effect)
    ).otherwise(array(rollback_effect, risk_effect))
    exploded = parsed.select("script_id", "seq", "ddl_type", inline(effects))
    return exploded.dropna("all", subset=["table_name", "line"])
