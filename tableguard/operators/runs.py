"""Derive each script's run status from the audit log. Scripts that share a commit are evaluated separately."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from tableguard.functions.statements import inserted_table, split_script
from tableguard.operators.audit import EXECUTE, FAILED, SUCCESS, get_executions
from tableguard.operators.statements import split_statements
from tableguard.plans.joins import skew_join
from tableguard.plans.timeline import Timeline, position

NOT_RUN, INTERRUPTED = "NOT_RUN", "INTERRUPTED"
_COMMIT_STATEMENT_KEY = ["commit_id", "statement"]


def run_status(statements: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add the ``status`` and ``logged_at`` of each statement's first attempt, and its script's ``run_failed`` flag.

    The k-th occurrence of a statement in a script joins to the commit's k-th audit row with the same text, so extra
    rows from retries are ignored. ``is_repeat`` flags occurrences after the first. Audit rows are ranked only for
    those, so a caller that filters them out and does not use ``run_failed`` avoids the cost of ranking.
    """
    # A script is one input row. Its statements share their commit, and so compress well when shuffled together.
    numbered = _with_occurrence_number(statements.repartition("script_id"))
    first_occurrences = numbered.filter("occurrence = 1").withColumn(
        "is_repeat", lit(False)
    )
    repeat_occurrences = numbered.filter("occurrence > 1").withColumn(
        "is_repeat", lit(True)
    )
    # Timeline treats null keys as empty strings, so fill them here to keep both joins consistent.
    audit_log = audit_log.fillna("", _COMMIT_STATEMENT_KEY)
    return (
        _with_earliest_attempt(first_occurrences, audit_log)
        .unionByName(_with_ranked_attempt(repeat_occurrences, audit_log))
        .withColumn("status", coalesce("status", lit(NOT_RUN)))
        .withColumn(
            "run_failed",
            bool_or(col("status") == FAILED).over(Window.partitionBy("script_id")),
        )
        .drop("occurrence")
    )


def with_statement_progress(statements: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add ``done`` and ``has_failed``. The k-th occurrence of a statement is done after k successful executions."""
    outcomes = (
        get_executions(audit_log)
        .groupBy(*_COMMIT_STATEMENT_KEY)
        .agg(
            count_if(col("status") == SUCCESS).alias("n_succeeded"),
            bool_or(col("status") == FAILED).alias("has_failed"),
        )
    )
    return (
        skew_join(_with_occurrence_number(statements), outcomes, _COMMIT_STATEMENT_KEY)
        .fillna({"n_succeeded": 0, "has_failed": False})
        .withColumn("done", col("occurrence") <= col("n_succeeded"))
        .drop("occurrence", "n_succeeded")
    )


def find_stopped_runs(statements: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return the first incomplete statement (``resume_seq``) and ``stop_reason`` of each started, unfinished script."""
    started_commits = (
        audit_log.filter(col("action") == EXECUTE).select("commit_id").distinct()
    )
    unfinished_scripts = (
        with_statement_progress(statements, audit_log)
        .filter(~col("done"))
        .groupBy("script_id", "commit_id")
        .agg(
            F.min("seq").alias("resume_seq"),
            min_by("has_failed", "seq").alias("has_failed"),
        )
    )
    return skew_join(
        unfinished_scripts, started_commits, ["commit_id"], "inner"
    ).select(
        "script_id",
        "resume_seq",
        when(col("has_failed"), FAILED).otherwise(INTERRUPTED).alias("stop_reason"),
    )


def resume_plan(scripts: DataFrame, stopped_runs: DataFrame) -> DataFrame:
    """Add each stopped run's remaining statements (``remaining_sql``, one per line) and their count ``n_remaining``."""
    remaining = F.filter(
        split_script(col("sql_text")), lambda _, seq: seq >= col("resume_seq")
    )
    return (
        stopped_runs.join(scripts.select("script_id", "sql_text"), "script_id")
        .withColumn("remaining", remaining)
        .withColumns(
            {
                "n_remaining": size("remaining").cast("long"),
                "remaining_sql": array_join("remaining", "\n"),
            }
        )
        .drop("sql_text", "remaining")
    )


def retry_double_writes(scripts: DataFrame, statement_runs: DataFrame) -> DataFrame:
    """Return inserts that succeeded in multiple attempts of their script. Only retried scripts are split."""
    reapplied = (
        statement_runs.filter(col("status") == SUCCESS)
        .groupBy("script_id", "seq", "attempt")
        .agg(F.min("logged_at").alias("applied_at"))
        .groupBy("script_id", "seq")
        .agg(
            count("*").alias("n_applied"),
            F.min("applied_at").alias("first_applied_at"),
            F.max("applied_at").alias("last_applied_at"),
        )
        .filter("n_applied > 1")
    )
    retried_scripts = scripts.join(
        reapplied.select("script_id").distinct(), "script_id", "left_semi"
    )
    table_key_columns = {
        "schema_name": lower("schema_name"),
        "table_name": inserted_table(col("statement")),
    }
    inserts = (
        split_statements(retried_scripts)
        .withColumns(table_key_columns)
        .select("script_id", "seq", *table_key_columns)
    )
    return inserts.dropna(subset="table_name").join(reapplied, ["script_id", "seq"])


def _with_earliest_attempt(statements: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Join each statement to its commit's earliest matching audit row, partially aggregating before the shuffle."""
    earliest = F.min(struct("logged_at", "status")).alias("earliest")
    attempts = get_executions(audit_log).groupBy(*_COMMIT_STATEMENT_KEY).agg(earliest)
    return skew_join(
        statements,
        attempts.select(*_COMMIT_STATEMENT_KEY, "earliest.*"),
        _COMMIT_STATEMENT_KEY,
    )


def _with_ranked_attempt(statements: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Join each statement to the audit row for its ``occurrence``. Only rows that match a statement are ranked."""
    # The keys are distinct, so they partition evenly. A hash join avoids sorting a hot key's audit rows in one task.
    statement_keys = (
        statements.select(*_COMMIT_STATEMENT_KEY).distinct().hint("shuffle_hash")
    )
    attempts = Timeline(
        _COMMIT_STATEMENT_KEY, "logged_at", ["status", "schema_name"]
    ).annotate(
        get_executions(
            skew_join(audit_log, statement_keys, _COMMIT_STATEMENT_KEY, "left_semi")
        ),
        occurrence=position(),
    )
    return skew_join(
        statements, attempts.drop("schema_name"), [*_COMMIT_STATEMENT_KEY, "occurrence"]
    )


def _with_occurrence_number(statements: DataFrame) -> DataFrame:
    statement_window = Window.partitionBy("script_id", "statement").orderBy("seq")
    return statements.withColumn(
        "occurrence", row_number().over(statement_window).cast("long")
    )
