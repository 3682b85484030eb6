"""Release gate: reverts trigger a restore, safe DDL is executed, and irreversible DDL requires approval."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lower,
    struct,
    when,
)

from tableguard.functions.commits import is_revert, extract_reverted_commit
from tableguard.functions.times import SECOND, elapsed, interval_literal
from tableguard.operators.audit import SUCCESS, get_executions
from tableguard.operators.risk import script_risk
from tableguard.plans.joins import flag_matches, skew_join

APPROVAL_TIMEOUT = timedelta(minutes=1440)
APPROVED = "APPROVED"
REFUSED = "REFUSED"
UNANSWERED = "NONE"
RESTORE = "RESTORE"
SKIP = "SKIP"
EXECUTE = "EXECUTE"
BLOCKED = "BLOCKED"


def flag_reverts(commits: DataFrame) -> DataFrame:
    """Add ``is_revert`` and ``reverted_commit`` columns parsed from the commit message."""
    message = col("message")
    return commits.withColumns(
        {
            "is_revert": is_revert(message),
            "reverted_commit": extract_reverted_commit(message),
        }
    )


def with_revert_flag(scripts: DataFrame, commits: DataFrame) -> DataFrame:
    """Add an ``is_revert`` flag to ``scripts``, defaulting to false for unknown commits."""
    return flag_matches(
        scripts, commits.filter(is_revert(col("message"))), ["commit_id"], "is_revert"
    )


def get_first_responses(
    scripts: DataFrame, approvals: DataFrame, timeout: timedelta = APPROVAL_TIMEOUT
) -> DataFrame:
    """Return each script's earliest response, if any, between its push and the timeout. Ties resolve to a refusal."""
    responses = approvals.filter(col("approved").isNotNull())
    return (
        skew_join(
            responses, scripts.select("script_id", "pushed_at"), ["script_id"], "inner"
        )
        .filter(
            col("answered_at").between(
                col("pushed_at"), col("pushed_at") + interval_literal(timeout)
            )
        )
        .groupBy("script_id")
        .agg(F.min(struct("answered_at", "approved")).alias("answer"))
        .select("script_id", "answer.*")
    )


def approval_label(default_label: str = UNANSWERED) -> Column:
    """Map the boolean ``approved`` column to a status label, using ``default_label`` for nulls."""
    return (
        when(col("approved"), APPROVED)
        .when(~col("approved"), REFUSED)
        .otherwise(default_label)
    )


def decide(needs_approval: Column) -> Column:
    """Derive the release decision from the ``is_revert``, ``n_ddl`` and ``approved`` columns."""
    return (
        when(col("is_revert"), RESTORE)
        .when(col("n_ddl") == 0, SKIP)
        .when(~needs_approval | col("approved"), EXECUTE)
        .otherwise(BLOCKED)
    )


def release_decision(
    scripts: DataFrame, commits: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Compute ``approval`` and ``decision`` per script. ``strict_decision`` also gates truncates and column drops."""
    assessed_scripts = with_revert_flag(script_risk(scripts), commits)
    scripts_with_responses = assessed_scripts.join(
        get_first_responses(scripts, approvals), "script_id", "left"
    )
    return scripts_with_responses.withColumns(
        {
            "approval": approval_label(),
            "decision": decide(col("is_drop")),
            "strict_decision": decide(col("is_drop") | col("destroys_data")),
        }
    )


def approval_turnaround(scripts: DataFrame, approvals: DataFrame) -> DataFrame:
    """Summarize approval outcomes and the wait times of answered requests per schema.

    The exact median scales to any schema: it merges per-value counts, and there are at most 86,401 distinct wait times.
    """
    requests = (
        script_risk(scripts)
        .filter("is_drop")
        .join(get_first_responses(scripts, approvals), "script_id", "left")
    )
    return (
        requests.withColumn(
            "wait", elapsed(col("pushed_at"), col("answered_at"), SECOND)
        )
        .groupBy(lower("schema_name").alias("schema_name"))
        .agg(
            count("*").alias("n_requests"),
            count_if("approved").alias("n_approved"),
            count_if(~col("approved")).alias("n_refused"),
            count_if(col("approved").isNull()).alias("n_timed_out"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)")
            .cast("long")
            .alias("median_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def premature_runs(
    scripts: DataFrame, approvals: DataFrame, statement_runs: DataFrame
) -> DataFrame:
    """Find approved scripts with statements logged before the approval, and report how early they ran."""
    approved_df = (
        get_first_responses(scripts, approvals)
        .filter("approved")
        .selectExpr("script_id", "answered_at AS approved_at")
    )
    early_runs = (
        skew_join(statement_runs, approved_df, ["script_id"], "inner")
        .filter("logged_at < approved_at")
        .distinct()
    )
    run_stats = early_runs.groupBy("script_id", "approved_at").agg(
        F.min("logged_at").alias("first_run_at"),
        count("*").alias("n_early"),
        count_if(col("status") == SUCCESS).alias("n_succeeded"),
    )
    lead_seconds = elapsed(col("first_run_at"), col("approved_at"), SECOND).alias(
        "lead_seconds"
    )
    return run_stats.select(
        "script_id",
        "first_run_at",
        "approved_at",
        lead_seconds,
        "n_early",
        "n_succeeded",
    )


def gate_violations(decisions: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find commits whose statements ran even though none of their scripts received an EXECUTE decision."""
    unreleased_commits = (
        decisions.groupBy("commit_id")
        .agg(
            F.min(struct("script_id", "decision")).alias("first_script"),
            bool_or(col("decision") == EXECUTE).alias("released"),
        )
        .filter(~col("released"))
        .select("commit_id", "first_script.*")
    )
    run_stats = (
        get_executions(audit_log)
        .groupBy("commit_id")
        .agg(
            count("*").alias("n_attempted"),
            count_if(col("status") == SUCCESS).alias("n_succeeded"),
            F.min("logged_at").alias("first_run_at"),
        )
    )
    return unreleased_commits.join(run_stats, "commit_id")
