"""Reports derived from the audit log and the commit graph."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.statements import strip_leading_comments
from tableguard.operators import audit, history, lineage, replay
from tableguard.plans.scratch import materialize
from tableguard.sources.tables import Inputs


def table_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned history of changes applied to each table."""
    versions = history.table_change_history(
        history.extract_table_changes(Inputs(spark, data_dir)["audit_log"])
    )
    return versions.select(
        *history.TABLE_KEY,
        "version",
        "operation",
        "renamed_to",
        "commit_id",
        "statement",
        "logged_at",
        "valid_to"
    )


def concurrent_table_changes(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Find tables changed by different commits within ``span_minutes``, where rolling back one affects the other."""
    changes = history.extract_table_changes(Inputs(spark, data_dir)["audit_log"])
    return history.concurrent_table_changes(changes, timedelta(minutes=span_minutes))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes by schema and month."""
    return audit.audit_summary(Inputs(spark, data_dir)["audit_log"])


def failure_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each schema's streaks of failed deployments and the time to the next successful one."""
    return audit.failure_recovery_time(Inputs(spark, data_dir)["audit_log"])


def approx_audit_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of deployed commits and statements, per month and overall."""
    return audit.estimate_audit_distinct_counts(Inputs(spark, data_dir)["audit_log"])


def approx_statement_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case durations per statement type, including snapshot time."""
    return audit.estimate_statement_durations(Inputs(spark, data_dir)["audit_log"])


def frequent_failure_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statement patterns that account for the most failures."""
    return audit.frequent_failure_shapes(Inputs(spark, data_dir)["audit_log"])


def commit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order commits and pushes by ancestry, since commit timestamps are unreliable."""
    inputs = Inputs(spark, data_dir)
    return lineage.commit_order(inputs["git_commits"], inputs["change_scripts"])


def revert_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of reverts to determine whether each revert undoes or reapplies the original commit."""
    return lineage.revert_chains(Inputs(spark, data_dir)["git_commits"])


def table_rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rename to the table's final name, so that old snapshots can be matched to it."""
    return lineage.table_rename_lineage(table_change_history(spark, data_dir))


def drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the views that would break, directly or transitively, if a table or view were dropped."""
    return lineage.drop_impact(Inputs(spark, data_dir)["audit_log"])


def broken_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live views that depend, directly or transitively, on a table or view that is no longer listed."""
    inputs = Inputs(spark, data_dir)
    return lineage.broken_views(inputs["audit_log"], inputs["live_tables"])


def table_column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each table's columns after every audited change, across renames and copies."""
    audit_log = Inputs(spark, data_dir)["audit_log"]
    changes = history.extract_table_changes(
        audit_log.withColumn(
            "statement", strip_leading_comments(audit_log["statement"])
        )
    )
    states = replay.compute_table_states(replay.with_effects(changes))
    return states.select(
        *history.TABLE_KEY,
        "logged_at",
        "commit_id",
        "statement",
        "is_present",
        "is_complete",
        "columns"
    )


def replay_schema(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Replay the audited DDL, up to ``as_of`` if given, and compare each table's state with the live listing."""
    states = materialize(
        replay.get_states_as_of(table_column_history(spark, data_dir), as_of).drop(
            "statement"
        )
    )
    return replay.compare_with_listing(states, Inputs(spark, data_dir)["live_tables"])
