"""Reports on run outcomes and plans for resuming or rolling back runs."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.operators import history, rollback, runs
from tableguard.operators.statements import split_statements
from tableguard.plans.scratch import materialize
from tableguard.reports.scripts import detect_ddl
from tableguard.sources.tables import Inputs


def invert_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a rollback statement or an explanatory note for each DDL statement other than a DROP."""
    return rollback.invert_ddl(detect_ddl(spark, data_dir)).select(
        "script_id", "seq", "table_name", "undo_text"
    )


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each DROP, generate the steps to restore the table from its snapshot, or a note if none is recorded."""
    steps = rollback.restore_plan(
        detect_ddl(spark, data_dir), Inputs(spark, data_dir)["snapshot_records"]
    )
    return steps.select("script_id", "seq", "sub", "table_name", "undo_text")


def rollback_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full rollback script for each script from its rollback steps and recorded snapshots."""
    inputs = Inputs(spark, data_dir)
    scripts = inputs["change_scripts"]
    return rollback.build_rollback_scripts(
        scripts.select("script_id"),
        split_statements(scripts),
        inputs["snapshot_records"],
    )


def unsafe_rollback_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where undoing ``CREATE TABLE IF NOT EXISTS`` would drop a table that is older than the push."""
    inputs = Inputs(spark, data_dir)
    changes = history.extract_table_changes(inputs["audit_log"])
    return history.unsafe_rollback_drops(
        split_statements(inputs["change_scripts"]), changes
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each statement of each script succeeded, failed or never ran."""
    inputs = Inputs(spark, data_dir)
    statuses = runs.run_status(
        split_statements(inputs["change_scripts"]), inputs["audit_log"]
    )
    return statuses.select("script_id", "seq", "status", "logged_at", "run_failed")


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stop reason and remaining statements for each incomplete run."""
    inputs = Inputs(spark, data_dir)
    return runs.resume_plan(inputs["change_scripts"], _find_stopped_runs(inputs))


def retry_double_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts that were applied more than once because their script was retried from the beginning."""
    inputs = Inputs(spark, data_dir)
    return runs.retry_double_writes(inputs["change_scripts"], inputs["statement_runs"])


def failed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollback script for each incomplete run, covering only the statements that were applied."""
    inputs = Inputs(spark, data_dir)
    stopped_runs = materialize(_find_stopped_runs(inputs))
    return rollback.failed_run_rollback(
        inputs["change_scripts"], stopped_runs, inputs["snapshot_records"]
    )


def _find_stopped_runs(inputs: Inputs) -> DataFrame:
    return runs.find_stopped_runs(
        split_statements(inputs["change_scripts"]), inputs["audit_log"]
    )
