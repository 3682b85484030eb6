"""Reports on snapshot availability, coverage and restore impact."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.operators import reverts, snapshots
from tableguard.operators.history import extract_table_changes
from tableguard.operators.risk import risky_targets
from tableguard.operators.statements import split_statements
from tableguard.sources.tables import Inputs


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshot records with the warehouse to identify healthy, missing and orphaned backup tables."""
    inputs = Inputs(spark, data_dir)
    return snapshots.snapshot_health(inputs["snapshot_records"], inputs["live_tables"])


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each executed risky change can still be rolled back from a snapshot."""
    inputs = Inputs(spark, data_dir)
    targets = risky_targets(split_statements(inputs["change_scripts"]))
    return snapshots.snapshot_coverage(
        targets, inputs["audit_log"], inputs["snapshot_records"], inputs["live_tables"]
    )


def recovery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest snapshot before each executed drop or truncate, and its age at that time."""
    inputs = Inputs(spark, data_dir)
    return snapshots.recovery_points(
        extract_table_changes(inputs["audit_log"]), inputs["snapshot_records"]
    )


def snapshot_expiry_plan(
    spark: SparkSession, data_dir: str, cutoff_stamp: str = "20241202_000000"
) -> DataFrame:
    """List snapshots older than the cutoff that are eligible for expiry, with their sizes. Nothing is dropped."""
    return snapshots.snapshot_expiry_plan(
        Inputs(spark, data_dir)["live_tables"], cutoff_stamp
    )


def revert_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to restore for each revert, the snapshot to use and whether it still exists."""
    inputs = Inputs(spark, data_dir)
    plan = reverts.revert_restore_plan(
        inputs["git_commits"], inputs["snapshot_records"]
    )
    return snapshots.with_copy_exists(plan, inputs["live_tables"], "restorable").select(
        "revert_commit",
        "schema_name",
        "table_name",
        "reverted_commit",
        "stamp",
        "backup_table",
        "restorable",
    )


def revert_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later changes from other commits that each revert's restore would overwrite."""
    inputs = Inputs(spark, data_dir)
    plan = reverts.revert_restore_plan(
        inputs["git_commits"], inputs["snapshot_records"]
    )
    return reverts.revert_collateral(plan, extract_table_changes(inputs["audit_log"]))
