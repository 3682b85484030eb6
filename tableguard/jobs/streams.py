"""Catch-up runs of the streaming jobs.

Each job processes the files that arrived since its last run with the same output directory, then stops and returns
the stored result. To run a job continuously, start its class from ``tableguard.streaming`` with a trigger interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import Inputs
from tableguard.streaming.approvals import ApprovalGate
from tableguard.streaming.audit import DeployAttempts, FailureAlerts
from tableguard.streaming.drift import DriftCounts
from tableguard.streaming.reviews import ScriptReviews
from tableguard.streaming.snapshots import RestorePoints


def review_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Review each pushed script once, producing its risk assessment and rollback script."""
    inputs = Inputs(spark, data_dir)
    job = ScriptReviews(
        spark,
        OutputStore(spark, output_dir).path("script_reviews"),
        inputs["snapshot_records"],
    )
    return job.catch_up(inputs.stream("change_scripts"))


def approval_gate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match pushes that contain a drop with their approval responses. Requests time out after 24 hours."""
    inputs = Inputs(spark, data_dir)
    job = ApprovalGate(spark, OutputStore(spark, output_dir).path("approval_gate"))
    return job.catch_up(inputs.stream("change_scripts"), inputs.stream("approvals"))


def audit_failures_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each schema and hour in which statements failed."""
    job = FailureAlerts(spark, OutputStore(spark, output_dir).path("failure_alerts"))
    return job.catch_up(Inputs(spark, data_dir).stream("audit_log"))


def deploy_attempts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_minutes: int = 5,
) -> DataFrame:
    """Sessionize audit rows into deployment attempts, using a gap of ``pause_minutes`` to split a commit's retries."""
    outputs = OutputStore(spark, output_dir)
    job = DeployAttempts(
        spark, outputs.path("deploy_attempts"), timedelta(minutes=pause_minutes)
    )
    return outputs.publish_table(
        "attempts", job.catch_up(Inputs(spark, data_dir).stream("audit_log"))
    )


def latest_snapshot_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest restore point for each table."""
    job = RestorePoints(spark, OutputStore(spark, output_dir).path("restore_points"))
    return job.catch_up(Inputs(spark, data_dir).stream("snapshot_records"))


def drift_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute a schema's drift counts whenever one of its manifests arrives."""
    inputs = Inputs(spark, data_dir)
    job = DriftCounts(
        spark,
        OutputStore(spark, output_dir).path("drift_counts"),
        inputs["live_tables"],
    )
    return job.catch_up(inputs.stream("manifests"))
