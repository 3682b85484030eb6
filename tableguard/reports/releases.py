"""Reports on the release gate and its input labels."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.operators import gate, labels
from tableguard.sources.tables import Inputs


def flag_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag git revert commits and identify the commit that each one reverts."""
    return gate.flag_reverts(Inputs(spark, data_dir)["git_commits"]).select(
        "commit_id", "is_revert", "reverted_commit"
    )


def release_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's release decision (restore, skip, run or block) under the standard and strict gates."""
    return _decide_releases(Inputs(spark, data_dir)).select(
        "script_id", "approval", "decision", "strict_decision"
    )


def gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that ran even though the release gate should have prevented it."""
    inputs = Inputs(spark, data_dir)
    return gate.gate_violations(_decide_releases(inputs), inputs["audit_log"])


def premature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved scripts whose first statement was logged before approval was granted."""
    inputs = Inputs(spark, data_dir)
    return gate.premature_runs(
        inputs["change_scripts"], inputs["approvals"], inputs["statement_runs"]
    )


def approval_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval request outcomes and release wait times per schema."""
    inputs = Inputs(spark, data_dir)
    return gate.approval_turnaround(inputs["change_scripts"], inputs["approvals"])


def model_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw model replies into one verdict per statement, with counts of valid and conflicting replies."""
    return labels.model_verdicts(Inputs(spark, data_dir)["model_replies"]).drop(
        "first_asked_at"
    )


def model_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statement types on which the model and the fallback rule disagree."""
    return labels.model_rule_disagreement(model_verdicts(spark, data_dir))


def _decide_releases(inputs: Inputs) -> DataFrame:
    return gate.release_decision(
        inputs["change_scripts"], inputs["git_commits"], inputs["approvals"]
    )
