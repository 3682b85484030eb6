"""Preflight checks for scripts that pass the release gate. No statement is executed and no user table is touched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableguard.operators import gate
from tableguard.operators.history import extract_table_changes
from tableguard.operators.preflight import find_problems, build_presence_events
from tableguard.operators.reverts import revert_restore_plan
from tableguard.operators.statements import split_statements
from tableguard.plans.scratch import Workspace
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import Inputs


def get_released_scripts(inputs: Inputs) -> DataFrame:
    """Return the scripts that get an EXECUTE decision from the standard gate."""
    scripts = inputs["change_scripts"]
    decisions = gate.release_decision(
        scripts, inputs["git_commits"], inputs["approvals"]
    )
    return scripts.join(
        decisions.filter(col("decision") == gate.EXECUTE), "script_id", "left_semi"
    )


def release_preflight_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the statements that would make a released script fail and publish them to ``findings``.

    A statement is flagged if it starts with an unknown keyword, creates an existing table or modifies a missing one.
    """
    inputs = Inputs(spark, data_dir)
    restores = revert_restore_plan(inputs["git_commits"], inputs["snapshot_records"])
    with Workspace() as workspace:
        events = workspace.store(
            build_presence_events(extract_table_changes(inputs["audit_log"]), restores)
        )
        statements = workspace.store(
            split_statements(
                get_released_scripts(inputs).drop("commit_id", "file_path")
            )
        )
        findings = find_problems(statements, inputs["opening_tables"], events)
        return OutputStore(spark, output_dir).publish_table("findings", findings)
