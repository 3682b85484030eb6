"""Change set pipeline stages: detection, parsing, classification and rollback generation.

Downstream stages read the ``changeset_files`` input table, or the detection stage's output if ``changeset_dir`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, size

from tableguard.operators.gate import with_revert_flag
from tableguard.operators.labels import BY_MODEL, label_changesets, model_verdicts
from tableguard.operators.rollback import build_changeset_rollbacks
from tableguard.operators.statements import build_changesets
from tableguard.sources.changesets import (
    build_changeset_documents,
    explode_changesets,
    parse_changesets,
    read_published_changesets,
)
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import Inputs


def detect_changes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each push's DDL as a JSON change set in ``changesets``, flagging drops and reverts.

    A missing script produces an empty change set. Returns the contents of the published change sets.
    """
    inputs = Inputs(spark, data_dir)
    pushes = with_revert_flag(
        build_changesets(inputs["change_scripts"]), inputs["git_commits"]
    )
    documents = build_changeset_documents(pushes, "script_id", "is_revert")
    published = OutputStore(spark, output_dir).publish_json("changesets", documents)
    return published.select(
        "script_id",
        "commit_id",
        col("ddls.statement").alias("statements"),
        col("ddls.type").alias("ddl_types"),
        "is_drop",
        "is_revert",
    )


def read_changesets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changeset_dir: str | None = None,
) -> DataFrame:
    """Return one row per DDL statement of every valid change set. Invalid files are quarantined with a reason."""
    return explode_changesets(
        _load_valid_changesets(
            Inputs(spark, data_dir), OutputStore(spark, output_dir), changeset_dir
        )
    )


def classify_changesets_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changeset_dir: str | None = None,
) -> DataFrame:
    """Label the DDL statements of every valid change set and publish the result to ``labelled_changesets``.

    Uses the model's verdict where available and falls back to the rule. Returns each file's labels, the number of
    fallback labels, and whether any statement requires approval.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    labelled = label_changesets(
        _load_valid_changesets(inputs, outputs, changeset_dir),
        model_verdicts(inputs["model_replies"]),
    )
    return outputs.publish_json("labelled_changesets", labelled).select(
        "file_id",
        col("ddls.classification").alias("labels"),
        size(array_remove("ddls.label_source", BY_MODEL))
        .cast("long")
        .alias("n_fallback"),
        "needs_approval",
    )


def generate_rollback_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changeset_dir: str | None = None,
) -> DataFrame:
    """Publish a rollback script for every valid change set to ``rollback_scripts``, without executing any."""
    outputs = OutputStore(spark, output_dir)
    scripts = build_changeset_rollbacks(
        _load_valid_changesets(Inputs(spark, data_dir), outputs, changeset_dir)
    )
    return outputs.publish_table(
        "rollback_scripts", scripts.select("file_id", "rollback_sql", "n_lines")
    )


def _load_valid_changesets(
    inputs: Inputs, outputs: OutputStore, changeset_dir: str | None
) -> DataFrame:
    raw_files = (
        read_published_changesets(inputs.spark, changeset_dir)
        if changeset_dir
        else inputs["changeset_files"]
    )
    return outputs.set_aside(
        "changeset_files", parse_changesets(raw_files), "json_text"
    )
