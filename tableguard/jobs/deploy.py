"""Deploy a single push to the warehouse: review, gate, snapshot, apply, audit and reconcile, or restore on a revert."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, exists, size, struct, to_json

from tableguard import files
from tableguard.functions.commits import is_revert
from tableguard.functions.statements import destroys_data, split_script
from tableguard.models.asking import ModelFactory, fetch_model_verdicts
from tableguard.operators import gate
from tableguard.operators.labels import label_changesets, label_changesets_by_rule
from tableguard.operators.rollback import build_changeset_rollbacks
from tableguard.operators.statements import build_changesets
from tableguard.sources.changesets import build_changeset_documents, explode_changesets
from tableguard.sources.literal import create_literal_df
from tableguard.sources.outputs import OutputStore
from tableguard.warehouse.apply import (
    StatementFailed,
    apply_script,
    apply_script_file,
    derive_rollback,
)
from tableguard.warehouse.catalog import Clock, Schema, Table, utc_now
from tableguard.warehouse.ledger import Run
from tableguard.warehouse.reconcile import reconcile_schema
from tableguard.warehouse.restore import restore_reverted


@dataclass(frozen=True)
class Push:
    """A commit with its script file and its approval response, if any."""

    script_path: str
    commit_id: str
    message: str
    approved: bool | None = None


@dataclass(frozen=True)
class Deployment:
    """The result of deploying a push. ``drift`` is the reconciliation report, set only for an EXECUTE decision."""

    decision: str
    applied: Sequence[str] = ()
    restored: Sequence[Table] = ()
    drift: DataFrame | None = None


def deploy_push(
    schema: Schema,
    push: Push,
    manifest_path: str,
    output_dir: str | None = None,
    make_model: ModelFactory | None = None,
    strict: bool = False,
) -> Deployment:
    """Review a push, publish its ``<commit>/changeset.json`` and ``<commit>/rollback.sql``, and act on the decision.

    A revert restores what the reverted commit snapshotted, without approval and without running its script. DDL is
    labelled by ``make_model`` if given, else by the rule. With ``strict``, truncates and column drops need
    approval too. If a statement fails, the rollback script undoes only those before it.
    """
    spark = schema.spark
    commit_dir = OutputStore(schema.spark, output_dir).path(push.commit_id)
    sql_text = files.read_text(spark, push.script_path)
    script = create_literal_df(
        spark,
        "file_id BIGINT, commit_id STRING, message STRING, approved BOOLEAN, sql_text STRING",
        [{**vars(push), "file_id": 0, "sql_text": sql_text}],
    )
    review = _review_script(script, make_model, strict)
    files.write_text(spark, f"{commit_dir}/changeset.json", review.changeset)
    files.write_text(spark, f"{commit_dir}/rollback.sql", review.rollback_sql)

    if review.decision == gate.RESTORE:
        return Deployment(
            review.decision, restored=restore_reverted(schema, push.message)
        )
    if review.decision != gate.EXECUTE:
        return Deployment(review.decision)
    run = Run(push.commit_id)
    try:
        applied = apply_script(schema, sql_text, run)
    except StatementFailed as failure:
        files.write_text(
            spark,
            f"{commit_dir}/rollback.sql",
            derive_rollback(schema, sql_text, run, failure.seq),
        )
        raise
    if review.is_drop:
        # Regenerate the rollback script now that the snapshots it restores from exist.
        files.write_text(
            spark, f"{commit_dir}/rollback.sql", derive_rollback(schema, sql_text, run)
        )
    return Deployment(
        review.decision, applied=applied, drift=reconcile_schema(schema, manifest_path)
    )


def apply_in_catalog(
    spark: SparkSession,
    catalog: str,
    schema_name: str,
    script_path: str,
    commit_id: str,
    clock: Clock = utc_now,
) -> list[str]:
    """Apply or resume a script in the given catalog and schema, bypassing the gate.

    Snapshots, snapshot records and audit rows are stored there too, regardless of the session's current catalog and
    schema. An unknown catalog is rejected before anything runs.
    """
    return apply_script_file(
        Schema(spark, schema_name, clock, catalog), script_path, Run(commit_id)
    )


def _review_script(
    script: DataFrame, make_model: ModelFactory | None, strict: bool
) -> Row:
    is_destructive = exists(split_script(col("sql_text")), destroys_data)
    changeset = build_changesets(script.withColumn("destroys_data", is_destructive))
    if make_model is None:
        labelled = label_changesets_by_rule(changeset)
    else:
        labelled = label_changesets(
            changeset, fetch_model_verdicts(explode_changesets(changeset), make_model)
        )
    with_decision = (
        build_changeset_rollbacks(labelled)
        .withColumns({"is_revert": is_revert(col("message")), "n_ddl": size("ddls")})
        .withColumn(
            "decision",
            gate.decide(col("needs_approval") | (col("destroys_data") & strict)),
        )
    )
    changeset_json = to_json(
        struct("commit_id", "ddls", "is_drop"),
        {"pretty": "true", "ignoreNullFields": "true"},
    )
    return (
        build_changeset_documents(with_decision, "decision", "rollback_sql")
        .withColumn("changeset", changeset_json)
        .first()
    )
