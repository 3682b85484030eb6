"""Jobs that reconcile all schemas in bulk against the collected inventory of live tables.

These jobs do not access a catalog; use ``warehouse.reconcile`` to reconcile a single schema against one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tableguard.functions.times import timestamp_literal
from tableguard.operators.audit import FAILED, SUCCESS
from tableguard.operators.declarations import get_current_manifests, is_creatable
from tableguard.operators.drift import (
    MISSING,
    build_drift_audit_rows,
    build_drift_report,
)
from tableguard.session import SMALL_ARROW_BATCHES, settings
from tableguard.sources.batches import BatchLog
from tableguard.sources.manifests import (
    COLUMNS_TYPE,
    explode_manifests,
    parse_manifests,
)
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import SCHEMAS, Inputs
from tableguard.warehouse.catalog import Clock, utc_now


def scan_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per table entry of every valid manifest. Invalid manifests are quarantined with a reason."""
    return explode_manifests(
        _load_valid_manifests(Inputs(spark, data_dir), OutputStore(spark, output_dir))
    ).select(
        "manifest_id",
        "pos",
        "table_name",
        col("columns.name").alias("column_names"),
        col("columns.type").alias("column_types"),
    )


def reconcile_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Publish the missing and extra tables to ``drift``, with the SQL to repair them, and audit the extra ones."""
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    manifests = get_current_manifests(_load_valid_manifests(inputs, outputs))
    report = outputs.publish_table(
        "drift", build_drift_report(manifests, inputs["live_tables"]).drop("columns")
    )
    audit = BatchLog(spark, outputs.path("audit"), SCHEMAS["audit_log"])
    audit.append(
        audit.next_batch_id(),
        build_drift_audit_rows(report, timestamp_literal(clock())),
    )
    return report


def reconcile_auto_fix_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = utc_now,
    n_runs: int = 1,
) -> DataFrame:
    """Add the missing tables to the stored ``inventory``, seeded from ``live_tables``, and return the audit rows.

    A declared table that cannot be created is audited as FAILED without aborting the job. Extra tables are never
    removed. A second run verifies the first: any drift it still reports requires manual intervention.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    manifests = get_current_manifests(_load_valid_manifests(inputs, outputs))
    audit_schema = (
        f"{SCHEMAS['audit_log']}, run_no INT, table_name STRING, columns {COLUMNS_TYPE}"
    )
    audit = BatchLog(spark, outputs.path("auto_fix_audit"), audit_schema)
    inventory = BatchLog(spark, outputs.path("inventory"), SCHEMAS["live_tables"])
    inventory.append(0, inputs["live_tables"])

    first_run = inventory.next_batch_id()
    for run_no in range(first_run, first_run + n_runs):
        # Derive the inventory from the stored audit rows, so the next run recovers from a failure between the writes.
        attempts = build_drift_audit_rows(
            _add_creation_status(build_drift_report(manifests, inventory.read())),
            timestamp_literal(clock()),
        )
        audit.append(run_no - 1, attempts.withColumn("run_no", lit(run_no)))
        inventory.append(
            run_no, _get_created_tables(audit.read().filter(col("run_no") == run_no))
        )
    new_audit_rows = audit.read().filter(col("run_no") >= first_run)
    return new_audit_rows.select(
        "run_no",
        "schema_name",
        "table_name",
        "commit_id",
        "statement",
        "action",
        "status",
    )


def _load_valid_manifests(inputs: Inputs, outputs: OutputStore) -> DataFrame:
    with settings(inputs.spark, SMALL_ARROW_BATCHES):
        return outputs.set_aside(
            "manifests", parse_manifests(inputs["manifests"]), "yaml_text"
        )


def _add_creation_status(report: DataFrame) -> DataFrame:
    outcome = when(is_creatable(col("table_name"), col("columns")), SUCCESS).otherwise(
        FAILED
    )
    return report.withColumn(
        "status", when(col("drift") == MISSING, outcome).otherwise(col("status"))
    )


def _get_created_tables(attempts: DataFrame) -> DataFrame:
    return attempts.filter(col("status") == SUCCESS).withColumns(
        {
            "is_temporary": lit(False),
            "created_at": col("logged_at"),
            "size_bytes": lit(0).cast("long"),
            "column_defs": col("columns"),
        }
    )
