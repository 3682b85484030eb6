"""Reports on declared tables and schema drift in the warehouse. Invalid manifests are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableguard.operators import declarations, drift
from tableguard.operators.history import extract_table_changes
from tableguard.plans.scratch import materialize
from tableguard.sources.manifests import parse_manifests
from tableguard.sources.rejects import filter_accepted
from tableguard.sources.tables import Inputs

_FINDING_COLUMNS = ["schema_name", "table_name", "statement"]


def desired_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables currently declared for each schema, with their CREATE statements."""
    desired = declarations.get_desired_tables(
        _load_current_manifests(Inputs(spark, data_dir))
    )
    return desired.select("schema_name", "table_name", "manifest_id", "create_sql")


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List declared tables that do not exist, with their CREATE statements. Writes no audit log entries."""
    return (
        _build_drift_report(Inputs(spark, data_dir))
        .filter(col("drift") == drift.MISSING)
        .select(*_FINDING_COLUMNS)
    )


def extra_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live tables that no manifest declares, with their DROP statements. Writes no audit log entries."""
    return (
        _build_drift_report(Inputs(spark, data_dir))
        .filter(col("drift") == drift.EXTRA)
        .select(*_FINDING_COLUMNS)
    )


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables added, removed or redefined by each manifest version."""
    valid = filter_accepted(parse_manifests(Inputs(spark, data_dir)["manifests"]))
    return declarations.diff_manifest_versions(materialize(valid.drop("yaml_text")))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between a declared table and its live counterpart."""
    inputs = Inputs(spark, data_dir)
    desired = declarations.get_desired_tables(_load_current_manifests(inputs)).select(
        "schema_name", "table_name", "columns"
    )
    return drift.detect_column_drift(materialize(desired), inputs["live_tables"])


def column_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ALTER statements to reconcile each drifted table with its declaration, without executing them."""
    return drift.plan_column_repairs(column_drift(spark, data_dir))


def drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each missing or extra table to its latest audited change and that change's author."""
    inputs = Inputs(spark, data_dir)
    return drift.find_drift_causes(
        _build_drift_report(inputs),
        extract_table_changes(inputs["audit_log"]),
        inputs["git_commits"],
    )


def drift_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeated extra-table findings: first occurrence, count, and whether the table still exists."""
    inputs = Inputs(spark, data_dir)
    return drift.drift_backlog(inputs["audit_log"], inputs["live_tables"])


def _load_current_manifests(inputs: Inputs) -> DataFrame:
    return declarations.parse_current_manifests(inputs["manifests"])


def _build_drift_report(inputs: Inputs) -> DataFrame:
    return drift.build_drift_report(
        materialize(_load_current_manifests(inputs)), inputs["live_tables"]
    )
