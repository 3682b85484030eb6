"""Reports on the contents of change scripts."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.operators import risk, statements
from tableguard.sources.tables import Inputs


def split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each script into ordered single-line statements, using the same rules as execution."""
    return statements.split_statements(
        Inputs(spark, data_dir)["change_scripts"].select("script_id", "sql_text")
    )


def ambiguous_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements with a comment, embedded semicolon or unclosed quote, any of which can hide a DROP."""
    return statements.ambiguous_statements(split_statements(spark, data_dir)).drop(
        "statement"
    )


def detect_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DDL statement with its type and the label assigned by the fallback rule."""
    return statements.detect_ddl(split_statements(spark, data_dir))


def risky_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that require a snapshot before running, along with their target tables."""
    return risk.risky_targets(split_statements(spark, data_dir)).drop("statement")


def snapshot_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan where each script must take its snapshots, one per at-risk table."""
    return risk.snapshot_plan(risky_targets(spark, data_dir))


def script_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each script's DDL count, whether it drops anything and whether it destroys data."""
    return risk.script_risk(
        Inputs(spark, data_dir)["change_scripts"].select(
            "script_id", "commit_id", "sql_text"
        )
    )


def unprotected_data_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes, updates, merges and overwrites not covered by an earlier snapshot in the same script."""
    return risk.unprotected_data_changes(split_statements(spark, data_dir))


def split_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts whose approved statements differ from the ones that are executed."""
    return statements.find_split_disagreements(
        Inputs(spark, data_dir)["change_scripts"]
    )


def replayed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each script's replayed, added and removed statements relative to its previous version."""
    return statements.replayed_statements(Inputs(spark, data_dir)["change_scripts"])
