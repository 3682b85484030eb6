"""End-to-end review of a push, from statement parsing to the release decision."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, when

from tableguard.functions import statements as stmt
from tableguard.functions.aggregates import collect_ordered_list
from tableguard.operators import gate
from tableguard.operators.labels import apply_verdicts, collect_labelled_ddls
from tableguard.operators.risk import risky_targets, snapshot_plan
from tableguard.operators.rollback import build_rollback_scripts
from tableguard.operators.statements import detect_ddl, split_statements
from tableguard.plans.scratch import materialize


def review_releases(
    scripts: DataFrame,
    commits: DataFrame,
    approvals: DataFrame,
    verdicts: DataFrame,
    snapshot_records: DataFrame,
) -> DataFrame:
    """Return each script's labelled ``ddls``, gate ``decision``, ``snapshot_tables`` and ``rollback_sql``.

    Scripts are split once, the same way as for execution, so the approved statements match the executed ones. Only
    DDL and truncates are kept, which avoids shuffling long inserts.
    """
    is_ddl_or_risky = (
        stmt.is_ddl(col("statement"))
        | stmt.risky_operation(col("statement")).isNotNull()
    )
    statements = materialize(
        split_statements(scripts.select("script_id", "sql_text")).filter(
            is_ddl_or_risky
        )
    )
    labels = (
        apply_verdicts(detect_ddl(statements), verdicts)
        .groupBy("script_id")
        .agg(
            collect_labelled_ddls(col("seq")).alias("ddls"),
            count("*").alias("n_ddl"),
            count_if(col("classification") == stmt.IRREVERSIBLE).alias(
                "n_irreversible"
            ),
        )
    )
    tables_at_risk = (
        snapshot_plan(risky_targets(statements))
        .groupBy("script_id")
        .agg(
            collect_ordered_list(col("table_name"), col("seq")).alias("tables_at_risk")
        )
    )
    pushes = gate.with_revert_flag(scripts.select("script_id", "commit_id"), commits)
    tables_to_snapshot = when(col("decision") == gate.EXECUTE, col("tables_at_risk"))
    return (
        build_rollback_scripts(pushes, statements, snapshot_records)
        .join(labels, "script_id", "left")
        .join(tables_at_risk, "script_id", "left")
        .join(gate.get_first_responses(scripts, approvals), "script_id", "left")
        .fillna({"n_ddl": 0, "n_irreversible": 0})
        .withColumn("decision", gate.decide(col("n_irreversible") > 0))
        .withColumns(
            {
                "ddls": coalesce("ddls", array()),
                "snapshot_tables": coalesce(tables_to_snapshot, array()),
            }
        )
        .select(
            "script_id",
            "commit_id",
            "ddls",
            "n_ddl",
            "n_irreversible",
            "decision",
            "snapshot_tables",
            "rollback_sql",
        )
    )
