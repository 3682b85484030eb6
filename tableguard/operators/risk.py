"""Assess the risk of each script and plan the snapshots it requires."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, exists, size, when

from tableguard.functions import statements as stmt
from tableguard.plans.once import with_column_once


def risky_targets(statements: DataFrame) -> DataFrame:
    """Return statements that need a prior snapshot, with ``operation``, ``table_name`` and ``destroys_data``."""
    statement = col("statement")
    return statements.filter(stmt.risky_operation(statement).isNotNull()).withColumns(
        {
            "operation": stmt.risky_operation(statement),
            "table_name": stmt.risky_table(statement),
            "destroys_data": stmt.destroys_data(statement),
        }
    )


def snapshot_plan(targets: DataFrame) -> DataFrame:
    """Plan one snapshot per script and at-risk table, to be taken before the first risky statement (``seq``)."""
    return (
        targets.filter(col("table_name").isNotNull())
        .groupBy("script_id", "table_name")
        .agg(
            F.min("seq").alias("seq"),
            count("*").alias("n_risky"),
            bool_or("destroys_data").alias("destroys_data"),
        )
    )


def script_risk(scripts: DataFrame) -> DataFrame:
    """Replace ``sql_text`` with ``n_statements``, ``n_ddl``, ``is_drop`` and ``destroys_data``, without a shuffle."""
    return with_risk_columns(with_statements(scripts)).drop("statements")


def with_statements(scripts: DataFrame) -> DataFrame:
    """Replace ``sql_text`` with an array of its ``statements``."""
    return with_column_once(
        scripts, "statements", stmt.split_script(col("sql_text"))
    ).drop("sql_text")


def with_risk_columns(scripts: DataFrame) -> DataFrame:
    """Add the columns of :func:`script_risk` to the output of :func:`with_statements`."""
    return scripts.withColumns(
        {
            "n_statements": size("statements").cast("long"),
            "n_ddl": size(F.filter("statements", stmt.is_ddl)).cast("long"),
            "is_drop": exists("statements", stmt.is_drop),
            "destroys_data": exists("statements", stmt.destroys_data),
        }
    )


def unprotected_data_changes(statements: DataFrame) -> DataFrame:
    """Return statements that overwrite or delete a table's rows before their script has taken a snapshot of it."""
    statement = col("statement")
    table_statements = statements.select(
        "script_id",
        "seq",
        stmt.data_change_operation(statement).alias("operation"),
        coalesce(stmt.risky_table(statement), stmt.data_change_table(statement)).alias(
            "table_name"
        ),
    ).filter(col("table_name").isNotNull())
    risky_seq = when(col("operation").isNull(), col("seq"))
    return (
        table_statements.withColumn(
            "snapshot_seq",
            F.min(risky_seq).over(Window.partitionBy("script_id", "table_name")),
        )
        .filter(col("operation").isNotNull())
        .filter(col("snapshot_seq").isNull() | (col("snapshot_seq") > col("seq")))
        .drop("snapshot_seq")
    )
