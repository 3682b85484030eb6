"""Split SQL scripts into statements. Each script is a single row, so splitting requires no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode_outer,
    least,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tableguard.functions import statements as stmt
from tableguard.functions.statements import Terminator
from tableguard.operators.versions import (
    explode_comparison_sides,
    with_adjacent_versions,
)
from tableguard.plans.once import with_column_once


def split_statements(
    scripts: DataFrame, terminator: Terminator = Terminator.ENDS_LINE
) -> DataFrame:
    """Explode each script's ``sql_text`` into one row per ``statement``, with its zero-based position in ``seq``."""
    statements = posexplode(stmt.split_script(col("sql_text"), terminator)).alias(
        "seq", "statement"
    )
    return (
        scripts.select("*", statements)
        .withColumn("seq", col("seq").cast("long"))
        .drop("sql_text")
    )


def detect_ddl(statements: DataFrame) -> DataFrame:
    """Filter ``statements`` to DDL and add ``ddl_type`` and the rule-based ``classification``."""
    return (
        statements.filter(stmt.is_ddl(col("statement")))
        .withColumn("ddl_type", stmt.statement_type(col("statement")))
        .withColumn("classification", stmt.rule_label(col("ddl_type")))
    )


def ambiguous_statements(statements: DataFrame) -> DataFrame:
    """Find statements that may have been split incorrectly, which can hide a DROP, with one flag per reason."""
    masked = statements.filter(stmt.is_ambiguous(col("statement"))).withColumn(
        "masked", stmt.mask_quoted_text(col("statement"))
    )
    return masked.withColumns(stmt.ambiguity_flags(col("masked"))).drop("masked")


def build_changesets(scripts: DataFrame) -> DataFrame:
    """Replace each script's ``sql_text`` with ``ddls``, an array of its DDL as (``statement``, ``type``) structs.

    Detection splits at every line that contains a semicolon, so that a trailing comment cannot hide the DDL on
    the next line.
    """
    ddl = F.filter(
        stmt.split_script(col("sql_text"), Terminator.ANYWHERE_IN_LINE), stmt.is_ddl
    )
    ddls = transform(
        ddl,
        lambda text: struct(
            text.alias("statement"), stmt.statement_type(text).alias("type")
        ),
    )
    return scripts.withColumn("ddls", ddls).drop("sql_text")


def find_split_disagreements(scripts: DataFrame) -> DataFrame:
    """Find scripts that detection and execution split differently, so the approved and executed statements differ."""
    splits = with_column_once(
        scripts, "executed", stmt.split_script(col("sql_text"), Terminator.ENDS_LINE)
    )
    splits = with_column_once(
        splits,
        "reviewed",
        stmt.split_script(col("sql_text"), Terminator.ANYWHERE_IN_LINE),
    )
    matches = zip_with(
        "executed", "reviewed", lambda executed, reviewed: executed.eqNullSafe(reviewed)
    )
    return splits.filter(col("executed") != col("reviewed")).select(
        "script_id",
        size("executed").cast("long").alias("n_executed"),
        size("reviewed").cast("long").alias("n_reviewed"),
        (array_position(matches, False) - 1).alias("first_diff_seq"),
        size(F.filter("executed", stmt.is_drop)).cast("long").alias("drops_executed"),
        size(F.filter("reviewed", stmt.is_drop)).cast("long").alias("drops_reviewed"),
    )


def replayed_statements(scripts: DataFrame) -> DataFrame:
    """Compare each script with the previous version of its file, as multisets of statements.

    Files are deployed in full, so every statement shared with the previous version is executed again.
    """
    # An empty script keeps one row with a null statement, which is excluded from both counts.
    counts = (
        with_adjacent_versions(scripts, "script_id")
        .withColumn("statement", explode_outer(stmt.split_script(col("sql_text"))))
        .select("statement", explode_comparison_sides("script_id"))
        .filter(col("script_id").isNotNull())
        .groupBy("script_id", "previous_id", "statement")
        .agg(
            count(when(col("is_current"), col("statement"))).alias("n_now"),
            count(when(~col("is_current"), col("statement"))).alias("n_before"),
        )
    )
    n_shared = least("n_now", "n_before")
    return counts.groupBy("script_id", "previous_id").agg(
        F.sum(n_shared).alias("n_replayed"),
        F.sum(col("n_now") - n_shared).alias("n_new"),
        F.sum(col("n_before") - n_shared).alias("n_removed"),
    )
