"""Table change history derived from the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    sequence,
    struct,
)

from tableguard.functions import statements as stmt
from tableguard.functions.text import extract_group, keyword_pattern
from tableguard.functions.times import MICROSECOND, interval_literal
from tableguard.operators.audit import SUCCESS
from tableguard.plans.scratch import materialize
from tableguard.plans.timeline import (
    RunningSum,
    Timeline,
    following,
    position,
    preceding,
)

TABLE_KEY = ["schema_name", "table_name"]
TABLE_TIMELINE = Timeline(TABLE_KEY, "logged_at", ["commit_id", "statement"])


def extract_table_changes(audit_log: DataFrame) -> DataFrame:
    """Parse each successful CREATE, ALTER, TRUNCATE and DROP into ``table_name``, ``operation`` and ``renamed_to``."""
    return (
        audit_log.filter(
            (col("status") == SUCCESS) & stmt.is_table_change(col("statement"))
        )
        .select(
            lower("schema_name").alias("schema_name"),
            "logged_at",
            "commit_id",
            "statement",
        )
        .distinct()
        .withColumns(stmt.parse_table_change(col("statement")))
    )


def table_change_history(changes: DataFrame) -> DataFrame:
    """Add a 1-based ``version`` per table and ``valid_to``, the time at which the next version was logged."""
    return TABLE_TIMELINE.annotate(
        changes, version=position(), valid_to=following(col("logged_at"))
    )


def concurrent_table_changes(
    changes: DataFrame, lookback: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find changes made within ``lookback`` after another commit changed the same table, and count the overlaps.

    Uses a sweep line to avoid a self-join. Each change enters a sliding window when it is logged and exits just after
    ``lookback``. A running sum per commit counts its changes in the window and shows when the commit enters and exits.
    Running sums per table then count all changes and commits in the window.
    """
    n_entered = col("entered")
    delta = col("step")
    n_commit_changes = col("own")
    boundary_events = array(
        struct(col("logged_at").alias("at"), lit(1).alias("step")),
        struct(
            (col("logged_at") + interval_literal(lookback + MICROSECOND)).alias("at"),
            lit(-1).alias("step"),
        ),
    )
    events = (
        changes.select(*TABLE_KEY, "commit_id", inline(boundary_events))
        .groupBy(*TABLE_KEY, "commit_id", "at")
        .agg(count_if(delta > 0).alias("entered"), F.sum(delta).alias("step"))
    )
    commit_counts = materialize(
        Timeline([*TABLE_KEY, "commit_id"], "at").annotate(
            events, own=RunningSum(delta)
        )
    )
    table_counts = Timeline(TABLE_KEY, "at", ["commit_id"]).annotate(
        commit_counts,
        last_version=RunningSum(n_entered),
        n_changes=RunningSum(delta, whole_instant=True),
        n_commits=RunningSum(
            (n_commit_changes > 0).cast("int")
            - (n_commit_changes - delta > 0).cast("int"),
            whole_instant=True,
        ),
    )
    return table_counts.filter((n_entered > 0) & (col("n_commits") > 1)).select(
        *TABLE_KEY,
        explode(sequence(col("last_version") - n_entered + 1, "last_version")).alias(
            "version"
        ),
        "commit_id",
        (col("n_changes") - n_commit_changes).alias("n_rival_changes"),
        (col("n_commits") - 1).alias("n_rival_commits"),
    )


def unsafe_rollback_drops(statements: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ``CREATE TABLE IF NOT EXISTS`` whose undo would drop a table that was there before the push."""
    table_name = extract_group(
        col("statement"),
        keyword_pattern(f"^CREATE TABLE IF NOT EXISTS ({stmt.NAME_BEFORE_LIST})"),
    )
    create_statements = statements.select(
        "script_id",
        "seq",
        "pushed_at",
        lower("schema_name").alias("schema_name"),
        lower(table_name).alias("table_name"),
    ).filter(col("table_name").isNotNull())
    exists_after_change = (col("operation") != "DROP") & col("renamed_to").isNull()
    table_state = struct("commit_id", "logged_at", exists_after_change.alias("exists"))
    return (
        TABLE_TIMELINE.as_of(
            materialize(create_statements),
            "pushed_at",
            changes,
            before=preceding(table_state),
        )
        .filter("before.exists")
        .select(
            "script_id",
            "seq",
            "table_name",
            col("before.commit_id").alias("last_commit"),
            col("before.logged_at").alias("last_changed_at"),
        )
    )
