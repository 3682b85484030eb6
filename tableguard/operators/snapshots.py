"""Snapshot recoverability checks based on snapshot records and the warehouse table listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, lower, min_by, struct, when

from tableguard.functions import names
from tableguard.functions.times import SECOND, elapsed
from tableguard.operators.audit import SUCCESS
from tableguard.operators.history import TABLE_KEY, TABLE_TIMELINE
from tableguard.operators.inventory import get_listed_tables, get_listings
from tableguard.operators.runs import run_status
from tableguard.plans.joins import flag_matches, skew_join
from tableguard.plans.once import with_column_once
from tableguard.plans.timeline import RunningSum, preceding


def with_copy_exists(
    records: DataFrame, live_tables: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the warehouse still lists each record's ``backup_table``."""
    join_keys = {
        "copy_schema": lower("schema_name"),
        "copy_name": names.unqualified_name(col("backup_table")),
    }
    listed = get_listings(live_tables).select(*TABLE_KEY).toDF(*join_keys)
    return flag_matches(
        records.withColumns(join_keys), listed, list(join_keys), flag_column
    ).drop(*join_keys)


def snapshot_health(records: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Classify each snapshot as OK (recorded and listed), GONE (only recorded) or UNRECORDED (only listed)."""
    recorded = records.select(
        lower("schema_name").alias("schema_name"),
        names.unqualified_name(col("backup_table")).alias("backup_name"),
        lit(True).alias("is_record"),
    )
    listed = get_listings(live_tables).select(
        "schema_name",
        col("table_name").alias("backup_name"),
        lit(False).alias("is_record"),
        "size_bytes",
    )
    health = (
        when(~col("is_recorded"), "UNRECORDED")
        .when(col("is_listed"), "OK")
        .otherwise("GONE")
    )
    return (
        recorded.unionByName(listed, allowMissingColumns=True)
        .groupBy("schema_name", "backup_name")
        .agg(
            bool_or("is_record").alias("is_recorded"),
            bool_or(~col("is_record")).alias("is_listed"),
            F.max("size_bytes").alias("size_bytes"),
        )
        .filter(col("is_recorded") | col("backup_name").contains(names.BACKUP_MARKER))
        .select("schema_name", "backup_name", health.alias("health"), "size_bytes")
    )


def snapshot_coverage(
    targets: DataFrame, audit_log: DataFrame, records: DataFrame, live_tables: DataFrame
) -> DataFrame:
    """For each table whose first risky statement in a script succeeded, check that the script's snapshot exists."""
    # A duplicate statement is never a table's first statement and destroys no additional data.
    executed_targets = (
        run_status(targets.filter(col("table_name").isNotNull()), audit_log)
        .filter("NOT is_repeat")
        .groupBy("script_id", "table_name")
        .agg(
            min_by(col("status") == SUCCESS, "seq").alias("ran"),
            bool_or("destroys_data").alias("destroys_data"),
        )
        .filter("ran")
    )
    snapshots = (
        with_copy_exists(
            records.filter(col("script_id").isNotNull()), live_tables, "has_copy"
        )
        .groupBy("script_id", lower("original_table").alias("table_name"))
        .agg(bool_or("has_copy").alias("has_copy"))
    )
    coverage = (
        when(col("has_copy").isNull(), "NO_RECORD")
        .when(col("has_copy"), "COVERED")
        .otherwise("COPY_GONE")
    )
    return executed_targets.join(snapshots, ["script_id", "table_name"], "left").select(
        "script_id", "table_name", "destroys_data", coverage.alias("coverage")
    )


def recovery_points(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Find the latest snapshot taken at or before each DROP or TRUNCATE, and its age at that time.

    Snapshots are unioned into the table's timeline, so a single pass numbers the versions and looks up the snapshots.
    Snapshot rows have a null commit, so they sort before changes with the same timestamp.
    """
    snapshots = (
        with_column_once(
            records, "logged_at", names.parse_snapshot_timestamp(col("stamp"))
        )
        .filter(col("logged_at").isNotNull())
        .groupBy(
            lower("schema_name").alias("schema_name"),
            lower("original_table").alias("table_name"),
            "logged_at",
        )
        .agg(
            struct(
                F.min("backup_table").alias("backup_table"),
                col("logged_at").alias("taken_at"),
            ).alias("copy")
        )
    )
    timeline = TABLE_TIMELINE.annotate(
        changes.unionByName(snapshots, allowMissingColumns=True),
        version=RunningSum(col("operation").isNotNull().cast("int")),
        newest=preceding(col("copy")),
    )
    return timeline.filter(col("operation").isin("DROP", "TRUNCATE")).select(
        *TABLE_KEY,
        "version",
        "logged_at",
        "newest.backup_table",
        elapsed(col("newest.taken_at"), col("logged_at"), SECOND).alias("age_seconds"),
    )


def snapshot_expiry_plan(live_tables: DataFrame, cutoff_stamp: str) -> DataFrame:
    """Propose snapshots older than ``cutoff_stamp`` for removal, retaining the latest snapshot of each table."""
    table_name = col("table_name")
    listed = get_listed_tables(live_tables).filter(names.is_snapshot_name(table_name))
    snapshots = listed.withColumns(names.parse_snapshot_name(table_name))
    # A table's snapshot names differ only by timestamp, so the maximum name is the latest snapshot.
    latest = snapshots.groupBy("schema_name", "original_table").agg(
        F.max(table_name).alias("kept_table")
    )
    expired = snapshots.filter(col("stamp") < cutoff_stamp)
    return (
        skew_join(expired, latest, ["schema_name", "original_table"], "inner")
        .filter(table_name != col("kept_table"))
        .select(
            "schema_name",
            table_name.alias("backup_table"),
            "original_table",
            "kept_table",
            "size_bytes",
            names.build_drop_statement(table_name).alias("statement"),
        )
    )
