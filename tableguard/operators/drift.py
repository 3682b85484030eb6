"""Schema drift detection between the tables declared in manifests and those in the warehouse catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    lower,
    replace,
    struct,
    substr,
    upper,
    when,
)

from tableguard.functions.names import (
    DROP_TABLE_PREFIX,
    build_drop_statement,
    is_internal_table,
    quote_identifier,
)
from tableguard.operators.audit import (
    AUTO_CREATE,
    DRIFT_EXTRA_TABLE,
    RECONCILIATION,
    REVIEW_REQUIRED,
)
from tableguard.operators.declarations import get_desired_tables
from tableguard.operators.history import TABLE_KEY
from tableguard.operators.inventory import get_listed_tables, get_listings
from tableguard.plans.joins import skew_join

MISSING, EXTRA, TYPE = "MISSING", "EXTRA", "TYPE"


def compare_tables(current_manifests: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Return every declared or live table in schemas that have a manifest, with its ``drift`` type or null.

    A table is MISSING if it is only in a manifest and EXTRA if it is only in the catalog. Snapshots and the audit
    table are never EXTRA. ``columns`` and ``create_sql`` are null for undeclared tables.
    """
    managed_df = skew_join(
        get_listings(live_tables),
        current_manifests.select("schema_name").distinct(),
        ["schema_name"],
        "left_semi",
    )
    listed_tables = (
        managed_df.select(*TABLE_KEY).distinct().withColumn("is_listed", lit(True))
    )
    is_extra = col("create_sql").isNull() & ~is_internal_table(col("table_name"))
    return (
        get_desired_tables(current_manifests)
        .join(listed_tables, TABLE_KEY, "full")
        .withColumn(
            "drift", when(col("is_listed").isNull(), MISSING).when(is_extra, EXTRA)
        )
        .drop("is_listed")
    )


def build_drift_report(
    current_manifests: DataFrame, live_tables: DataFrame
) -> DataFrame:
    """Return the missing and extra tables, each with a repair ``statement``. Extra tables require review."""
    is_extra = col("drift") == EXTRA
    return (
        compare_tables(current_manifests, live_tables)
        .filter(col("drift").isNotNull())
        .select(
            *TABLE_KEY,
            "drift",
            when(is_extra, build_drop_statement(col("table_name")))
            .otherwise(col("create_sql"))
            .alias("statement"),
            when(is_extra, REVIEW_REQUIRED).alias("status"),
            "columns",
        )
    )


def compute_drift_counts(
    current_manifests: DataFrame, live_tables: DataFrame
) -> DataFrame:
    """Count declared, missing and extra tables for every schema with a manifest, including schemas without drift."""
    return (
        compare_tables(current_manifests, live_tables)
        .unionByName(current_manifests.select("schema_name"), allowMissingColumns=True)
        .groupBy("schema_name")
        .agg(
            count("create_sql").alias("n_declared"),
            count_if(col("drift") == MISSING).alias("n_missing"),
            count_if(col("drift") == EXTRA).alias("n_extra"),
        )
    )


def build_drift_audit_rows(report: DataFrame, logged_at: Column) -> DataFrame:
    """Convert findings with a status to audit rows. A missing table has a status only after a creation attempt."""
    action = when(col("drift") == EXTRA, DRIFT_EXTRA_TABLE).otherwise(AUTO_CREATE)
    return report.filter(col("status").isNotNull()).withColumns(
        {"logged_at": logged_at, "commit_id": lit(RECONCILIATION), "action": action}
    )


def detect_column_drift(
    declared_tables: DataFrame, live_tables: DataFrame
) -> DataFrame:
    """Find missing, extra and type-mismatched columns in declared tables that have column metadata in the catalog."""
    described_tables = get_listings(live_tables).filter(col("column_defs").isNotNull())
    declared_df = declared_tables.join(
        described_tables.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
    )
    live_df = skew_join(
        described_tables, declared_tables.select(*TABLE_KEY), TABLE_KEY, "left_semi"
    )
    declared_type = col("declared_type")
    live_type = col("live_type")
    drift = (
        when(live_type.isNull(), MISSING)
        .when(declared_type.isNull(), EXTRA)
        .otherwise(TYPE)
    )
    return (
        _explode_column_types(declared_df, "columns", "declared_type")
        .unionByName(
            _explode_column_types(live_df, "column_defs", "live_type"),
            allowMissingColumns=True,
        )
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.min(declared_type).alias("declared_type"),
            F.min(live_type).alias("live_type"),
        )
        .filter(~declared_type.eqNullSafe(live_type))
        .select(
            *TABLE_KEY, "column_name", drift.alias("drift"), declared_type, live_type
        )
    )


def plan_column_repairs(column_diffs: DataFrame) -> DataFrame:
    """Add a repair ``statement`` to each :func:`detect_column_drift` row. All except ADD COLUMN require review."""
    table, column = (
        quote_identifier(col(name)) for name in ("table_name", "column_name")
    )
    drift = col("drift")
    statement = (
        when(
            drift == MISSING,
            format_string(
                "ALTER TABLE %s ADD COLUMN %s %s;", table, column, "declared_type"
            ),
        )
        .when(
            drift == TYPE,
            format_string(
                "ALTER TABLE %s ALTER COLUMN %s TYPE %s;",
                table,
                column,
                "declared_type",
            ),
        )
        .otherwise(format_string("ALTER TABLE %s DROP COLUMN %s;", table, column))
    )
    return column_diffs.withColumns(
        {"statement": statement, "status": when(drift != MISSING, REVIEW_REQUIRED)}
    )


def _explode_column_types(
    tables: DataFrame, array_column: str, type_column: str
) -> DataFrame:
    normalized_type = replace(upper("type"), lit(" "))
    return (
        tables.select(*TABLE_KEY, inline(array_column))
        .dropna(subset=["name", "type"])
        .select(
            *TABLE_KEY,
            lower("name").alias("column_name"),
            normalized_type.alias(type_column),
        )
    )


def find_drift_causes(
    report: DataFrame, changes: DataFrame, commits: DataFrame
) -> DataFrame:
    """Join each drifted table to its latest audited change (including renames to its name) and that commit's author."""
    affected_names = explode(array_compact(array("table_name", "renamed_to")))
    latest_changes = (
        changes.withColumn("table_name", affected_names)
        .groupBy(*TABLE_KEY)
        .agg(F.max(struct("logged_at", "commit_id", "statement")).alias("cause"))
        .select(*TABLE_KEY, "cause.*")
    )
    causes = report.select(*TABLE_KEY, "drift").join(latest_changes, TABLE_KEY, "left")
    return skew_join(
        causes, commits.select("commit_id", "author"), ["commit_id"]
    ).select(
        *TABLE_KEY,
        "drift",
        "statement",
        "commit_id",
        "logged_at",
        when(col("commit_id") != RECONCILIATION, col("author")).alias("author"),
    )


def drift_backlog(audit_log: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Summarize each table ever reported as extra: report count, first and last report, and whether it still exists."""
    table_name = lower(substr("statement", lit(len(DROP_TABLE_PREFIX) + 1)))
    findings = (
        audit_log.filter(
            (col("action") == DRIFT_EXTRA_TABLE)
            & col("statement").startswith(DROP_TABLE_PREFIX)
        )
        .distinct()
        .groupBy(
            lower("schema_name").alias("schema_name"), table_name.alias("table_name")
        )
        .agg(
            count("*").alias("n_reports"),
            F.min("logged_at").alias("first_reported_at"),
            F.max("logged_at").alias("last_reported_at"),
        )
    )
    listed_tables = get_listed_tables(live_tables).select(
        *TABLE_KEY, lit(True).alias("still_listed"), "size_bytes"
    )
    return findings.join(listed_tables, TABLE_KEY, "left").fillna(
        {"still_listed": False}
    )
