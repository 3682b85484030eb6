"""Audit log constants and summary metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    regexp_extract,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tableguard.functions.text import leading_words
from tableguard.functions.times import MILLISECOND, SECOND, elapsed, month_start
from tableguard.plans.timeline import Timeline, following, preceding

# Audit log columns, actions and statuses, and the commit ID recorded on reconciliation rows.
AUDIT_COLUMNS = [
    "schema_name",
    "logged_at",
    "commit_id",
    "statement",
    "action",
    "status",
]
EXECUTE = "EXECUTE"
AUTO_CREATE = "AUTO_CREATE"
DRIFT_EXTRA_TABLE = "DRIFT_EXTRA_TABLE"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
REVIEW_REQUIRED = "REVIEW_REQUIRED"
RECONCILIATION = "reconciliation"

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_executions(audit_log: DataFrame) -> DataFrame:
    """Return statement execution attempts, deduplicating rows that were delivered more than once."""
    return audit_log.filter(col("action") == EXECUTE).drop("action").distinct()


def audit_summary(audit_log: DataFrame) -> DataFrame:
    """Summarize statements, deployments, deployment failure rate and drift findings per schema and month."""
    is_execution = col("action") == EXECUTE
    group_keys = [
        lower("schema_name").alias("schema_name"),
        month_start(col("logged_at")).alias("month_start"),
    ]
    commit_counts = (
        audit_log.distinct()
        .groupBy(*group_keys, "commit_id")
        .agg(
            count_if(is_execution).alias("n_statements"),
            count_if(is_execution & (col("status") == FAILED)).alias("n_failed"),
            count_if((col("action") == AUTO_CREATE) & (col("status") == SUCCESS)).alias(
                "n_auto_created"
            ),
            count_if(col("action") == DRIFT_EXTRA_TABLE).alias("n_drift_findings"),
        )
    )
    n_commits = count_if(col("n_statements") > 0)
    n_failed_commits = count_if(col("n_failed") > 0)
    return commit_counts.groupBy("schema_name", "month_start").agg(
        F.sum("n_statements").alias("n_statements"),
        F.sum("n_failed").alias("n_failed"),
        n_commits.alias("n_commits"),
        n_failed_commits.alias("n_failed_commits"),
        try_divide(n_failed_commits, n_commits).alias("failure_rate"),
        F.sum("n_auto_created").alias("n_auto_created"),
        F.sum("n_drift_findings").alias("n_drift_findings"),
    )


def failure_recovery_time(audit_log: DataFrame) -> DataFrame:
    """Compute the time to recovery for each streak of failed deployments in a schema.

    A deployment consists of one commit's rows in one schema. It counts as failed only if its last row failed, so a
    successful retry clears the failure. Failures are grouped into streaks by the next successful deployment.
    """
    outcome = struct(
        col("logged_at").alias("ended_at"), (col("status") == FAILED).alias("failed")
    )
    deployments = (
        audit_log.filter(col("action") == EXECUTE)
        .groupBy(lower("schema_name").alias("schema_name"), "commit_id")
        .agg(F.max(outcome).alias("ending"))
        .select("schema_name", "commit_id", "ending.*")
    )
    deployment = struct("ended_at", "commit_id")
    deployments_with_recovery = Timeline(
        ["schema_name"], "ended_at", ["commit_id"]
    ).annotate(deployments, recovery=following(when(~col("failed"), deployment)))
    failure_streaks = (
        deployments_with_recovery.filter("failed")
        .groupBy("schema_name", "recovery")
        .agg(F.min(deployment).alias("start"), count("*").alias("n_failed"))
    )
    return failure_streaks.select(
        "schema_name",
        col("start.commit_id").alias("first_commit"),
        col("start.ended_at").alias("failed_at"),
        "n_failed",
        col("recovery.ended_at").alias("recovered_at"),
        elapsed(col("start.ended_at"), col("recovery.ended_at"), SECOND).alias(
            "recovery_seconds"
        ),
    )


def estimate_audit_distinct_counts(audit_log: DataFrame) -> DataFrame:
    """Estimate distinct commits and statements per month, plus an ``all`` row from the merged HyperLogLog sketches."""
    metrics = {"n_commits": "commit_id", "n_statements": "statement"}
    # Hash the values first because the sketch ignores empty strings.
    sketches = (
        audit_log.filter(col("action") == EXECUTE)
        .groupBy(month_start(col("logged_at")).alias("month"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K).alias(name)
                for name, column in metrics.items()
            )
        )
    )
    monthly_df = sketches.select(
        date_format("month", "yyyy-MM").alias("period"), *metrics
    )
    overall_df = monthly_df.agg(
        lit("all").alias("period"),
        *(hll_union_agg(name).alias(name) for name in metrics)
    )
    return monthly_df.union(overall_df).withColumns(
        {name: hll_sketch_estimate(name) for name in metrics}
    )


def estimate_statement_durations(audit_log: DataFrame) -> DataFrame:
    """Estimate duration percentiles per SQL verb, timing each statement from the previous row in its run.

    Excludes the first row of a run, which has no start time, and any row right after a failure, which starts a retry.
    """
    executions = Timeline(
        ["schema_name", "commit_id"], "logged_at", ["statement", "status"]
    ).annotate(
        get_executions(audit_log), before=preceding(struct("logged_at", "status"))
    )
    duration = elapsed(col("before.logged_at"), col("logged_at"), MILLISECOND)
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        executions.filter(col("before.status") != FAILED)
        .groupBy(upper(regexp_extract("statement", "^[A-Za-z]*+", 0)).alias("verb"))
        .agg(
            count("*").alias("n_timed"),
            percentile_approx(duration, list(quantiles.values())).alias("estimates"),
        )
        .select(
            "verb",
            "n_timed",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


def frequent_failure_shapes(audit_log: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return exact counts for the statement patterns that account for at least ``min_percent`` of all failures.

    A pattern (``shape``) is a statement's first two words plus, for an ALTER, the two words after the object name.
    """
    words = [get("words", index) for index in range(5)]
    pattern = concat_ws(
        " ", *words[:2], *(when(words[0] == "ALTER", word) for word in words[3:])
    )
    failures = audit_log.filter(col("status") == FAILED)
    return (
        failures.select(leading_words(col("statement"), len(words)).alias("words"))
        .groupBy(pattern.alias("shape"))
        .agg(count("*").alias("n_failures"))
        .withColumn("n_total", failures.select(count("*")).scalar())
        .filter(col("n_failures") * 100 >= col("n_total") * min_percent)
    )
