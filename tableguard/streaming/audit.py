"""Streaming jobs that monitor the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lit, lower, when

from tableguard.functions.times import hour_start, interval_literal, time_bucket
from tableguard.operators.audit import EXECUTE, FAILED, SUCCESS
from tableguard.streaming.base import AggregatingJob, deduplicate_stream


class FailureAlerts(AggregatingJob):
    """Maintains an alert for each schema and hour with failed statements. Audit rows are deduplicated first.

    Hours without failures stay in state because a late-arriving failure needs their attempt count.
    """

    _SCHEMA = (
        "schema_name STRING, hour_start TIMESTAMP_NTZ, n_failed BIGINT, n_attempts BIGINT, "
        "first_failed_at TIMESTAMP_NTZ"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "alerts", self._SCHEMA, ["schema_name", "hour_start"]
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        is_failed = col("status") == FAILED
        return (
            deduplicate_stream(
                super().prepare(*streams).filter(col("status").isin(SUCCESS, FAILED))
            )
            .groupBy(
                lower("schema_name").alias("schema_name"),
                hour_start(col("logged_at")).alias("hour_start"),
            )
            .agg(
                count_if(is_failed).alias("n_failed"),
                count("*").alias("n_attempts"),
                F.min(when(is_failed, col("logged_at"))).alias("first_failed_at"),
            )
            .filter(col("n_failed") > 0)
        )


class DeployAttempts(AggregatingJob):
    """Sessionizes each commit's audit rows into deployment attempts, separated by gaps longer than ``pause``.

    Rows in the same time bucket of width ``pause`` always belong to one attempt, so the stream keeps one time span per
    commit and bucket. Spans are merged into attempts on read, so a late row can extend an attempt or merge two. The
    same ``pause`` must be used for every run on a given folder.
    """

    _COMMIT = ["schema_name", "commit_id"]
    _SCHEMA = (
        "schema_name STRING, commit_id STRING, slot BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "n_statements BIGINT, failed BOOLEAN"
    )

    def __init__(
        self, spark: SparkSession, folder: str, pause: timedelta = timedelta(minutes=5)
    ):
        super().__init__(spark, folder, "spans", self._SCHEMA, [*self._COMMIT, "slot"])
        self.pause = pause

    def prepare(self, *streams: DataFrame) -> DataFrame:
        executions = deduplicate_stream(
            super().prepare(*streams).filter(col("action") == EXECUTE)
        ).select(
            lower("schema_name").alias("schema_name"),
            "commit_id",
            time_bucket(col("logged_at"), self.pause).alias("slot"),
            col("logged_at").alias("started_at"),
            col("logged_at").alias("ended_at"),
            lit(1).alias("n_statements"),
            (col("status") == FAILED).alias("failed"),
        )
        return self._unite(executions, "slot")

    def result(self) -> DataFrame:
        commit_window = Window.partitionBy(*self._COMMIT).orderBy("slot")
        is_new_attempt = col("started_at") > lag("ended_at").over(
            commit_window
        ) + interval_literal(self.pause)
        spans = super().result().withColumn("after_pause", is_new_attempt)
        sessionized_spans = spans.withColumn(
            "attempt", count_if("after_pause").over(commit_window)
        )
        return self._unite(sessionized_spans, "attempt").drop("attempt")

    def _unite(self, spans: DataFrame, group_key: str) -> DataFrame:
        return spans.groupBy(*self._COMMIT, group_key).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_statements").alias("n_statements"),
            bool_or("failed").alias("failed"),
        )
