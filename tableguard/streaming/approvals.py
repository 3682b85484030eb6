"""Streaming approval gate that matches pushes with approval responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    inline,
    when,
)

from tableguard.functions.times import interval_literal, timestamp_literal
from tableguard.operators.gate import APPROVAL_TIMEOUT, approval_label
from tableguard.operators.risk import script_risk
from tableguard.streaming.base import AggregatingJob

TIMED_OUT, OPEN = "TIMED_OUT", "OPEN"


class ApprovalGate(AggregatingJob):
    """Tracks the approval outcome of each push that contains a drop. Start it with the scripts and approvals streams.

    Each script's state holds both its request and its responses, so they can arrive in any order. A request is stored
    as timed out at its deadline unless a response given within the approval window arrives, however late.
    """

    _SCHEMA = "script_id BIGINT, outcome STRING, decided_at TIMESTAMP_NTZ"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "outcomes", self._SCHEMA, ["script_id"])

    def prepare(self, *streams: DataFrame) -> DataFrame:
        scripts, approvals = streams
        requests = (
            script_risk(scripts).filter("is_drop").select("script_id", "pushed_at")
        )
        responses = approvals.dropna(subset="approved").selectExpr(
            "script_id", "struct(answered_at, approved) AS answer"
        )
        deadline = col("pushed_at") + interval_literal(APPROVAL_TIMEOUT)
        on_time_responses = F.filter(
            "answers",
            lambda response: response["answered_at"].between(
                col("pushed_at"), deadline
            ),
        )
        return (
            requests.unionByName(responses, allowMissingColumns=True)
            .groupBy("script_id")
            .agg(
                F.min("pushed_at").alias("pushed_at"),
                collect_set("answer").alias("answers"),
            )
            .filter(col("pushed_at").isNotNull())
            .select(
                "script_id", "pushed_at", inline(array(array_min(on_time_responses)))
            )
            .select(
                "script_id",
                approval_label(TIMED_OUT).alias("outcome"),
                coalesce("answered_at", deadline).alias("decided_at"),
            )
        )

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return the outcomes. If ``as_of`` is given, unanswered requests not yet past their deadline show as OPEN."""
        outcomes = super().result()
        if as_of is None:
            return outcomes
        is_pending = (col("outcome") == TIMED_OUT) & (
            col("decided_at") >= timestamp_literal(as_of)
        )
        return outcomes.withColumn(
            "outcome", when(is_pending, OPEN).otherwise(col("outcome"))
        )
