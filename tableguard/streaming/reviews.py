"""Streaming review of pushed scripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tableguard.operators.risk import with_risk_columns, with_statements
from tableguard.operators.rollback import build_rollback_scripts
from tableguard.plans.pruning import prune_by_id_ranges
from tableguard.sources.batches import BatchLog
from tableguard.streaming.base import StreamJob, cached


class ScriptReviews(StreamJob):
    """Writes one risk assessment and rollback script for each incoming script.

    ``records`` is a static table of snapshot records. Each micro-batch prunes it to the ID ranges around the batch's
    scripts that contain a drop.
    """

    _SCHEMA = "script_id BIGINT, commit_id STRING, n_ddl BIGINT, is_drop BOOLEAN, destroys_data BOOLEAN, rollback_sql STRING"

    def __init__(self, spark: SparkSession, folder: str, records: DataFrame):
        super().__init__(spark, folder)
        self.records = records
        self.reviews = BatchLog(spark, f"{folder}/reviews", self._SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_risk_columns(with_statements(batch_df))) as scripts:
            pruned_records = prune_by_id_ranges(
                self.records, scripts.filter("is_drop"), "script_id"
            )
            statements = scripts.select(
                "script_id", posexplode("statements").alias("seq", "statement")
            )
            self.reviews.append(
                batch_id,
                build_rollback_scripts(
                    scripts.drop("statements"), statements, pruned_records
                ),
            )

    def result(self) -> DataFrame:
        return self.reviews.read()
