"""Streaming ingestion of the employee feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tableguard.operators.feed import validate_lines, cast_lines
from tableguard.sources.batches import BatchLog
from tableguard.sources.rejects import PROBLEM_COLUMN, filter_accepted, filter_rejected
from tableguard.sources.tables import SCHEMAS
from tableguard.streaming.base import StreamJob, cached
from tableguard.warehouse.catalog import Table
from tableguard.warehouse.layout import Layout


class FeedLoader(StreamJob):
    """Loads each valid feed line into a typed catalog table exactly once, using ``received_at`` as ``created_date``.

    The table is partitioned by ``batch_id``, so a replayed micro-batch overwrites only its own partition.
    """

    def __init__(self, table: Table, layout: Layout, folder: str):
        super().__init__(table.spark, folder)
        self.table, self.columns = table, layout.columns
        self.misfits = BatchLog(
            self.spark,
            f"{folder}/rejected_lines",
            f"{SCHEMAS['employee_feed']}, {PROBLEM_COLUMN} STRING",
        )
        target_schema = StructType([*self.columns]).add("batch_id", "long")
        table.create_if_absent(
            replace(layout, columns=target_schema, partitioned_by=("batch_id",))
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return validate_lines(
            super().prepare(*streams).dropDuplicates(["line_id"]), self.columns
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines:
            self.misfits.append(batch_id, filter_rejected(lines))
            typed_df = cast_lines(filter_accepted(lines), self.columns).withColumn(
                "created_date", col("received_at")
            )
            batch_df.sparkSession.sql(
                f"INSERT OVERWRITE {self.table} PARTITION (batch_id = {batch_id}) SELECT * FROM {{typed}}",
                typed=typed_df.select(*self.columns.names),
            )

    def result(self) -> DataFrame:
        return self.table.latest_rows().drop("batch_id")
