"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from tableguard.session import settings
from tableguard.sources.batches import KeyedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    ``process`` keys its writes by batch ID, so replaying a micro-batch is idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running if ``every`` is a trigger interval such as ``"1 minute"``.

        The first run fixes the number of state partitions. It uses the session's shuffle partition count if set, and
        otherwise one per core, since each partition has a state store that every micro-batch must commit.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        n_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) or str(
            self.spark.sparkContext.defaultParallelism
        )
        with settings(
            self.spark,
            {**_ROCKSDB_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: n_partitions},
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to finish and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of the last completed micro-batch."""


class AggregatingJob(StreamJob):
    """A job whose ``prepare`` is a streaming aggregation by ``keys``. Each micro-batch upserts the updated groups."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, keys: list[str]
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/{name}", f"{schema}, batch_id BIGINT", keys, ["batch_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed micro-batch is not rewritten, but it must still be evaluated so that its state is committed.
            batch_df.write.save(format="noop", mode="append")
        self.table.append(
            batch_id, batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block to avoid recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however late they arrive. The state holds one digest per distinct row."""
    digest = unhex(
        sha2(
            to_json(array(*(col(name).cast("string") for name in stream.columns))), 256
        )
    )
    return (
        stream.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    )
