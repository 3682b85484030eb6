"""Parquet tables with idempotent appends keyed by batch ID.

Each batch is written to a folder that becomes visible only once Spark writes its ``_SUCCESS`` marker. Compaction is
tiered: every ``fan_in`` batches are merged into one folder, every ``fan_in`` of those into a larger one, and so on.
Write amplification and the number of folders per read are therefore logarithmic, and readers resolve folders by name
without a directory listing. Folders superseded by compaction are never read again and can be left to storage
lifecycle rules. Each table must have a single writer.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableguard import files
from tableguard.plans.newest import get_latest_per_key
from tableguard.sources.literal import create_literal_df

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_TIERS = 6


class BatchLog:
    """An append-only table stored in ``folder``. Batch IDs must be consecutive, starting at 0."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, fan_in: int = 16):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._sizes = [fan_in**tier for tier in range(_TIERS)]

    def next_batch_id(self) -> int:
        return max((span.stop for span in self._spans()), default=0)

    def has(self, batch_id: int) -> bool:
        return any(
            self._is_complete(_aligned_batch_range(batch_id, size))
            for size in self._sizes
        )

    def read(self) -> DataFrame:
        return self._read(list(self._spans()))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id`` unless it is already committed, then run any compaction that is due."""
        if not self.has(batch_id):
            self._write(_aligned_batch_range(batch_id, 1), df)
        for size in self._sizes[1:]:
            if (merged_span := _aligned_batch_range(batch_id, size))[
                -1
            ] == batch_id and not self._is_complete(merged_span):
                self._write(
                    merged_span,
                    self._read(
                        [
                            span
                            for span in self._spans(merged_span.start)
                            if span.start in merged_span
                        ]
                    ),
                )

    def _spans(self, start: int = 0) -> Iterator[range]:
        """Yield the batch ID ranges of the fewest committed folders that cover the batches from ``start`` onward."""
        while True:
            candidate_spans = (
                range(start, start + size)
                for size in reversed(self._sizes)
                if start % size == 0
            )
            if (span := next(filter(self._is_complete, candidate_spans), None)) is None:
                return
            yield span
            start = span.stop

    def _read(self, spans: Sequence[range]) -> DataFrame:
        if not spans:
            return create_literal_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, spans))

    def _write(self, span: range, df: DataFrame) -> None:
        df.select(*self.columns).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self._path(span), mode="overwrite"
        )

    def _is_complete(self, span: range) -> bool:
        return files.exists(self.spark, f"{self._path(span)}/_SUCCESS")

    def _path(self, span: range) -> str:
        return (
            f"{self.folder}/batch-{span[0]}"
            if len(span) == 1
            else f"{self.folder}/batches-{span[0]}-{span[-1]}"
        )


class KeyedTable(BatchLog):
    """A batch log with upsert semantics: reads return the latest row per key, ranked by the ``order`` columns.

    Files are sorted by key, so a filter on the first key column skips most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        fan_in: int = 16,
    ):
        super().__init__(spark, folder, schema, fan_in)
        self.keys, self.order = keys, order

    def _read(self, spans: Sequence[range]) -> DataFrame:
        return get_latest_per_key(super()._read(spans), self.keys, self.order)

    def _write(self, span: range, df: DataFrame) -> None:
        super()._write(span, df.sortWithinPartitions(*self.keys))


def _aligned_batch_range(batch_id: int, size: int) -> range:
    return range(start := batch_id // size * size, start + size)
