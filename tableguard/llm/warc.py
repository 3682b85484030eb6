"""Read and write indexed web archives (WARC).

Writing produces a Parquet index with the file, offset, length, URL and digest of every record. Readers filter the
index with ordinary DataFrame operations. The selected byte ranges are sorted, nearby ranges are coalesced into single
reads, and the rest of each archive is skipped.

The index is also the commit record. Every task attempt writes its own files, and only the attempt that Spark commits
adds rows to the index, so a lost executor can leave an orphaned file but never an incorrect entry.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tableguard import files
from tableguard.llm.flat_text import iter_chunks, lengths_to_offsets
from tableguard.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import Workspace

# Maximum gap between coalesced ranges, maximum size of a coalesced read, and file split size for partitioning.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**21
_SHARE_BYTES = 2**25

_METADATA_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_digest",
    "payload_bytes",
]
_INDEX_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING, payload_bytes BIGINT, "
    "file STRING, offset BIGINT, length BIGINT"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcCollection:
    """A ``folder`` with ``archives`` and their ``index``, on a file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per record with its page, URL, type, digest, ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read_records(self, selection: DataFrame) -> DataFrame:
        """Read and parse the archive records for ``selection``, a subset of the index rows.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``, which
        is null for a revisit. Duplicate rows are preserved. A corrupt or missing record raises an error.
        """
        split_id = floor(col("offset") / _SHARE_BYTES)
        ranges = selection.select("file", "offset", "length").repartition(
            "file", split_id
        )
        read = partial(_read_ranges, *self._archives())
        return ranges.sortWithinPartitions("file", "offset").mapInArrow(
            read, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(self, selection: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for ``selection``, resolving revisits. Each payload is read once."""
        responses = (
            self.index()
            .where("record_type = 'response'")
            .dropDuplicates(["payload_digest"])
        )
        required = responses.join(
            selection.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        payloads = self.read_records(required).select(
            "payload_digest", col("payload").cast("string").alias("html")
        )
        pages = selection.select("page_id", "url", "payload_digest")
        return skew_join(pages, payloads, ["payload_digest"]).drop("payload_digest")

    def _archives(self) -> tuple[FileSystem, str]:
        return files.resolve_arrow_path(self.spark, f"{self.folder}/archives")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
) -> WarcCollection:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a folder that has no index yet.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest
    ``page_id`` is written as a response and the others as revisits that refer to it. An archive is closed once it
    exceeds ``file_bytes``. Records are timestamped with ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, and payloads are never truncated. The index stores URLs as is; in a record they
    are percent-encoded, and a missing URL becomes ``about:blank``. Duplicate rows produce duplicate records of the
    same type. A page with a null id is stored but never referenced. Other columns are ignored, and empty input
    produces an empty index and no archive.
    """
    collection = WarcCollection(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sha2(payload, 256).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    originals = (
        pages.where(
            (col("payload_bytes") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    is_revisit = col("page_id") != col("original.page_id")
    with Workspace() as workspace:
        records = pages.join(
            workspace.store(originals), "payload_digest", "left"
        ).withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise("response"),
                "refers_to": when(is_revisit, col("original.page_id")),
                "original_url": col("original.url"),
                "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            }
        )
        write = partial(_write_archives, *collection._archives(), date, file_bytes)
        records.drop("original", "n_pages").mapInArrow(
            write, _INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")
    return collection


def coalesce_ranges(
    entries: Iterable[tuple[str, int, int]],
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted (file, offset, length) entries into reads, yielding the file and (start, end) ranges of each."""
    current_file, ranges = None, []
    for name, offset, length in entries:
        end = offset + length
        if ranges and (
            name != current_file
            or offset - ranges[-1][1] > MAX_GAP_BYTES
            or end - ranges[0][0] > MAX_READ_BYTES
        ):
            yield current_file, ranges
            ranges = []
        current_file = name
        ranges.append((offset, end))
    if ranges:
        yield current_file, ranges


def _write_archives(
    file_system: FileSystem,
    folder: str,
    date: str,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches, "payload")
    for first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as archive:
            size = archive.write(build_warcinfo_record(name, date))
            for chunk in chain([first_chunk], chunks):
                members = [build_page_record(page, date) for page in chunk.to_pylist()]
                offsets = size + lengths_to_offsets([len(member) for member in members])
                size += archive.write(b"".join(members))
                locations = {
                    "file": [name] * len(chunk),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
                yield pa.record_batch(
                    {column: chunk[column] for column in _METADATA_COLUMNS} | locations
                )
                if size > file_bytes:
                    break


def _read_ranges(
    file_system: FileSystem, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    for name, ranges in coalesce_ranges(entries):
        read_start, read_end = ranges[0][0], ranges[-1][1]
        with file_system.open_input_file(f"{folder}/{name}") as archive:
            data = memoryview(archive.read_at(read_end - read_start, read_start))
        if len(data) < read_end - read_start:
            raise EOFError(f"{name} ends before byte {read_end}, which its index lists")
        records = [
            parse_page_record(data[start - read_start : end - read_start])
            for start, end in ranges
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
