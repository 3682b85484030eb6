"""Read whole SQL script files without altering their contents.

Spark's file sources skip names that start with ``_`` or ``.`` and build the file index in a single process. This
module instead uses PyArrow on the executors to list the directory tree breadth-first and read the files.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    regexp_replace,
    split,
    substr,
    try_url_decode,
    when,
)

from tableguard import files
from tableguard.plans.scratch import materialize
from tableguard.sources.literal import create_literal_df

_ESCAPED_FOLDER_PREFIX = "schema_name="
_LISTING_SCHEMA = "path STRING, is_folder BOOLEAN"
_FOLDERS_PER_TASK = 100
_FILES_PER_TASK = 2000
_FILES_PER_BATCH = 64


def read_text_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return ``path``, ``text`` and ``n_bytes`` for each non-empty file under ``root`` whose name ends in ``suffix``.

    A missing folder yields no rows. Files are read as bytes to preserve byte order marks and line endings.
    """
    file_system, root_path = files.resolve_arrow_path(spark, root)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_bytes(path: str) -> bytes:
            with file_system.open_input_stream(path, compression=None) as stream:
                return stream.readall()

        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(offset, _FILES_PER_BATCH)
                yield pa.record_batch(
                    {"path": paths, "content": [*map(read_bytes, paths.to_pylist())]}
                )

    file_paths = _list_files(spark, file_system, root_path, suffix)
    contents = file_paths.repartition(
        file_paths.count() // _FILES_PER_TASK + 1
    ).mapInArrow(read_files, "path STRING, content BINARY")
    return contents.selectExpr(
        "path", "string(content) AS text", "bigint(length(content)) AS n_bytes"
    )


def scan_script_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree of ``<schema>/<script_id>.sql`` files. ``script_id`` is null for non-numeric file names.

    Schemas whose names are not valid folder names are stored under ``schema_name=<percent-encoded name>``.
    """
    path_parts = split("path", "/")
    folder = element_at(path_parts, -2)
    file_name = element_at(path_parts, -1)
    decoded_name = try_url_decode(substr(folder, lit(len(_ESCAPED_FOLDER_PREFIX) + 1)))
    return read_text_files(spark, root, ".sql").select(
        regexp_replace(file_name, r"\.sql\z", "").try_cast("long").alias("script_id"),
        when(folder.startswith(_ESCAPED_FOLDER_PREFIX), decoded_name)
        .otherwise(folder)
        .alias("schema_name"),
        col("path").alias("file_path"),
        col("text").alias("sql_text"),
        "n_bytes",
    )


def _list_files(
    spark: SparkSession, file_system: FileSystem, root: str, suffix: str
) -> DataFrame:
    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entries = [
                {"path": entry.path, "is_folder": entry.type == FileType.Directory}
                for entry in file_system.get_file_info(
                    FileSelector(folder, allow_not_found=True)
                )
                if entry.type == FileType.Directory
                or (entry.size and entry.path.endswith(suffix))
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    levels = [
        create_literal_df(spark, _LISTING_SCHEMA, [{"path": root, "is_folder": True}])
    ]
    while n_folders := (folders := levels[-1].filter("is_folder")).count():
        partitioned_folders = folders.repartition(n_folders // _FOLDERS_PER_TASK + 1)
        levels.append(
            materialize(partitioned_folders.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
    return reduce(DataFrame.union, levels).filter("NOT is_folder").select("path")
