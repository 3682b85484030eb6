"""Checkpoint intermediate results to the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tableguard import files
from tableguard.session import SMALL_ARROW_BATCHES, settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_SETTINGS = {
    # Shuffle files are not read again after a checkpoint, but Spark would otherwise keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_ARROW_BATCHES,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without; it gets a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tableguard-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it with its lineage truncated.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    The folder is created here and deleted when the application exits.
    """
    return _write(df, new_scratch_path(df.sparkSession, "intermediate"))


class IterationCheckpointer:
    """Checkpoints the state of each iteration and deletes the previous one, so at most two exist at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` like :func:`materialize`, invalidating the DataFrame returned by the previous call."""
        previous_folder, self._folder = self._folder, new_scratch_path(
            df.sparkSession, "pass"
        )
        checkpointed = _write(df, self._folder)
        if previous_folder:
            _delete_folder(df.sparkSession, previous_folder)
        return checkpointed


class Workspace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            _delete_folder(*self._folders.pop())

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` like :func:`materialize`. The result is only readable inside the ``with`` block."""
        folder = new_scratch_path(df.sparkSession, "work")
        self._folders.append((df.sparkSession, folder))
        return _write(df, folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(path, True)


def _write(df: DataFrame, folder: str) -> DataFrame:
    with settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        df.write.parquet(folder)
    file_system, path = files.resolve_hadoop_path(df.sparkSession, folder)
    file_system.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
