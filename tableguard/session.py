"""Spark session setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A deployment runs hundreds of short queries, which would thrash the codegen cache at its default size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Arrow batches of this size reuse their buffers. Larger ones allocate new memory in both the JVM and Python.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """The active session, or a new one. Master, memory and ``spark.checkpoint.dir`` are left to the deployment."""
    return (
        SparkSession.builder.appName("tableguard")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that, unlike ``newSession``, inherits the settings and data sources of ``spark``."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
