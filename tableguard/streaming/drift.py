"""Streaming schema drift detection for incoming manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableguard.operators.declarations import VERSION_ORDER, get_current_manifests
from tableguard.operators.drift import compute_drift_counts
from tableguard.operators.inventory import get_listings
from tableguard.operators.versions import FILE_KEY
from tableguard.plans.pruning import bucket_of, in_buckets
from tableguard.plans.scratch import materialize
from tableguard.session import SMALL_ARROW_BATCHES, settings
from tableguard.sources.batches import BatchLog, KeyedTable
from tableguard.sources.manifests import TABLES_TYPE, parse_manifests
from tableguard.sources.rejects import PROBLEM_COLUMN, filter_accepted, filter_rejected
from tableguard.sources.tables import SCHEMAS
from tableguard.streaming.base import StreamJob, cached


class DriftCounts(StreamJob):
    """Maintains per-schema counts of declared, missing and extra tables. ``live_tables`` is a static table.

    A newer manifest version replaces all declarations from the same file. Invalid versions are quarantined, and a
    version that arrives after a newer one has no effect. Declarations and the table listing, which is materialized
    once per job, are sorted by a hash of the schema name. Each micro-batch reads and reconciles only the buckets that
    contain its schemas.
    """

    _FILES = f"schema_name STRING, file_path STRING, pushed_at TIMESTAMP_NTZ, manifest_id BIGINT, tables {TABLES_TYPE}"
    _COUNTS = "schema_name STRING, n_declared BIGINT, n_missing BIGINT, n_extra BIGINT, batch_id BIGINT"

    def __init__(self, spark: SparkSession, folder: str, live_tables: DataFrame):
        super().__init__(spark, folder)
        bucketed_listing = _with_bucket(
            get_listings(live_tables).select(
                "schema_name", "table_name", "is_temporary"
            )
        )
        self.listing = materialize(bucketed_listing.sort("bucket"))
        self.invalid = BatchLog(
            spark,
            f"{folder}/invalid_manifests",
            f"{SCHEMAS['manifests']}, {PROBLEM_COLUMN} STRING",
        )
        self.declarations = KeyedTable(
            spark,
            f"{folder}/declarations",
            f"bucket INT, {self._FILES}",
            ["bucket", *FILE_KEY],
            VERSION_ORDER,
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", self._COUNTS, ["schema_name"], ["batch_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, SMALL_ARROW_BATCHES), cached(
            parse_manifests(batch_df)
        ) as parsed_df:
            self.invalid.append(batch_id, filter_rejected(parsed_df))
            incoming_manifests = _with_bucket(
                get_current_manifests(filter_accepted(parsed_df))
            )
            self.declarations.append(batch_id, incoming_manifests)
            bucket_filter = in_buckets(incoming_manifests)
        counts = compute_drift_counts(
            self.declarations.read().filter(bucket_filter),
            self.listing.filter(bucket_filter),
        )
        self.counts.append(
            batch_id, counts.withColumn("batch_id", lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", bucket_of(col("schema_name")))
