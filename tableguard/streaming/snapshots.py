"""Streaming job that tracks the latest snapshot of each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from tableguard.plans.newest import get_latest_per_key
from tableguard.streaming.base import AggregatingJob


class RestorePoints(AggregatingJob):
    """Maintains the latest snapshot per table. A late-arriving older record never overwrites a newer one."""

    _TABLE, _RECORD = ["catalog_name", "schema_name", "table_name"], [
        "stamp",
        "backup_table",
        "script_id",
    ]
    _SCHEMA = (
        "catalog_name STRING, schema_name STRING, table_name STRING, "
        "stamp STRING, backup_table STRING, script_id BIGINT"
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir, "restore_points", self._SCHEMA, self._TABLE)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        records_df = (
            super().prepare(*streams).withColumnRenamed("original_table", "table_name")
        )
        normalized_df = records_df.select(
            *(lower(name).alias(name) for name in self._TABLE), *self._RECORD
        )
        return get_latest_per_key(normalized_df, self._TABLE, self._RECORD)
