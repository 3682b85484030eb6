"""Deduplicate rows by key without a window function."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Partial aggregation reduces rows before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*df.columns)
