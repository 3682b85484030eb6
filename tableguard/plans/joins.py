"""Join helpers for cases where the large side may be skewed by a hot key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``left`` to ``right`` so that adaptive query execution can split a hot key in ``left`` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream reuses the
    join's partitioning. That excludes the most common case here, a join to an aggregate on the same key. Adding the
    key's hash to the join keys forces dedicated shuffles, and lets the join sort on a number instead of long strings
    with a common prefix. No join hint is used, so Spark broadcasts a side only if it is small enough.
    """
    key_hash = xxhash64(*keys)
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def flag_matches(
    left: DataFrame, right: DataFrame, keys: list[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows of ``left`` with a match in ``right``, which may have duplicates."""
    right_keys = right.select(*keys).distinct().withColumn(flag_column, lit(True))
    return skew_join(left, right_keys, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )
