"""Filters with literal bounds that let partition pruning and Parquet statistics skip most of a large table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, expr, lit, pmod

_MOST_RANGES, _N_BUCKETS = 64, 2**14


def prune_by_time_range(
    table: DataFrame, batch: DataFrame, *time_columns: str
) -> DataFrame:
    """Filter ``table`` to the min/max range of ``batch`` on each date or timestamp column in ``time_columns``."""
    ranges = batch.agg(
        *(
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in time_columns
        )
    ).first()
    for name, bounds in zip(time_columns, ranges):
        table = table.filter(
            col(name).between(
                *(lit(bound).cast(batch.schema[name].dataType) for bound in bounds)
            )
        )
    return table


def prune_by_id_ranges(table: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Filter ``table`` to ID ranges that cover every ID in ``batch``.

    The IDs are split into a bounded number of ranges, so one late-arriving ID does not force a scan of all later IDs.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return table.filter(lit(False))
    range_index = call_function(
        "div", col(id_column), lit((max_id - min_id) // _MOST_RANGES + 1)
    )
    ranges = (
        batch.groupBy(range_index).agg(F.min(id_column), F.max(id_column)).collect()
    )
    return table.filter(
        reduce(or_, (col(id_column).between(low, high) for _, low, high in ranges))
    )


def bucket_of(key: Column) -> Column:
    """Hash ``key`` into a fixed number of buckets. A table sorted by bucket can be pruned with :func:`in_buckets`."""
    return pmod(F.hash(key), lit(_N_BUCKETS))


def in_buckets(batch: DataFrame) -> Column:
    """Build a predicate that matches the ``bucket`` values present in ``batch``."""
    buckets = [str(row.bucket) for row in batch.select("bucket").distinct().collect()]
    return expr(f"bucket IN ({', '.join(buckets)})") if buckets else lit(False)
