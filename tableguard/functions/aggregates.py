"""Order-aware aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, sort_array, struct


def collect_ordered_list(value: Column, position: Column) -> Column:
    """Collect values in ascending ``position`` order. Use only for groups derived from one row, such as one script."""
    return sort_array(
        collect_list(struct(position.alias("position"), value.alias("value")))
    )["value"]
