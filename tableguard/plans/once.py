"""Prevent the optimizer from duplicating an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot do this with
    the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))
