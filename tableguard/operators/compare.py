"""Null-safe comparison of tables as multisets of rows. Null is distinct from the empty string."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def count_row_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each distinct row, with one count column per entry in ``tables``."""
    columns = next(iter(tables.values())).columns
    tagged_dfs = [
        df.withColumn("_table", lit(index)) for index, df in enumerate(tables.values())
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*columns)
        .agg(
            *(
                count_if(col("_table") == index).alias(name)
                for index, name in enumerate(tables)
            )
        )
    )


def preview_restore(snapshot_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the rows that restoring ``snapshot_df`` over ``current_df`` would add (REGAINED) or remove (LOST)."""
    count_diff = col("n_snapshot") - col("n_current")
    return (
        count_row_occurrences({"n_snapshot": snapshot_df, "n_current": current_df})
        .filter(count_diff != 0)
        .withColumn("effect", when(count_diff > 0, "REGAINED").otherwise("LOST"))
    )


def verify_copies(source_df: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each copy's exact missing and extra row counts relative to ``source_df``, in one shuffle."""
    count_columns = {name: f"_n_copy_{index}" for index, name in enumerate(copies)}
    counts = count_row_occurrences(
        {"_n_source": source_df}
        | {count_columns[name]: df for name, df in copies.items()}
    )

    def sum_positive(value: Column) -> Column:
        return coalesce(F.sum(greatest(value, lit(0))), lit(0))

    results = [
        struct(
            lit(name).alias("copy_name"),
            sum_positive(col(column)).alias("n_rows"),
            sum_positive(col("_n_source") - col(column)).alias("n_missing"),
            sum_positive(col(column) - col("_n_source")).alias("n_surplus"),
        )
        for name, column in count_columns.items()
    ]
    return (
        counts.agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("is_equal", col("n_missing") + col("n_surplus") == 0)
    )


def compute_checksums(*tables: DataFrame) -> list[str]:
    """Return a checksum string for each table, made up of its row count and the sum of its row hashes.

    Comparing checksums is a cheap equality check for large tables: it scans each table once and shuffles no rows.
    """

    def aggregate_checksum(index: int, df: DataFrame) -> DataFrame:
        renamed_df, checksum = _prepare_checksum(df)
        return renamed_df.agg(lit(index), checksum)

    results = reduce(
        DataFrame.union,
        (aggregate_checksum(index, df) for index, df in enumerate(tables)),
    )
    return [checksum for _, checksum in sorted(results.collect())]


def observe_checksum(df: DataFrame, observation: Observation) -> DataFrame:
    """Return ``df`` unchanged, recording its :func:`compute_checksums` value as metric ``checksum`` when evaluated."""
    renamed_df, checksum = _prepare_checksum(df)
    return renamed_df.observe(observation, checksum.alias("checksum")).toDF(*df.columns)


def _prepare_checksum(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``df`` with positional column names, and the checksum aggregate expression over those columns."""
    names = [f"column_{index}" for index in range(len(df.columns))]
    hash_inputs = (
        expr
        for name, field in zip(names, df.schema)
        for expr in _to_hashable(col(name), field.dataType)
    )
    hash_sum = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    return df.toDF(*names), concat_ws(":", count("*"), hash_sum)


def _to_hashable(value: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return a null flag (``xxhash64`` skips nulls) and ``value`` with maps and variants made hashable."""

    def hash_nested(child: Column, child_type: DataType) -> Column:
        return xxhash64(*_to_hashable(child, child_type))

    hashable_value = value
    if isinstance(data_type, StructType):
        hashable_value = array(
            *(hash_nested(value[field.name], field.dataType) for field in data_type)
        )
    elif isinstance(data_type, ArrayType):
        hashable_value = transform(
            value, lambda element: hash_nested(element, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        hashable_value = sort_array(
            transform(map_entries(value), lambda entry: hash_nested(entry, entry_type))
        )
    elif isinstance(data_type, VariantType):
        hashable_value = to_json(value)
    return value.isNull(), hashable_value
