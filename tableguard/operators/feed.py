"""Validate raw feed records, cast them to the declared schema and upsert them into a table's rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when
from pyspark.sql.types import StringType, StructType

from tableguard.functions.conversions import convert, is_malformed_value
from tableguard.plans.joins import skew_join
from tableguard.sources.rejects import PROBLEM_COLUMN


def validate_lines(feed_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``problem`` column listing every string column whose value cannot be cast to its type in ``schema``."""
    errors = [
        when(
            is_malformed_value(col(field.name), field.dataType),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )
        for field in _get_text_fields(feed_df, schema)
    ]
    return feed_df.withColumn(PROBLEM_COLUMN, nullif(concat_ws("; ", *errors), lit("")))


def cast_lines(feed_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns of ``feed_df`` to their types in ``schema``."""
    return feed_df.withColumns(
        {
            field.name: convert(col(field.name), field.dataType)
            for field in _get_text_fields(feed_df, schema)
        }
    )


def _get_text_fields(feed_df: DataFrame, schema: StructType) -> StructType:
    string_columns = {
        field.name for field in feed_df.schema if isinstance(field.dataType, StringType)
    }
    return StructType([field for field in schema if field.name in string_columns])


def upsert_rows(
    target_df: DataFrame,
    updates: DataFrame,
    keys: list[str],
    insert_defaults: Mapping[str, Column],
) -> DataFrame:
    """Return ``target_df`` after upserting ``updates``, which must have at most one row per key.

    Matched target rows take all values from the update, including nulls. Unmatched updates are inserted, with
    ``insert_defaults`` filling their missing columns. Null keys never match, and duplicate rows are preserved.
    """
    value_columns = [name for name in updates.columns if name not in keys]
    update = col("_update")
    updated_df = skew_join(
        target_df, updates.select(*keys, struct(*value_columns).alias("_update")), keys
    ).withColumns(
        {
            name: when(update.isNull(), col(name)).otherwise(update[name])
            for name in value_columns
        }
    )
    inserted_df = updates.join(
        target_df.select(*keys).distinct(), keys, "left_anti"
    ).withColumns(dict(insert_defaults))
    return updated_df.select(*target_df.columns).unionByName(
        inserted_df, allowMissingColumns=True
    )
