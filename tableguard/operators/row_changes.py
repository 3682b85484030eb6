"""Compute the result of DELETE, UPDATE and MERGE for tables that do not support in-place row changes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct, when
from pyspark.sql.types import DataType, StructField, StructType

_ACTION_COLUMN = "_chosen_action"


class Action(NamedTuple):
    """Assign ``values`` to rows that match ``condition``, or delete those rows if ``values`` is None."""

    condition: Column
    values: Mapping[str, Column] | None = None


def strict_cast(value: Column, column_name: str, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type``. An invalid cast raises, even if the session would otherwise return null."""
    cast_error = raise_error(
        f"A value of {column_name} does not fit {data_type.simpleString()}"
    )
    return coalesce(value.try_cast(data_type), when(value.isNotNull(), cast_error))


def apply_row_actions(df: DataFrame, actions: Sequence[Action]) -> DataFrame:
    """Apply the first matching action to each row. All expressions are evaluated against the row's original values."""
    return _apply_actions(
        df, df.schema, [df[index] for index in range(len(df.columns))], actions
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Column,
    matched: Sequence[Action],
    not_matched: Sequence[Action],
    not_matched_by_source: Sequence[Action],
) -> DataFrame:
    """Return ``target`` after a SQL MERGE. The ``not_matched`` actions insert rows; unassigned columns are null.

    Per the SQL standard, this raises if there are ``matched`` actions and a target row matches multiple source rows.
    """
    schema = target.schema
    matched_rows = target.join(source, on, "left_semi")
    if matched:
        joined = target.withColumn("_old", struct("*")).join(source, on)
        if joined.count() > matched_rows.count():
            raise ValueError(
                "A row of the target matches more than one row of the source"
            )
        matched_rows = _apply_actions(
            joined, schema, [col("_old")[name] for name in schema.names], matched
        )
    nulls = [lit(None).cast(field.dataType) for field in schema]
    inserted_rows = _apply_actions(
        source.join(target, on, "left_anti"),
        schema,
        nulls,
        [*not_matched, Action(lit(True))],
    )
    return matched_rows.union(
        apply_row_actions(target.join(source, on, "left_anti"), not_matched_by_source)
    ).union(inserted_rows)


def _apply_actions(
    df: DataFrame,
    schema: StructType,
    old_values: Sequence[Column],
    actions: Sequence[Action],
) -> DataFrame:
    def apply_assignments(field: StructField, value: Column) -> Column:
        for index, action in enumerate(actions):
            if field.name in (action.values or {}):
                assigned = strict_cast(
                    action.values[field.name], field.name, field.dataType
                )
                value = when(col(_ACTION_COLUMN) == index, assigned).otherwise(value)
        return value.alias(field.name)

    action_index = coalesce(
        *(when(action.condition, index) for index, action in enumerate(actions)),
        lit(-1),
    )
    non_delete_indices = [
        -1,
        *(index for index, action in enumerate(actions) if action.values is not None),
    ]
    return (
        df.withColumn(_ACTION_COLUMN, action_index)
        .filter(col(_ACTION_COLUMN).isin(non_delete_indices))
        .select(*map(apply_assignments, schema, old_values))
    )
