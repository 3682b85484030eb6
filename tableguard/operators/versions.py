"""Helpers for comparing each pushed version of a script or manifest file with its previous version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tableguard.plans.timeline import Timeline, following, preceding

FILE_KEY = ["schema_name", "file_path"]


def with_adjacent_versions(versions: DataFrame, id_column: str) -> DataFrame:
    """Add the ``previous_id`` and ``next_id`` of each version of a file. Only the key columns are sorted."""
    adjacent_ids = Timeline(FILE_KEY, "pushed_at", [id_column]).annotate(
        versions.select(*FILE_KEY, "pushed_at", id_column),
        previous_id=preceding(col(id_column)),
        next_id=following(col(id_column)),
    )
    return versions.join(
        adjacent_ids.select(id_column, "previous_id", "next_id"), id_column, "left"
    )


def explode_comparison_sides(id_column: str) -> Column:
    """Return a generator that emits each row as the new side of its own comparison and the old side of the next.

    The output columns are the comparison's ``id_column`` (null after a file's last version), ``previous_id`` and
    ``is_current``. Grouping by the first two compares all consecutive versions without a self-join.
    """

    def build_side(
        current_column: str, previous_column: str, is_current: bool
    ) -> Column:
        ids = col(current_column).alias(id_column), col(previous_column).alias(
            "previous_id"
        )
        return struct(*ids, lit(is_current).alias("is_current"))

    return inline(
        array(
            build_side(id_column, "previous_id", True),
            build_side("next_id", id_column, False),
        )
    )
