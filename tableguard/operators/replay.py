"""Replay table DDL to reconstruct each table's columns after every change.

Long histories are never collected in one place. Each change becomes a column edit linked to its predecessor, and the
edits are composed along those links. For a renamed or copied table, the predecessor belongs to a different table
name in the same schema.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from tableguard.functions import column_edits as edits
from tableguard.functions.statements import text_after_table_name
from tableguard.functions.text import keyword_pattern
from tableguard.functions.times import timestamp_literal
from tableguard.operators.drift import EXTRA, MISSING, TYPE, detect_column_drift
from tableguard.operators.history import TABLE_KEY, TABLE_TIMELINE
from tableguard.operators.inventory import get_listings
from tableguard.plans.graphs import follow_links_per_graph
from tableguard.plans.newest import get_latest_per_key
from tableguard.plans.scratch import materialize
from tableguard.plans.timeline import Timeline, preceding

_UNKNOWN_TYPE = "?"
# Same ordering as ``TABLE_TIMELINE``, but avoids shuffling commit ids and statements.
_NODE_TIMELINE = Timeline(TABLE_KEY, TABLE_TIMELINE.time, ["node"])
_BLOCK_BITS = 10


def with_effects(changes: DataFrame) -> DataFrame:
    """Add each table change's ``edit`` and, for a CREATE, its ``copied_table`` and ``if_absent`` flag.

    ``node`` is an increasing, non-consecutive id, assigned by schema and then in replay order.
    """
    is_create = col("operation") == "CREATE"
    clause = col("clause")
    effect_columns = {
        "edit": edits.parse_column_edit(col("operation"), clause),
        "copied_table": when(is_create, edits.extract_source_table(clause)),
        "if_absent": col("statement").rlike(
            keyword_pattern("^CREATE TABLE IF NOT EXISTS ")
        ),
    }
    ordered = changes.sort("schema_name", TABLE_TIMELINE.time, *TABLE_TIMELINE.ties)
    numbered = ordered.withColumn("node", monotonically_increasing_id())
    clauses = numbered.withColumn(
        "clause", edits.clean_table_clause(text_after_table_name(col("statement")))
    )
    return clauses.withColumns(effect_columns).drop("clause")


def compute_table_states(effects: DataFrame) -> DataFrame:
    """Compute ``is_present``, ``columns`` and ``is_complete`` after each change, for every table name it affects.

    The columns are complete if the table's lineage starts at a CREATE with a column list. Otherwise, as for tables
    that predate the log, only the columns referenced by later changes are known.
    """
    changes = materialize(effects)
    replayed = _attach_node_attributes(
        changes,
        follow_links_per_graph(
            _link_to_previous_changes(changes), "schema_name", _compose_effects
        ),
    )
    is_present = col("name.is_present")
    return (
        replayed.withColumn("name", explode(_affected_names()))
        .withColumns(
            {
                "table_name": col("name.table_name"),
                "is_present": is_present,
                "columns": when(
                    is_present, edits.get_resulting_columns(col("value.edit"))
                ),
                "is_complete": when(is_present, col("value.is_complete")),
            }
        )
        .drop("node", "name", "value", "edit", "copied_table", "if_absent")
    )


def get_states_as_of(states: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest state per table name, at or before ``as_of`` if given."""
    if as_of is not None:
        states = states.filter(col(TABLE_TIMELINE.time) <= timestamp_literal(as_of))
    return get_latest_per_key(
        states, TABLE_KEY, [TABLE_TIMELINE.time, *TABLE_TIMELINE.ties]
    )


def compare_with_listing(states: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Compare one state per table name with the listing, adding a ``verdict`` and column drift counts.

    Unknown types and extra columns of incomplete tables do not count as drift, since the replay cannot verify them.
    """
    typed_columns = transform(
        "columns",
        lambda column: column.withField(
            "type", coalesce(column["type"], lit(_UNKNOWN_TYPE))
        ),
    )
    drift_counts = (
        detect_column_drift(
            states.filter("is_present").withColumn("columns", typed_columns),
            live_tables,
        )
        .groupBy(*TABLE_KEY)
        .agg(
            count_if(col("drift") == MISSING).alias("n_missing"),
            count_if(col("drift") == EXTRA).alias("n_extra"),
            count_if(
                (col("drift") == TYPE) & (col("declared_type") != _UNKNOWN_TYPE)
            ).alias("n_retyped"),
        )
    )
    has_column_defs = bool_or(col("column_defs").isNotNull()).alias("described")
    listed_tables = get_listings(live_tables).groupBy(*TABLE_KEY).agg(has_column_defs)
    is_listed = col("described").isNotNull()
    verdict = (
        when(~col("is_present"), when(is_listed, "STILL_LISTED").otherwise("GONE"))
        .when(~is_listed, "NOT_LISTED")
        .when(~col("described"), "NOT_DESCRIBED")
        .when(col("n_missing") + col("n_extra") + col("n_retyped") > 0, "DIFFERS")
        .otherwise("MATCHES")
    )
    return (
        states.join(drift_counts, TABLE_KEY, "left")
        .join(listed_tables, TABLE_KEY, "left")
        .withColumn("n_extra", when(col("is_complete"), col("n_extra")))
        .fillna(0, ["n_missing", "n_extra", "n_retyped"])
        .withColumn("verdict", verdict)
        .drop("described")
    )


def _affected_names() -> Column:
    """Return a change's table name and, for a rename, the new name, each with whether it exists after the change."""
    is_rename = coalesce(col("renamed_to") != col("table_name"), lit(False))
    original = struct(
        "table_name", ((col("operation") != "DROP") & ~is_rename).alias("is_present")
    )
    renamed = struct(
        col("renamed_to").alias("table_name"), lit(True).alias("is_present")
    )
    return when(is_rename, array(original, renamed)).otherwise(array(original))


def _link_to_previous_changes(changes: DataFrame) -> DataFrame:
    """Link each change to the previous change on the same table name or, for a copy, on the source table."""
    node_columns = ["node", "schema_name", _NODE_TIMELINE.time]
    writes = changes.select(
        *node_columns, col("table_name").alias("own_name"), inline(_affected_names())
    )
    reads = changes.select(
        *node_columns, col("copied_table").alias("table_name")
    ).dropna(subset=["table_name"])
    is_write = col("is_present").isNotNull()
    events = _NODE_TIMELINE.annotate(
        writes.unionByName(reads, allowMissingColumns=True),
        state=preceding(when(is_write, struct("node", "is_present"))),
    )
    previous_states = events.select(
        "node",
        when(col("table_name") == col("own_name"), col("state")).alias("own"),
        when(~is_write, col("state")).alias("copied"),
    )

    is_create = col("operation") == "CREATE"
    is_noop = col("if_absent") & col("own.is_present").eqNullSafe(True)
    predecessor = when(is_create & ~is_noop, col("copied")).otherwise(col("own"))
    edit = when(is_noop, array()).otherwise(col("edit"))
    return _attach_node_attributes(changes, previous_states).select(
        "schema_name",
        "node",
        when(predecessor["is_present"], predecessor["node"]).alias("next"),
        struct(
            edit.alias("edit"), (is_create & (size(edit) > 0)).alias("is_complete")
        ).alias("value"),
    )


def _attach_node_attributes(changes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the columns of ``attributes`` to ``changes``. Each must have at most one non-null value per ``node``.

    A join would scatter adjacent nodes across partitions. Partitioning by block keeps them together, so their shared
    commits and columns compress well and a later aggregation by table can partially aggregate before its shuffle.
    """
    combined = changes.unionByName(attributes, allowMissingColumns=True)
    aggregations = [
        first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name != "node"
    ]
    partitioned = combined.withColumn(
        "block", shiftright("node", _BLOCK_BITS)
    ).repartition("block")
    return partitioned.groupBy("block", "node").agg(*aggregations).drop("block")


def _compose_effects(later: Column, earlier: Column) -> Column:
    return earlier.withField(
        "edit", edits.compose_edits(later["edit"], earlier["edit"])
    )
