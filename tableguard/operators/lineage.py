"""Lineage traversal to any depth: commit ancestry, revert chains, table renames and view dependencies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    lower,
    split,
    struct,
    try_element_at,
    when,
)

from tableguard.functions import statements as stmt
from tableguard.functions.names import unqualified_name
from tableguard.operators.audit import SUCCESS
from tableguard.operators.gate import flag_reverts
from tableguard.operators.history import TABLE_KEY
from tableguard.operators.inventory import get_listings
from tableguard.plans.graphs import (
    follow_links,
    shortest_paths,
    shortest_paths_from_sources,
)
from tableguard.plans.joins import flag_matches, skew_join
from tableguard.plans.scratch import materialize
from tableguard.plans.timeline import Timeline, following


def commit_order(commits: DataFrame, scripts: DataFrame) -> DataFrame:
    """Compute each commit's root, depth and cumulative push count. All are null if its ancestry contains a cycle."""
    edges = flag_matches(commits, scripts, ["commit_id"], "pushed").select(
        col("commit_id").alias("node"),
        col("parent_id").alias("next"),
        _build_step_value(
            col("commit_id").alias("root_id"),
            col("pushed").cast("long").alias("n_pushes"),
        ),
    )
    return follow_links(edges, _make_sum_combiner("n_steps", "n_pushes")).select(
        col("node").alias("commit_id"),
        "value.root_id",
        (col("value.n_steps") - 1).alias("depth"),
        "value.n_pushes",
    )


def revert_chains(commits: DataFrame) -> DataFrame:
    """Resolve each revert to its original non-revert commit and report whether it undoes or reapplies that commit."""
    reverts = flag_reverts(commits).filter("is_revert")
    edges = reverts.select(
        col("commit_id").alias("node"),
        col("reverted_commit").alias("next"),
        _build_step_value(col("reverted_commit").alias("commit_id")),
    )
    origins = follow_links(edges, _make_sum_combiner("n_steps")).select(
        "node", "value.*"
    )
    is_known, depth = col("known"), col("n_steps")
    return flag_matches(origins, commits, ["commit_id"], "known").select(
        col("node").alias("commit_id"),
        when(is_known, col("commit_id")).alias("origin_commit"),
        when(is_known, depth).alias("depth"),
        when(~is_known, "UNKNOWN")
        .when(depth % 2 == 1, "UNDOES")
        .otherwise("REAPPLIES")
        .alias("net_effect"),
    )


def table_rename_lineage(history: DataFrame) -> DataFrame:
    """Trace each rename to the table's final name, with the rename count and whether the table was dropped."""
    version_key = struct(*TABLE_KEY, "version")
    is_rename = col("renamed_to").isNotNull()
    renames_and_drops = history.filter(is_rename | (col("operation") == "DROP"))
    name_removals = materialize(
        renames_and_drops.select(*TABLE_KEY, "version", "logged_at", "renamed_to")
    )
    rename_targets = name_removals.filter(is_rename).select(
        version_key.alias("node"),
        "schema_name",
        col("renamed_to").alias("table_name"),
        "logged_at",
    )
    successor = struct(version_key.alias("node"), is_rename.alias("is_rename"))
    renames_with_successor = Timeline(TABLE_KEY, "logged_at", ["version"]).as_of(
        rename_targets, "logged_at", name_removals, successor=following(successor)
    )
    is_dropped = coalesce(~col("successor.is_rename"), lit(False))
    edges = renames_with_successor.select(
        "node",
        when(col("successor.is_rename"), col("successor.node")).alias("next"),
        _build_step_value(
            col("table_name").alias("final_name"), is_dropped.alias("dropped")
        ),
    )
    return follow_links(edges, _make_sum_combiner("n_steps")).select(
        "node.*",
        "value.final_name",
        col("value.n_steps").alias("n_renames"),
        "value.dropped",
    )


def _build_step_value(*fields: Column) -> Column:
    return struct(lit(1).cast("long").alias("n_steps"), *fields).alias("value")


def _make_sum_combiner(*sum_fields: str) -> Callable[[Column, Column], Column]:
    """Return a function that merges two path segments, summing ``sum_fields`` and taking the rest from the suffix."""

    def combine(prefix: Column, suffix: Column) -> Column:
        combined = suffix
        for name in sum_fields:
            combined = combined.withField(name, prefix[name] + suffix[name])
        return combined

    return combine


def extract_view_sources(audit_log: DataFrame) -> DataFrame:
    """Return each ``source_name`` referenced by the latest definition of every existing ``view_name``, per schema."""
    statement = col("statement")
    definitions = (
        audit_log.withColumn("view_name", stmt.changed_view(statement))
        .filter((col("status") == SUCCESS) & col("view_name").isNotNull())
        .groupBy(lower("schema_name").alias("schema_name"), "view_name")
        .agg(F.max(struct("logged_at", statement))["statement"].alias("statement"))
        .filter(~stmt.is_drop(statement))
    )
    source_names = explode(stmt.extract_referenced_tables(statement)).alias(
        "source_name"
    )
    return definitions.select("schema_name", source_names, "view_name").withColumn(
        "source_name", lower("source_name")
    )


def drop_impact(audit_log: DataFrame) -> DataFrame:
    """Return the downstream views that dropping each table or view would break, with their shortest-path distance."""
    edges = extract_view_sources(audit_log).withColumnsRenamed(
        {"source_name": "source", "view_name": "target"}
    )
    return shortest_paths(edges, "schema_name").withColumnsRenamed(
        {"source": "source_name", "target": "view_name"}
    )


def broken_views(audit_log: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Return the :func:`drop_impact` rows whose view is still in the catalog but whose source is missing.

    Traversal starts from the missing sources. A qualified source is looked up in its own schema. Sources in a schema
    that is absent from the catalog listing cannot be verified and are skipped.
    """
    edges = materialize(
        extract_view_sources(audit_log)
        .toDF("schema_name", "source", "target")
        .distinct()
    )
    listed_tables = get_listings(live_tables).select(*TABLE_KEY).distinct()
    qualifier = try_element_at(split("source", r"\."), lit(-2))
    source_key = {
        "source_schema": coalesce(qualifier, "schema_name"),
        "source_table": unqualified_name(col("source")),
    }
    listed_schemas = listed_tables.select(
        col("schema_name").alias("source_schema")
    ).distinct()
    verifiable_edges = skew_join(
        edges.withColumns(source_key), listed_schemas, ["source_schema"], "left_semi"
    )
    dangling_edges = skew_join(
        verifiable_edges, listed_tables.toDF(*source_key), list(source_key), "left_anti"
    )
    impact_df = shortest_paths_from_sources(dangling_edges, edges, "schema_name").toDF(
        "schema_name", "source_name", "view_name", "distance"
    )
    view_key = ["schema_name", "view_name"]
    return skew_join(
        impact_df, listed_tables.toDF(*view_key), view_key, "left_semi"
    ).select(*impact_df.columns)
