"""Table declarations from manifests. Unless stated otherwise, ``manifests`` must be parsed and valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    forall,
    format_string,
    lower,
    max_by,
    size,
    struct,
    transform,
    when,
)

from tableguard.operators.versions import (
    FILE_KEY,
    explode_comparison_sides,
    with_adjacent_versions,
)
from tableguard.plans.joins import skew_join
from tableguard.plans.newest import get_latest_per_key
from tableguard.plans.scratch import materialize
from tableguard.sources.manifests import explode_manifests, parse_manifests
from tableguard.sources.rejects import filter_accepted, filter_rejected

VERSION_ORDER = ["pushed_at", "manifest_id"]

# Column types supported when creating a table.
COLUMN_TYPES = "TINYINT SMALLINT INT BIGINT FLOAT DOUBLE DECIMAL STRING BINARY BOOLEAN DATE TIMESTAMP ARRAY MAP STRUCT".split()


def get_current_manifests(manifests: DataFrame) -> DataFrame:
    """Return the latest version of each manifest file, with its schema name lowercased."""
    versions = manifests.select(
        lower("schema_name").alias("schema_name"), "file_path", *VERSION_ORDER, "tables"
    )
    return get_latest_per_key(versions, FILE_KEY, VERSION_ORDER)


def parse_current_manifests(raw_manifests: DataFrame) -> DataFrame:
    """Return the latest valid version of each raw manifest, parsing older versions only if the latest is invalid."""
    versions = raw_manifests.withColumn("schema_name", lower("schema_name"))
    latest_ids = get_latest_per_key(
        versions.select(*FILE_KEY, *VERSION_ORDER), FILE_KEY, VERSION_ORDER
    )
    latest_df = materialize(
        parse_manifests(
            skew_join(versions, latest_ids, ["manifest_id"], "left_semi")
        ).drop("yaml_text")
    )
    fallback_df = parse_manifests(
        skew_join(versions, filter_rejected(latest_df), FILE_KEY, "left_semi")
    ).drop("yaml_text")
    return get_current_manifests(filter_accepted(latest_df.unionByName(fallback_df)))


def get_desired_tables(current_manifests: DataFrame) -> DataFrame:
    """Return the tables that each schema should have, with their ``columns`` and ``create_sql``.

    If a table is declared more than once, use the last declaration in the file whose path sorts last.
    """
    return (
        explode_manifests(current_manifests)
        .groupBy("schema_name", lower("table_name").alias("table_name"))
        .agg(
            max_by(struct("manifest_id", "columns"), struct("file_path", "pos")).alias(
                "winner"
            )
        )
        .select("schema_name", "table_name", "winner.*")
        .withColumn(
            "create_sql", build_create_statement(col("table_name"), col("columns"))
        )
    )


def build_create_statement(table_name: Column, columns: Column) -> Column:
    """Build a ``CREATE TABLE t (a T, b U)`` statement from the declared columns, without validating them."""
    definitions = transform(
        columns, lambda column: concat_ws(" ", column["name"], column["type"])
    )
    return format_string(
        "CREATE TABLE %s (%s)", table_name, array_join(definitions, ", ")
    )


def is_creatable(table_name: Column, columns: Column) -> Column:
    """Check that a table has a simple identifier and at least one column, all with unique names and supported types."""
    column_names = transform(columns, lambda column: lower(column["name"]))
    type_pattern = f"(?i)^(?:{'|'.join(COLUMN_TYPES)})(?![A-Z])"
    return (
        table_name.rlike(r"^\w++\z")
        & (size(columns) > 0)
        & (size(array_distinct(column_names)) == size(columns))
        & forall(columns, lambda column: column["type"].rlike(type_pattern))
    )


def diff_manifest_versions(manifests: DataFrame) -> DataFrame:
    """Return the tables added, removed or changed by each version of a manifest file, ignoring case."""
    versions = with_adjacent_versions(
        manifests.withColumn("schema_name", lower("schema_name")), "manifest_id"
    )
    comparison_sides = explode_comparison_sides("manifest_id")
    definition = transform(
        "columns", lambda column: array(lower(column["name"]), lower(column["type"]))
    )
    new_definition = col("now")
    old_definition = col("before")
    change_kind = (
        when(old_definition.isNull(), "ADDED")
        .when(new_definition.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        explode_manifests(versions)
        .select(
            lower("table_name").alias("table_name"),
            "pos",
            definition.alias("definition"),
            comparison_sides,
        )
        .filter(col("manifest_id").isNotNull())
        .groupBy("manifest_id", "table_name", "previous_id")
        .agg(
            max_by("definition", when(col("is_current"), col("pos"))).alias("now"),
            max_by("definition", when(~col("is_current"), col("pos"))).alias("before"),
        )
        .filter(~new_definition.eqNullSafe(old_definition))
        .select(
            "manifest_id", "table_name", "previous_id", change_kind.alias("change_kind")
        )
    )
