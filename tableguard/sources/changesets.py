"""Read, parse and build change sets, the JSON documents that list the DDL statements in a push."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    exists,
    get_json_object,
    json_object_keys,
    lit,
    posexplode,
    size,
    struct,
    transform,
    upper,
    when,
)

from tableguard.functions.strict_json import (
    boolean_member,
    object_list_member,
    parse_object,
    string_member,
)
from tableguard.plans.once import with_column_once
from tableguard.sources.rejects import PROBLEM_COLUMN


def read_published_changesets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines output of the detection stage, using each document's script ID as ``file_id``."""
    lines = spark.read.text(folder).withColumnRenamed("value", "json_text")
    return lines.withColumn(
        "file_id", get_json_object("json_text", "$.script_id").try_cast("long")
    )


def parse_changesets(changeset_files: DataFrame) -> DataFrame:
    """Parse ``json_text`` into ``commit_id``, ``ddls`` (``statement``, ``type``) and ``is_drop``.

    A valid file is a single strict JSON object whose ``ddls`` is absent or a list of objects that all have a string
    ``statement``. Invalid files get an error message in ``problem``. Types are uppercased and default to an empty
    string when missing or not a string.
    """
    json_text = col("json_text")
    document = col("document")
    ddls = col("ddls")
    parsed_ddls = transform(
        object_list_member(document, "ddls", "statement", "type"),
        lambda element: struct(
            string_member(element, "statement").alias("statement"),
            coalesce(upper(string_member(element, "type")), lit("")).alias("type"),
        ),
    )
    error_message = (
        when(json_text.isNull() | (json_text == ""), "the file is missing or empty")
        .when(document.isNull(), "the file is not one JSON object")
        .when(
            ddls.isNull() & array_contains(json_object_keys(json_text), "ddls"),
            "'ddls' is not a list of objects",
        )
        .when(
            exists(ddls, lambda ddl: ddl["statement"].isNull()),
            "an element of 'ddls' has no 'statement' text",
        )
    )
    documents = with_column_once(
        changeset_files,
        "document",
        parse_object(json_text, "commit_id", "ddls", "is_drop"),
    )
    return with_column_once(documents, "ddls", parsed_ddls).select(
        "file_id",
        "json_text",
        string_member(document, "commit_id").alias("commit_id"),
        coalesce(ddls, array()).alias("ddls"),
        boolean_member(document, "is_drop").alias("is_drop"),
        error_message.alias(PROBLEM_COLUMN),
    )


def explode_changesets(changesets: DataFrame) -> DataFrame:
    """Explode change sets into one row per DDL statement, with its zero-based position."""
    return changesets.select(
        "file_id", "commit_id", posexplode("ddls").alias("pos", "ddl")
    ).select(
        "file_id",
        "pos",
        "commit_id",
        "ddl.statement",
        col("ddl.type").alias("ddl_type"),
    )


def build_changeset_documents(pushes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build change sets from rows with ``commit_id`` and ``ddls``. Empty change sets get a null ``commit_id``."""
    return pushes.select(
        when(size("ddls") > 0, col("commit_id")).alias("commit_id"),
        "ddls",
        array_contains("ddls.type", "DROP").alias("is_drop"),
        *extra_columns,
    )
