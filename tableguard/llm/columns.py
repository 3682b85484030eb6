"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since other rows cannot reference them."""
    return docs.filter(col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each non-null ``doc_id``.

    Checks for duplicate ids first to avoid shuffling the texts when there are none.
    """
    docs = drop_null_ids(docs)
    n_duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").count()
    if not n_duplicate_ids:
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()).alias("doc"))
        .select("doc.*")
    )
