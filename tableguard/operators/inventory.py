"""Table inventory from the warehouse catalog, with names lowercased and temporary views excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower


def get_listings(live_tables: DataFrame) -> DataFrame:
    """Return all catalog entries for permanent tables and views. A table may appear more than once."""
    return live_tables.filter(~col("is_temporary")).withColumns(
        {"schema_name": lower("schema_name"), "table_name": lower("table_name")}
    )


def get_listed_tables(live_tables: DataFrame) -> DataFrame:
    """Deduplicate catalog entries to one row per table, keeping the largest reported ``size_bytes``."""
    return (
        get_listings(live_tables)
        .groupBy("schema_name", "table_name")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
