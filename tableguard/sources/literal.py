"""Build small DataFrames from in-memory control rows, such as an audit entry or a pushed script."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows``; missing columns are null. Uses Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
