"""A recovery drill that uses a scratch copy to verify that this cluster can restore a table after data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tableguard.sources.tables import Inputs
from tableguard.warehouse.catalog import Schema
from tableguard.warehouse.evolve import truncate_table
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.load import load_rows
from tableguard.warehouse.restore import restore_from_record

_ORDERS_SCHEMA = (
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(18,2), "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
)


def restored_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, snapshot, truncate and restore the orders table, then return the order count and total price per status."""
    schema = Schema.scratch(spark)
    load_rows(
        schema.table("orders"),
        Layout(StructType.fromDDL(_ORDERS_SCHEMA)),
        Inputs(spark, data_dir)["orders"],
    )
    restored = restore_from_record(spark, truncate_table(schema, "orders"))
    by_status = restored.rows().groupBy("o_orderstatus")
    return by_status.agg(
        count("*").alias("n_orders"), F.sum("o_totalprice").alias("total_price")
    )
