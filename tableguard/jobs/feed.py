"""Jobs that load the employee feed into a typed table and upsert it into an employee table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tableguard.functions.times import timestamp_literal
from tableguard.operators.feed import validate_lines, cast_lines
from tableguard.plans.newest import get_latest_per_key
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import SCHEMAS, Inputs
from tableguard.warehouse.catalog import Schema, Table
from tableguard.warehouse.evolve import merge_into
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.ledger import Run, SnapshotRecord
from tableguard.warehouse.load import load_lines


def get_feed_layout() -> Layout:
    """Return the columns and table properties of the feed's target table."""
    columns = StructType.fromDDL(f"line_id BIGINT, {SCHEMAS['employees']}")
    return Layout(
        columns, properties={"quality": "silver", "modified_by": "tableguard"}
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: Table | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the deduplicated feed lines into ``table``, by default a new scratch table, and return its rows.

    ``created_date`` is set to ``loaded_at``, which defaults to the current time. Lines with a malformed or
    out-of-range number are quarantined with a reason.
    """
    table = table or Schema.scratch(spark).table("employee_lines")
    load_timestamp = timestamp_literal(loaded_at or table.schema.clock())
    lines = (
        Inputs(spark, data_dir)["employee_feed"]
        .distinct()
        .withColumn("created_date", load_timestamp)
    )
    load_lines(table, get_feed_layout(), lines, OutputStore(spark, output_dir))
    return table.rows()


def get_latest_employee_updates(feed: DataFrame, outputs: OutputStore) -> DataFrame:
    """Return the latest valid line for each employee, cast to the target schema. Invalid lines are quarantined."""
    target_schema = get_feed_layout().columns
    lines = cast_lines(
        outputs.set_aside("lines", validate_lines(feed.distinct(), target_schema)),
        target_schema,
    )
    sort_columns = ["received_at", "line_id"]
    return get_latest_per_key(
        lines.filter(col("emp_id").isNotNull()), ["emp_id"], sort_columns
    ).drop(*sort_columns)


def merge_feed(
    schema: Schema, name: str, feed: DataFrame, run: Run, output_dir: str | None = None
) -> SnapshotRecord:
    """Snapshot an employee table and upsert the feed into it. New rows get ``created_date`` from the schema's clock."""
    updates = get_latest_employee_updates(feed, OutputStore(schema.spark, output_dir))
    return merge_into(
        schema,
        name,
        updates,
        ["emp_id"],
        {"created_date": timestamp_literal(schema.clock())},
        run,
    )
