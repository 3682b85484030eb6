"""Write audit rows to per-schema audit tables and the central audit archive."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, struct, when
from pyspark.sql.types import StructType

from tableguard.functions.names import AUDIT_TABLE
from tableguard.functions.times import MICROSECOND, month_start
from tableguard.operators.audit import AUDIT_COLUMNS, EXECUTE, FAILED, SUCCESS
from tableguard.plans.pruning import prune_by_time_range
from tableguard.sources.literal import create_literal_df
from tableguard.sources.tables import SCHEMAS
from tableguard.warehouse.catalog import Schema, Table
from tableguard.warehouse.layout import Layout
from tableguard.warehouse.ledger import Run

# Per-schema audit tables also record the script and statement position of each attempt.
_SCRIPT_COLUMNS = "script_id BIGINT, seq BIGINT"
_AUDIT_SCHEMA = f"{SCHEMAS['audit_log']}, {_SCRIPT_COLUMNS}"


def read_audit(schema: Schema) -> DataFrame:
    table = schema.table(AUDIT_TABLE)
    return (
        _with_script_columns(table.latest_rows())
        if table.exists()
        else create_literal_df(schema.spark, _AUDIT_SCHEMA)
    )


def write_audit(schema: Schema, df: DataFrame) -> None:
    """Append to the schema's audit table, creating it on first use and adding the script columns if missing."""
    table = schema.table(AUDIT_TABLE)
    table.create_if_absent(Layout(StructType.fromDDL(_AUDIT_SCHEMA)))
    if "seq" not in table.rows().columns:
        schema.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_SCRIPT_COLUMNS})")
    table.insert(_with_script_columns(df))


def _with_script_columns(df: DataFrame) -> DataFrame:
    null_long = lit(None).cast("long")
    return (
        df
        if "seq" in df.columns
        else df.withColumns({"script_id": null_long, "seq": null_long})
    )


def append_audit(archive: Table, batch_df: DataFrame) -> None:
    """Append the events in ``batch_df`` that are not already in ``archive``, so replaying a batch is idempotent.

    The archive is created on first use and partitioned by ``logged_month``. Reads are pruned to the batch's months.
    """
    archive_schema = StructType.fromDDL(f"{SCHEMAS['audit_log']}, logged_month DATE")
    archive.create_if_absent(Layout(archive_schema, partitioned_by=("logged_month",)))
    events_df = batch_df.select(
        *AUDIT_COLUMNS, month_start(col("logged_at")).alias("logged_month")
    )
    stored_df = prune_by_time_range(
        archive.latest_rows(), events_df, "logged_month", "logged_at"
    )
    # A single aggregation also deduplicates within the batch and, unlike EXCEPT, does so before the shuffle.
    union_df = events_df.withColumn("is_stored", lit(False)).union(
        stored_df.select(*events_df.columns, lit(True))
    )
    deduplicated_df = union_df.groupBy(*events_df.columns).agg(
        bool_or("is_stored").alias("is_stored")
    )
    archive.insert(
        deduplicated_df.filter("NOT is_stored").hint("rebalance", "logged_month")
    )


class AuditTrail:
    """Audit log for one run in one schema. Tracks previously successful statements and records new attempts."""

    def __init__(self, schema: Schema, run: Run):
        self.schema, self.run = schema, run
        attempts_df = read_audit(schema).filter(
            (col("commit_id") == run.commit_id) & (col("action") == EXECUTE)
        )
        successful_step = when(
            run.matches() & (col("status") == SUCCESS), struct("seq", "statement")
        )
        successes, last_logged_at = attempts_df.agg(
            collect_set(successful_step), F.max("logged_at")
        ).first()
        self._successes = set(map(tuple, successes))
        self._last_logged_at = last_logged_at or datetime.min

    def count_applied(self, steps: Sequence[tuple[int, str]]) -> int:
        """Count the leading ``(seq, statement)`` pairs in ``steps`` that have already succeeded."""
        return next(
            (index for index, step in enumerate(steps) if step not in self._successes),
            len(steps),
        )

    def add(self, statement: str, status: str, seq: int | None = None) -> None:
        """Record an attempt.

        Timestamps strictly increase within a commit, even if the clock does not, so they can be used to order attempts.
        """
        self._last_logged_at = max(
            self.schema.clock(), self._last_logged_at + MICROSECOND
        )
        values = (
            self.schema.name,
            self._last_logged_at,
            self.run.commit_id,
            statement,
            EXECUTE,
            status,
        )
        row = dict(zip(AUDIT_COLUMNS, values), script_id=self.run.script_id, seq=seq)
        write_audit(
            self.schema, create_literal_df(self.schema.spark, _AUDIT_SCHEMA, [row])
        )

    @contextmanager
    def attempt(self, statement: str) -> Iterator[None]:
        """Record ``statement`` as failed if the ``with`` block raises, and as successful otherwise."""
        try:
            yield
        except Exception:
            self.add(statement, FAILED)
            raise
        self.add(statement, SUCCESS)
