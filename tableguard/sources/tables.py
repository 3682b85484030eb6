"""Input tables and their declared schemas. Timestamps are in UTC and stored without a time zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableguard import files

SCHEMAS = {
    "change_scripts": "script_id BIGINT, schema_name STRING, commit_id STRING, file_path STRING, "
    "pushed_at TIMESTAMP_NTZ, sql_text STRING",
    "git_commits": "commit_id STRING, parent_id STRING, repo_id BIGINT, author STRING, committed_at TIMESTAMP_NTZ, "
    "message STRING",
    "approvals": "script_id BIGINT, answered_at TIMESTAMP_NTZ, approved BOOLEAN",
    "audit_log": "schema_name STRING, logged_at TIMESTAMP_NTZ, commit_id STRING, statement STRING, action STRING, "
    "status STRING",
    "snapshot_records": "catalog_name STRING, schema_name STRING, original_table STRING, backup_table STRING, "
    "stamp STRING, script_id BIGINT, commit_id STRING",
    "manifests": "manifest_id BIGINT, schema_name STRING, file_path STRING, commit_id STRING, "
    "pushed_at TIMESTAMP_NTZ, yaml_text STRING",
    "live_tables": "schema_name STRING, table_name STRING, is_temporary BOOLEAN, created_at TIMESTAMP_NTZ, "
    "size_bytes BIGINT, column_defs ARRAY<STRUCT<name: STRING, type: STRING>>",
    "opening_tables": "listing_id BIGINT, schema_name STRING, table_name STRING, is_temporary BOOLEAN",
    "statement_runs": "script_id BIGINT, attempt BIGINT, seq BIGINT, logged_at TIMESTAMP_NTZ, status STRING",
    "changeset_files": "file_id BIGINT, schema_name STRING, published_at TIMESTAMP_NTZ, json_text STRING",
    "model_replies": "reply_id BIGINT, statement STRING, asked_at TIMESTAMP_NTZ, reply_text STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "employees": "emp_id BIGINT, emp_name STRING, department STRING, salary DECIMAL(10,2), created_date TIMESTAMP_NTZ",
    "employee_feed": "line_id BIGINT, received_at TIMESTAMP_NTZ, emp_id STRING, emp_name STRING, department STRING, "
    "salary STRING",
}


class InputError(ValueError):
    """Raised when an input table is missing a declared column or has a column type mismatch."""


@dataclass(frozen=True)
class Inputs:
    """Reads input tables stored in ``folder`` as ``<name>.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def stream(self, name: str, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Stream the table's existing and new files. Any backlog is processed in size-limited micro-batches."""
        # Streaming sources require a folder or a glob. The path may be a single file, so braces turn it into a glob.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def check(self, *names: str) -> None:
        """Raise on missing or mistyped columns in the named tables. A plain read fills missing columns with nulls."""
        errors = []
        for name in names:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected_type = field.dataType.simpleString()
                actual_type = actual_types.get(field.name, "missing")
                if actual_type != expected_type:
                    errors.append(
                        f"{name}.{field.name} must be {expected_type} but is {actual_type}"
                    )
        if errors:
            raise InputError("; ".join(errors))
