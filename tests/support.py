"""Helpers for building small tables and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tableguard.sources.literal import create_literal_df

BASE_TIME = datetime(2025, 3, 4, 12, 0, 0)
BASE_TIMESTAMP_SUFFIX = "20250304_120000"

TABLE_LIFECYCLE_SQL = """
-- A table from birth to removal
CREATE TABLE kilns (
    kiln_id INT,
    site STRING
) USING parquet;
INSERT INTO kilns VALUES
(1, 'north'), (2, 'south');
ALTER TABLE kilns ADD COLUMN fuel STRING;
ALTER TABLE kilns SET TBLPROPERTIES ('tier' = 'warm');
TRUNCATE TABLE kilns;
DROP TABLE kilns;
"""

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_COLUMN_TYPES = {
    "change_scripts": dict(
        script_id=_ID,
        schema_name=_TEXT,
        commit_id=_TEXT,
        file_path=_TEXT,
        pushed_at=_TIME,
        sql_text=_TEXT,
    ),
    "git_commits": dict(
        commit_id=_TEXT,
        parent_id=_TEXT,
        repo_id=_ID,
        author=_TEXT,
        committed_at=_TIME,
        message=_TEXT,
    ),
    "approvals": dict(script_id=_ID, answered_at=_TIME, approved=pa.bool_()),
    "audit_log": dict(
        schema_name=_TEXT,
        logged_at=_TIME,
        commit_id=_TEXT,
        statement=_TEXT,
        action=_TEXT,
        status=_TEXT,
    ),
    "snapshot_records": dict(
        catalog_name=_TEXT,
        schema_name=_TEXT,
        original_table=_TEXT,
        backup_table=_TEXT,
        stamp=_TEXT,
        script_id=_ID,
        commit_id=_TEXT,
    ),
    "manifests": dict(
        manifest_id=_ID,
        schema_name=_TEXT,
        file_path=_TEXT,
        commit_id=_TEXT,
        pushed_at=_TIME,
        yaml_text=_TEXT,
    ),
    "live_tables": dict(
        schema_name=_TEXT,
        table_name=_TEXT,
        is_temporary=pa.bool_(),
        created_at=_TIME,
        size_bytes=_ID,
        column_defs=pa.list_(pa.struct({"name": _TEXT, "type": _TEXT})),
    ),
    "opening_tables": dict(
        listing_id=_ID, schema_name=_TEXT, table_name=_TEXT, is_temporary=pa.bool_()
    ),
    "statement_runs": dict(
        script_id=_ID, attempt=_ID, seq=_ID, logged_at=_TIME, status=_TEXT
    ),
    "changeset_files": dict(
        file_id=_ID, schema_name=_TEXT, published_at=_TIME, json_text=_TEXT
    ),
    "model_replies": dict(
        reply_id=_ID, statement=_TEXT, asked_at=_TIME, reply_text=_TEXT
    ),
    "orders": dict(o_orderkey=_ID, o_orderstatus=_TEXT, o_totalprice=pa.float64()),
    "employee_feed": dict(
        line_id=_ID,
        received_at=_TIME,
        emp_id=_TEXT,
        emp_name=_TEXT,
        department=_TEXT,
        salary=_TEXT,
    ),
}


def write_input(data_dir, table_name, rows):
    """Append ``rows`` (tuples in column order) to the input table ``table_name`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(_COLUMN_TYPES[table_name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_empty_inputs(data_dir):
    for table_name in _COLUMN_TYPES:
        write_input(data_dir, table_name, [])


def read_input(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def create_df(spark, schema_ddl, *rows):
    """Create a DataFrame from a DDL schema string and ``rows``, each a sequence of values in column order."""
    column_names = StructType.fromDDL(schema_ddl).names
    return create_literal_df(
        spark, schema_ddl, (dict(zip(column_names, row, strict=True)) for row in rows)
    )


def evaluate_expression(spark, expression_fn, texts):
    """Evaluate a column expression on each of ``texts`` and return the results in input order."""
    df = create_df(spark, "text STRING", *zip(texts))
    return [row[0] for row in df.select(expression_fn(df.text)).collect()]


def get_table_names(schema):
    return {
        row.table_name for row in schema.listing().filter("NOT is_temporary").collect()
    }


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        map(
            _to_hashable,
            rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows,
        )
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def run_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    expected_columns, expected_rows = run_duckdb(data_dir, sql)
    assert expected_rows, "the comparison would be vacuous"
    assert actual_df.columns == expected_columns
    assert to_multiset(actual_df) == to_multiset(expected_rows)
