"""Tests for snapshots, guarded changes and restores against real catalog tables."""

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, unix_seconds

from tableguard import files, session
from tableguard.models import term_classifier
from tableguard.operators.compare import (
    compute_checksums,
    preview_restore,
    verify_copies,
)
from tableguard.warehouse import evolve, restore
from tableguard.warehouse.audit import read_audit
from tableguard.warehouse.catalog import Schema, Table, TableError
from tableguard.warehouse.layout import ColumnError
from tableguard.warehouse.ledger import Run, read_ledger, write_record_file
from tableguard.warehouse.snapshots import (
    snapshot_schema,
    snapshot_schema_stepwise,
    snapshot_table,
)
from tests.support import BASE_TIMESTAMP_SUFFIX, to_multiset, create_df, get_table_names

KILNS = """
CREATE TABLE kilns (
    id INT COMMENT 'it\\'s the key', `odd name` VARCHAR(5) DEFAULT 'none', fuel MAP<STRING, ARRAY<INT>>,
    cost DECIMAL(10, 2), site STRING)
USING parquet OPTIONS (compression 'gzip') PARTITIONED BY (site) CLUSTERED BY (id) SORTED BY (id) INTO 2 BUCKETS
COMMENT 'ovens' TBLPROPERTIES ('tier' = 'warm', 'docs.url' = 'a\\\\b')
"""
INSERT_KILNS_SQL = """
INSERT INTO kilns VALUES
    (1, '', map('gas', array(1, NULL)), 1.5, 'north'), (1, '', map('gas', array(1, NULL)), 1.5, 'north'),
    (2, 'é\\n', map(), NULL, 'a/b'), (NULL, NULL, NULL, NULL, NULL)
"""


@pytest.fixture
def kilns(schema):
    schema.execute(KILNS)
    schema.execute(INSERT_KILNS_SQL)
    return schema.table("kilns")


@pytest.fixture
def pots(schema):
    schema.execute(
        "CREATE TABLE pots AS SELECT * FROM VALUES (1, 'a'), (1, 'a'), (NULL, 'b') AS pots(id, glaze)"
    )
    return schema.table("pots")


def get_table_state(table):
    return table.layout(), to_multiset(table.rows())


def count_scans(spark, monkeypatch):
    """Return a Counter that tracks how many subsequent inserts and collects scan each table."""
    scan_counts = Counter()
    dataframe_cls = type(spark.range(0))
    original_insert = Table.insert
    original_collect = dataframe_cls.collect

    def record_scan(df):
        scan_counts.update({path.split("/")[-2] for path in df.inputFiles()})
        return df

    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: original_collect(record_scan(df))
    )
    monkeypatch.setattr(
        Table, "insert", lambda table, df: original_insert(table, record_scan(df))
    )
    return scan_counts


@pytest.mark.parametrize(
    "change, arguments",
    [
        (evolve.add_column, ["email", "STRING"]),
        (evolve.drop_column, ["FUEL"]),
        (evolve.rename_column, ["site", "place"]),
        (evolve.retype_column, ["cost", "STRING"]),
        (evolve.truncate_table, []),
        (evolve.drop_table, []),
    ],
)
def test_restore_recovers_exact_state_after_each_change(
    schema, kilns, change, arguments
):
    original_state = get_table_state(kilns)
    record = change(schema, "Kilns", *arguments)
    assert not kilns.exists() or get_table_state(kilns) != original_state
    restore.restore_from_record(schema.spark, record)
    assert (
        get_table_state(kilns)
        == original_state
        == get_table_state(schema.table(record.backup_table))
    )
    assert original_state[0].properties == {"tier": "warm", "docs.url": "a\\b"}


def test_rewrites_preserve_rows_and_remaining_layout(schema, kilns):
    layout = kilns.layout()
    expected_rows = to_multiset(kilns.rows().drop("cost"))
    evolve.rename_column(schema, "kilns", "ID", "kiln.id")
    evolve.drop_column(schema, "kilns", "cost")
    assert kilns.rows().columns == ["kiln.id", "odd name", "fuel", "site"]
    assert get_table_state(kilns) == (
        layout.with_column_renamed("id", "kiln.id").without_column("cost"),
        expected_rows,
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text(), st.none() | st.lists(st.none() | st.booleans())
        ),
        min_size=5,
    )
)
def test_rename_column_round_trip_preserves_rows(spark, rows):
    schema = Schema.scratch(spark)
    columns_ddl = "note STRING, flags ARRAY<BOOLEAN>"
    schema.execute(f"CREATE TABLE notes ({columns_ddl})")
    schema.table("notes").insert(create_df(spark, columns_ddl, *rows))
    evolve.rename_column(schema, "notes", "flags", "marks")
    evolve.rename_column(schema, "notes", "marks", "flags")
    assert to_multiset(
        schema.table("notes").rows().select("note", "flags")
    ) == to_multiset(rows)


def test_empty_table_can_be_dropped_and_restored(schema):
    schema.execute(KILNS)
    original_state = get_table_state(schema.table("kilns"))
    assert (
        get_table_state(
            restore.restore_from_record(
                schema.spark, evolve.drop_table(schema, "kilns")
            )
        )
        == original_state
    )


def test_invalid_requests_are_rejected_before_snapshot(schema, kilns):
    for change, *arguments in [
        (evolve.add_column, "COST", "INT"),
        (evolve.drop_column, "unknown"),
        (evolve.drop_column, "site"),
        (evolve.rename_column, "unknown", "new"),
        (evolve.rename_column, "id", "Cost"),
    ]:
        with pytest.raises(ColumnError):
            change(schema, "kilns", *arguments)
    for table_name in ("", "absent", "kilns; DROP TABLE kilns"):
        with pytest.raises(TableError):
            snapshot_table(schema, table_name)
    assert get_table_names(schema) == {"kilns"}


def test_external_tables_are_not_rewritten(schema, tmp_path):
    schema.execute(
        f"CREATE TABLE outside (a INT, b INT) USING parquet LOCATION '{tmp_path}'"
    )
    with pytest.raises(TableError, match="external"):
        evolve.drop_column(schema, "outside", "a")


def test_mismatched_snapshot_is_not_recorded_and_aborts_change(
    schema, pots, monkeypatch
):
    original_state = get_table_state(pots)
    original_insert = Table.insert
    monkeypatch.setattr(
        Table, "insert", lambda table, df: original_insert(table, df.distinct())
    )
    with pytest.raises(TableError, match="differs"):
        evolve.truncate_table(schema, "pots")
    assert get_table_state(pots) == original_state and get_table_names(schema) == {
        "pots"
    }


def test_drop_column_scans_table_once_for_snapshot_and_once_for_rewrite(
    spark, schema, pots, monkeypatch
):
    scan_counts = count_scans(spark, monkeypatch)
    record = evolve.drop_column(schema, "pots", "glaze")
    assert scan_counts == {"pots": 2, record.backup_table: 1}
    assert to_multiset(pots.rows()) == to_multiset([(1,), (1,), (None,)])


@pytest.mark.parametrize(
    "statement",
    [INSERT_KILNS_SQL, "TRUNCATE TABLE kilns"],
    ids=["null, repeated and nested", "empty"],
)
def test_snapshot_stores_source_checksum(schema, kilns, statement):
    schema.execute(statement)
    snapshot = schema.table(snapshot_table(schema, "kilns").backup_table)
    assert [snapshot.marks()["checksum"]] == compute_checksums(
        kilns.rows()
    ) and get_table_state(snapshot) == get_table_state(kilns)


def test_snapshot_reads_latest_files_with_session_config(spark, schema):
    with session.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        schema.execute("CREATE TABLE firings (at TIMESTAMP) USING csv")
        assert schema.table("firings").rows().isEmpty()
        schema_location = spark.catalog.getDatabase(schema.name).locationUri
        files.write_text(
            spark, f"{schema_location}/firings/by-hand.csv", "1970-01-01T09:00:00\n"
        )
        snapshot = schema.table(snapshot_table(schema, "firings").backup_table)
    assert to_multiset(snapshot.rows().select(unix_seconds("at"))) == to_multiset(
        [(0,)]
    )


def test_model_scoring_works_after_snapshot_in_same_session(spark, schema, pots):
    snapshot_table(schema, "pots")
    training_df = create_df(
        spark, "terms ARRAY<STRING>, label BOOLEAN, weight INT", (["drop"], True, 1)
    )
    model = term_classifier.train(training_df, regularization=1.0)
    assert term_classifier.score(model, training_df, "p").first().p > 0.5


def test_snapshots_with_same_timestamp_are_numbered_and_independent(schema, pots):
    first_record = evolve.truncate_table(schema, "pots", Run("abc", 7))
    second_record = snapshot_table(schema, "pots")
    assert to_multiset(read_ledger(schema).drop("create_sql")) == to_multiset(
        [
            (
                "spark_catalog",
                schema.name,
                "pots",
                f"pots_backup_{BASE_TIMESTAMP_SUFFIX}",
                BASE_TIMESTAMP_SUFFIX,
                7,
                "abc",
            ),
            (
                "spark_catalog",
                schema.name,
                "pots",
                f"pots_backup_{BASE_TIMESTAMP_SUFFIX}_2",
                BASE_TIMESTAMP_SUFFIX,
                None,
                None,
            ),
        ]
    )
    assert [
        schema.table(record.backup_table).rows().count()
        for record in (first_record, second_record)
    ] == [3, 0]


def test_failed_rewrite_rolls_back_table(schema, pots):
    original_state = get_table_state(pots)
    with pytest.raises(PySparkException, match="does not fit"):
        evolve.retype_column(schema, "pots", "glaze", "INT")
    assert get_table_state(pots) == original_state


def test_restore_validates_snapshot_before_modifying_table(
    spark, schema, pots, tmp_path
):
    original_state = get_table_state(pots)
    record_path = tmp_path / "record.json"
    record = evolve.drop_column(schema, "pots", "glaze")
    modified_state = get_table_state(pots)
    for backup_table in ("absent", "POTS"):
        write_record_file(
            spark, str(record_path), replace(record, backup_table=backup_table)
        )
        with pytest.raises(TableError):
            restore.restore_from_record_file(spark, str(record_path))
    assert get_table_state(pots) == modified_state

    write_record_file(spark, str(record_path), record)
    assert list(json.loads(record_path.read_text())) == [
        "catalog",
        "schema",
        "original_table",
        "backup_table",
        "timestamp",
    ]
    restore.reset_table(pots, original_state[0])
    for _ in range(2):
        assert (
            get_table_state(restore.restore_from_record_file(spark, str(record_path)))
            == original_state
        )


@pytest.mark.parametrize(
    "damage",
    ["TRUNCATE TABLE {}", "INSERT OVERWRITE {} VALUES (1, 'a'), (1, 'a'), (2, 'b')"],
)
def test_restore_rejects_corrupt_snapshot_and_leaves_table_unchanged(
    spark, schema, pots, damage
):
    original_state = get_table_state(pots)
    record = snapshot_table(schema, "pots")
    schema.execute(damage.format(record.backup_table))
    with pytest.raises(TableError, match="no longer holds"):
        restore.restore_from_record(spark, record)
    assert get_table_state(pots) == original_state


def test_restoring_dropped_table_scans_snapshot_once(spark, schema, pots, monkeypatch):
    original_state = get_table_state(pots)
    record = evolve.drop_table(schema, "pots")
    scan_counts = count_scans(spark, monkeypatch)
    restore.restore_from_record(spark, record)
    assert scan_counts == {record.backup_table: 1, "pots_backup_staged": 1}
    assert get_table_state(pots) == original_state and pots.marks() == {}
    assert get_table_names(schema) == {"pots", record.backup_table, "ddl_backup_ledger"}


@pytest.mark.parametrize(
    "damage", ["TRUNCATE TABLE {}", "INSERT INTO {} VALUES (NULL, NULL)"]
)
def test_dropped_table_is_never_recreated_from_corrupt_snapshot(
    spark, schema, pots, damage, monkeypatch
):
    record = evolve.drop_table(schema, "pots")
    original_create = Table.create
    created_tables = []
    schema.execute(damage.format(record.backup_table))
    monkeypatch.setattr(
        Table,
        "create",
        lambda table, layout: created_tables.append(table.name)
        or original_create(table, layout),
    )
    with pytest.raises(TableError, match="no longer holds"):
        restore.restore_from_record(spark, record)
    assert "pots" not in created_tables and get_table_names(schema) == {
        record.backup_table,
        "ddl_backup_ledger",
    }


@pytest.mark.parametrize(
    "text, provider",
    [("", "csv"), ("1,a\n1,a\n,b\n2,\n", "csv"), ("1, padded \n", "parquet")],
)
def test_restoring_dropped_table_handles_empty_data_nulls_duplicates_and_whitespace(
    spark, schema, text, provider
):
    schema.execute("CREATE TABLE notes (id INT, note STRING) USING csv")
    files.write_text(
        spark,
        f"{spark.catalog.getDatabase(schema.name).locationUri}/notes/by-hand.csv",
        text,
    )
    original_rows = to_multiset(schema.table("notes").latest_rows())
    restored_table = restore.restore_from_record(
        spark, evolve.drop_table(schema, "notes")
    )
    assert (restored_table.layout().provider, to_multiset(restored_table.rows())) == (
        provider,
        original_rows,
    )


@pytest.mark.parametrize("leftover", ["staged table", "empty folder"])
def test_artifacts_from_interrupted_run_do_not_block_restore(
    spark, schema, pots, leftover
):
    original_state = get_table_state(pots)
    record = evolve.drop_table(schema, "pots")
    if leftover == "staged table":
        schema.execute(
            "CREATE TABLE pots_backup_staged AS SELECT 7 AS id, 'c' AS glaze"
        )
    else:
        file_system, table_path = files.resolve_hadoop_path(
            spark, f"{spark.catalog.getDatabase(schema.name).locationUri}/pots"
        )
        file_system.mkdirs(table_path)
    assert get_table_state(restore.restore_from_record(spark, record)) == original_state
    assert "pots_backup_staged" not in get_table_names(schema)


def test_external_table_is_restored_in_place_unless_files_changed(
    spark, schema, tmp_path
):
    schema.execute(
        f"CREATE TABLE outside USING csv PARTITIONED BY (b) LOCATION '{tmp_path}/a b' AS SELECT 1 a, 2 b"
    )
    original_state = get_table_state(schema.table("outside"))
    record = evolve.drop_table(schema, "outside")
    assert get_table_state(
        restore.restore_from_record(spark, record)
    ) == original_state and original_state[0].location.endswith("/a b")
    schema.execute("INSERT INTO outside VALUES (3, 4)")
    with pytest.raises(TableError, match="files have changed"):
        restore.restore_from_record(spark, record)
    assert schema.table("outside").rows().count() == 2


@pytest.mark.parametrize("provider", ["orc", "json", "csv", "xml", "text"])
def test_restore_preserves_file_format(spark, schema, provider):
    schema.execute(
        f"CREATE TABLE notes USING {provider} OPTIONS (rowTag 'n') AS VALUES ('é'), ('a,<b>') t(note)"
    )
    original_state = get_table_state(schema.table("notes"))
    assert (
        get_table_state(
            restore.restore_from_record(spark, evolve.drop_table(schema, "notes"))
        )
        == original_state
    )


def test_restore_falls_back_to_parquet_when_original_format_is_lossy(spark, schema):
    schema.execute("CREATE TABLE notes (note STRING) USING csv")
    files.write_text(
        spark,
        f"{spark.catalog.getDatabase(schema.name).locationUri}/notes/by-hand.csv",
        " padded \n",
    )
    restored_table = restore.restore_from_record(
        spark, evolve.truncate_table(schema, "notes")
    )
    assert (restored_table.layout().provider, restored_table.rows().first().note) == (
        "parquet",
        " padded ",
    )


def test_deletes_and_updates_preserve_layout_and_can_be_rolled_back(schema, kilns):
    original_state = get_table_state(kilns)
    delete_result = evolve.delete_rows(
        schema, "kilns", "id = 2 OR cost > 9", Run("first")
    )
    update_result = evolve.update_rows(
        schema,
        "kilns",
        "ID = cost * 2, kilns.cost = id * 1.005",
        "id = 1",
        Run("second"),
    )
    assert (
        delete_result.n_rows,
        update_result.n_rows,
        kilns.layout(),
        kilns.marks(),
    ) == (1, 2, original_state[0], {})
    assert to_multiset(kilns.rows().select("id", "cost")) == to_multiset(
        [(3, Decimal("1.01"))] * 2 + [(None, None)]
    )
    assert (
        get_table_state(restore.restore_from_record(schema.spark, delete_result.record))
        == original_state
    )


def test_failed_delete_or_update_is_audited_and_leaves_table_unchanged(schema, pots):
    original_state = get_table_state(pots)
    for change, *arguments in [
        (evolve.delete_rows, "unknown = 1"),
        (evolve.update_rows, "unknown = 1", "true"),
        (evolve.update_rows, "id = glaze", "true"),
    ]:
        with pytest.raises((PySparkException, ColumnError)):
            change(schema, "pots", *arguments, Run("commit"))
    assert get_table_state(pots) == original_state and to_multiset(
        read_audit(schema).select("status")
    ) == to_multiset([("FAILED",)] * 3)


def test_revert_restores_only_earliest_snapshots_of_reverted_commit(
    spark, schema, pots
):
    # The commit hashes are synthetic.
    reverted_commit = "a" * 40
    other_commit = "b" * 40
    other_schema = Schema.scratch(spark)
    other_schema.execute("CREATE TABLE lids AS SELECT 1 AS id")
    schema.execute("CREATE TABLE cups AS SELECT 1 AS id")
    original_state = get_table_state(pots)
    evolve.truncate_table(schema, "pots", Run(reverted_commit))
    evolve.drop_table(schema, "pots", Run(reverted_commit))
    evolve.drop_table(schema, f"{other_schema.name}.lids", Run(reverted_commit))
    evolve.drop_table(schema, "cups", Run(other_commit))

    assert (
        restore.restore_reverted(
            schema, f'revert "x"\n\nThis reverts commit {other_commit}.'
        )
        == []
    )
    restored_tables = restore.restore_reverted(
        schema, f'Revert "x"\n\nThis reverts commit {reverted_commit}.'
    )
    assert {table.name for table in restored_tables} == {"pots", "lids"}
    assert (
        get_table_state(pots) == original_state
        and other_schema.table("lids").exists()
        and not schema.table("cups").exists()
    )


def test_schema_snapshot_resumes_after_interruption(schema, pots):
    schema.execute("CREATE TABLE cups AS SELECT 1 AS id")
    schema.execute("CREATE VIEW shiny AS SELECT * FROM pots")
    initial_records = list(islice(snapshot_schema_stepwise(schema), 1))
    assert [
        record.original_table for record in initial_records + snapshot_schema(schema)
    ] == ["cups", "pots"]
    assert snapshot_schema(schema) == []


def test_merge_updates_duplicates_inserts_new_keys_and_preserves_null_keys(
    spark, schema, pots
):
    evolve.add_column(schema, "pots", "price", "DECIMAL(4,1)")
    updates_df = create_df(spark, "id INT, glaze STRING", (1, None), (2, "c"))
    for commit_id in ("first", "second"):
        evolve.merge_into(
            schema,
            "pots",
            updates_df,
            ["id"],
            {"price": lit(Decimal("9.5"))},
            Run(commit_id),
        )
        assert to_multiset(pots.rows()) == to_multiset(
            [
                (1, None, None),
                (1, None, None),
                (None, "b", None),
                (2, "c", Decimal("9.5")),
            ]
        )
    assert to_multiset(read_audit(schema).select("commit_id", "status")) == to_multiset(
        [("first", "SUCCESS"), ("second", "SUCCESS")]
    )


@pytest.mark.parametrize(
    "left, right, equal",
    [
        ("1, int(NULL)", "int(NULL), 1", False),
        ("string(NULL)", "''", False),
        ("array(1, NULL)", "array(NULL, 1)", False),
        ("array(array(1), array())", "array(array(), array(1))", False),
        (
            "map(1, 2, 3, 4), parse_json('[1]')",
            "map(3, 4, 1, 2), parse_json('[1]')",
            True,
        ),
    ],
)
def test_checksums_distinguish_nulls_and_nesting(spark, left, right, equal):
    left_checksum, right_checksum = compute_checksums(
        spark.sql(f"SELECT {left}"), spark.sql(f"SELECT {right}")
    )
    assert (left_checksum == right_checksum) is equal


def test_exact_comparisons_count_duplicate_rows(spark):
    source_df = create_df(spark, "x STRING", ["a"], ["a"], [None], ["b"])
    copy_df = create_df(spark, "x STRING", ["a"], [""], ["b"])
    assert to_multiset(
        verify_copies(
            source_df,
            {"same": source_df, "off": copy_df, "empty": create_df(spark, "x STRING")},
        )
    ) == to_multiset(
        [("same", 4, 0, 0, True), ("off", 3, 2, 1, False), ("empty", 0, 4, 0, False)]
    )
    assert to_multiset(preview_restore(source_df, copy_df)) == to_multiset(
        [("a", 2, 1, "REGAINED"), (None, 1, 0, "REGAINED"), ("", 0, 1, "LOST")]
    )
