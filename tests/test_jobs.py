"""Tests for batch job outputs and the CLI."""

import json

import pytest

from tableguard import cli
from tableguard.jobs import changesets, feed, review
from tableguard.sources.tables import SCHEMAS, InputError
from tests.support import (
    BASE_TIME,
    BASE_TIMESTAMP_SUFFIX,
    to_multiset,
    write_empty_inputs,
    write_input,
)


def read_json_records(directory):
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def two_pushes(tmp_path):
    input_dir = tmp_path / "inputs"
    write_empty_inputs(input_dir)
    write_input(
        input_dir,
        "change_scripts",
        [
            (1, "s", "c1", "f", BASE_TIME, "drop table t;"),
            (2, "s", "c2", "f", BASE_TIME, None),
        ],
    )
    return str(input_dir)


def test_change_detection_rerun_overwrites_changesets(spark, two_pushes, tmp_path):
    for _ in range(2):
        changesets.detect_changes_job(spark, two_pushes, str(tmp_path))
    drop_ddl = {"statement": "drop table t;", "type": "DROP"}
    assert sorted(read_json_records(tmp_path / "changesets"), key=len) == [
        {"ddls": [], "is_drop": False, "script_id": 2, "is_revert": False},
        {
            "commit_id": "c1",
            "ddls": [drop_ddl],
            "is_drop": True,
            "script_id": 1,
            "is_revert": False,
        },
    ]


def test_downstream_jobs_read_change_detection_output(spark, two_pushes, tmp_path):
    changesets.detect_changes_job(spark, two_pushes, str(tmp_path))
    job_dirs = (two_pushes, str(tmp_path), str(tmp_path / "changesets"))
    labelled_df = changesets.classify_changesets_job(spark, *job_dirs)
    assert to_multiset(labelled_df) == to_multiset(
        [(1, ["irreversible"], 1, True), (2, [], 0, None)]
    )
    assert to_multiset(
        changesets.generate_rollback_job(spark, *job_dirs).drop("rollback_sql")
    ) == to_multiset([(1, 1), (2, 0)])


def test_publishing_does_not_overwrite_unmanaged_directory(spark, two_pushes, tmp_path):
    (tmp_path / "changesets").mkdir()
    (tmp_path / "changesets/precious.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        changesets.detect_changes_job(spark, two_pushes, str(tmp_path))
    assert (tmp_path / "changesets/precious.txt").exists()


def test_release_review_is_idempotent(spark, two_pushes, tmp_path):
    for _ in range(2):
        review.release_review_job(spark, two_pushes, str(tmp_path))
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/decisions").select("decision")
    ) == to_multiset([("BLOCKED",), ("SKIP",)])
    assert spark.read.parquet(f"{tmp_path}/rollback_scripts").count() == 2
    labels = [
        ddl["classification"]
        for changeset in read_json_records(tmp_path / "labelled_changesets")
        for ddl in changeset["ddls"]
    ]
    assert labels == ["irreversible"]


def test_release_review_rejects_invalid_input_schema(spark, two_pushes):
    spark.sql("SELECT '1' AS script_id, true AS approved").write.parquet(
        f"{two_pushes}/approvals.parquet", mode="overwrite"
    )
    with pytest.raises(
        InputError,
        match="script_id must be bigint but is string.*answered_at .* missing",
    ):
        review.release_review_job(spark, two_pushes)


def test_classification_overwrites_labels_and_quarantines_malformed_files(
    spark, two_pushes, tmp_path
):
    mislabelled = {
        "statement": "DROP x",
        "type": "drop",
        "classification": "reversible",
    }
    json_text = json.dumps({"commit_id": "c", "ddls": [mislabelled], "is_drop": False})
    write_input(
        two_pushes,
        "changeset_files",
        [(1, "s", BASE_TIME, json_text), (2, "s", BASE_TIME, json_text[:20])],
    )
    changesets.classify_changesets_job(spark, two_pushes, str(tmp_path))
    ddl = {
        "statement": "DROP x",
        "type": "DROP",
        "classification": "irreversible",
        "label_source": "rule",
    }
    assert read_json_records(tmp_path / "labelled_changesets") == [
        {
            "file_id": 1,
            "commit_id": "c",
            "is_drop": False,
            "ddls": [ddl],
            "needs_approval": True,
        }
    ]
    rejected_df = spark.read.parquet(
        f"{tmp_path}/changeset_files/rejected=true"
    ).select("file_id", "json_text", "problem")
    assert to_multiset(rejected_df) == to_multiset(
        [(2, json_text[:20], "the file is not one JSON object")]
    )


def test_load_sets_table_properties_and_records_rejection_reasons(
    spark, schema, tmp_path
):
    valid_row = (1, BASE_TIME, " 7 ", "", None, "")
    invalid_row = (2, BASE_TIME, "x", "Bo", "Ops", "1e9")
    write_input(
        tmp_path, "employee_feed", [valid_row, valid_row, invalid_row, invalid_row]
    )
    table = schema.table("lines")
    assert to_multiset(
        feed.load_table(spark, str(tmp_path), str(tmp_path), table, BASE_TIME)
    ) == to_multiset([(1, 7, "", None, None, BASE_TIME)])
    assert set(table.layout().properties) == {"quality", "modified_by"}
    rejected_df = spark.read.parquet(f"{tmp_path}/lines/rejected=true").select(
        "line_id", "salary", "problem"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [(2, "1e9", "emp_id is not a bigint; salary is not a decimal(10,2)")]
    )


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command_line: cli.main(command_line.split())


def test_cli_runs_reports(spark, command, two_pushes, tmp_path, capsys):
    assert command("list") == 0 and "script_risk" in capsys.readouterr().out
    assert (
        command(f"run script_risk --data {two_pushes} --result {tmp_path}/result") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_cli_modifies_and_restores_tables(schema, command, tmp_path):
    schema.execute("CREATE TABLE pots AS SELECT 1 AS id")
    (tmp_path / "drop.sql").write_text("DROP TABLE pots;")
    drop_args = f"--schema {schema.name} --script {tmp_path}/drop.sql --commit"
    assert (
        command(
            f"snapshot --schema {schema.name} --table pots --record {tmp_path}/record.json"
        )
        == 0
    )
    assert command(f"dry-run {drop_args.removesuffix(' --commit')}") == 0
    assert command(f"apply --catalog unknown {drop_args} first") == cli.EXIT_FAILED
    assert (
        command(
            f"deploy {drop_args} first --message Drop --manifest {tmp_path}/declared.yaml"
        )
        == cli.EXIT_BLOCKED
    )
    assert [
        command(f"apply {drop_args} {commit_id}") for commit_id in ("first", "second")
    ] == [0, cli.EXIT_FAILED]
    assert command(f"restore --record {tmp_path}/record.json") == 0
    assert schema.table("pots").rows().count() == 1


def test_cli_loads_merges_and_reconciles(schema, command, tmp_path):
    write_input(
        tmp_path,
        "employee_feed",
        [
            (1, BASE_TIME, "7", "Ann", "Ops", "1"),
            (2, BASE_TIME, "7", "Ann", "Ops", "2"),
        ],
    )
    (tmp_path / "declared.yaml").write_text(
        "tables: [{name: badges, columns: [{name: id, type: INT}]}]"
    )
    schema.execute(f"CREATE TABLE staff ({SCHEMAS['employees']})")
    for command_line in (
        f"load --data {tmp_path} --table lines",
        f"merge --data {tmp_path} --table staff --commit feed",
        f"reconcile --manifest {tmp_path}/declared.yaml --auto-fix",
        f"snapshot-all --stamp {BASE_TIMESTAMP_SUFFIX}",
    ):
        assert command(f"{command_line} --schema {schema.name}") == 0
    snapshots = {
        name: schema.table(f"{name}_backup_{BASE_TIMESTAMP_SUFFIX}").rows()
        for name in ("lines", "staff", "badges")
    }
    assert [df.count() for df in snapshots.values()] == [2, 1, 0] and snapshots[
        "staff"
    ].first().salary == 2


def test_cli_rolls_out_only_released_scripts(schema, command, tmp_path):
    write_empty_inputs(tmp_path)
    scripts = {1: "CREATE TABLE pots (id INT);", 2: "DROP TABLE pots;"}
    write_input(
        tmp_path,
        "change_scripts",
        [
            (n, schema.name, f"c{n}", "f", BASE_TIME, sql_text)
            for n, sql_text in scripts.items()
        ],
    )
    assert (
        command(f"roll-out --data {tmp_path} --schema {schema.name}") == 0
        and schema.table("pots").exists()
    )
