"""Tests for script execution, reconciliation and deployment against real catalog schemas."""

import json
from datetime import timedelta
from itertools import islice

import pytest

from tableguard.jobs.deploy import Push, deploy_push
from tableguard.reports.drift import column_repair_plan
from tableguard.session import settings
from tableguard.sources.tables import SCHEMAS
from tableguard.warehouse import apply, rollout
from tableguard.warehouse.audit import append_audit, read_audit, write_audit
from tableguard.warehouse.catalog import Schema, Table
from tableguard.warehouse.ledger import Run
from tableguard.warehouse.reconcile import reconcile_schema
from tableguard.warehouse.rollout import apply_scripts
from tableguard.warehouse.runner import FORMAT_SETTING
from tests.support import (
    TABLE_LIFECYCLE_SQL,
    BASE_TIME,
    BASE_TIMESTAMP_SUFFIX,
    to_multiset,
    create_df,
    get_table_names,
    write_input,
)

RUN = Run("commit")
METADATA_TABLES = {"ddl_audit_log", "ddl_backup_ledger"}


@pytest.fixture
def pots(schema):
    schema.execute("CREATE TABLE pots AS SELECT 1 AS id, 'a' AS glaze")
    return schema.table("pots")


def get_audit_statuses(schema):
    return [
        row.status
        for row in sorted(read_audit(schema).collect(), key=lambda row: row.logged_at)
    ]


def test_table_lifecycle_creates_one_snapshot_and_full_audit_log(schema, tmp_path):
    (tmp_path / "life.sql").write_text(TABLE_LIFECYCLE_SQL)
    assert apply.apply_script_file(schema, str(tmp_path / "absent.sql"), RUN) == []
    assert len(apply.apply_script_file(schema, str(tmp_path / "life.sql"), RUN)) == 6
    assert get_table_names(schema) == {
        f"kilns_backup_{BASE_TIMESTAMP_SUFFIX}",
        *METADATA_TABLES,
    }
    assert to_multiset(
        schema.table(f"kilns_backup_{BASE_TIMESTAMP_SUFFIX}").rows()
    ) == to_multiset([(1, "north"), (2, "south")])
    assert get_audit_statuses(schema) == ["SUCCESS"] * 6
    assert schema.spark.catalog.currentDatabase() == "default"


def test_ambiguous_script_is_rejected_before_execution(schema, pots):
    with pytest.raises(apply.AmbiguousScript):
        apply.apply_script(
            schema, "CREATE TABLE cups (id INT);\nSELECT 1; DROP TABLE pots;", RUN
        )
    assert get_table_names(schema) == {"pots"}


@pytest.mark.parametrize(
    "failing",
    [
        "TRUNCATE pots;",
        "ALTER TABLE pots DROP COLUMN unknown;",
        "SELECT assert_true(id = 1) FROM pots;",
    ],
)
def test_failure_stops_script_without_rollback(schema, pots, failing):
    with pytest.raises(apply.StatementFailed) as exc_info:
        apply.apply_script(
            schema,
            f"INSERT INTO pots VALUES (2, 'b');\n{failing}\nDROP TABLE pots;",
            RUN,
        )
    assert (exc_info.value.seq, exc_info.value.statement) == (
        1,
        failing,
    ) and exc_info.value.__cause__
    assert (
        get_audit_statuses(schema) == ["SUCCESS", "FAILED"] and pots.rows().count() == 2
    )


def test_restart_runs_each_statement_occurrence_once_and_preserves_new_rows(
    schema, pots
):
    insert = "INSERT INTO pots VALUES (2, 'b', 3);\n"
    script = f"ALTER TABLE pots ADD COLUMN size INT;\n{insert}{insert}ALTER TABLE `POTS` DROP COLUMNS (glaze);"
    list(islice(apply.apply_stepwise(schema, script, RUN), 2))
    assert len(apply.apply_script(schema, script, RUN)) == 2
    assert apply.apply_script(schema, script, RUN) == []
    assert to_multiset(pots.rows()) == to_multiset([(1, None), (2, 3), (2, 3)])
    assert get_table_names(schema) == {
        "pots",
        f"pots_backup_{BASE_TIMESTAMP_SUFFIX}",
        *METADATA_TABLES,
    }


@pytest.mark.parametrize(
    "partitioning, step",
    [
        ("", "drop"),
        ("", "rename"),
        *(
            ("PARTITIONED BY (id)", step)
            for step in ("drop", "create", "insert", "mark")
        ),
    ],
)
def test_restart_completes_interrupted_rewrite_exactly_once(
    schema, monkeypatch, partitioning, step
):
    schema.execute(
        f"CREATE TABLE pots USING parquet {partitioning} AS SELECT 10 AS size, 1 AS id"
    )
    script = """
        ALTER TABLE pots SET TBLPROPERTIES ('tier' = 'warm');
        INSERT INTO pots VALUES (20, 2);
        UPDATE pots SET size = size + 1;
    """
    original_method = getattr(Table, step)

    def simulate_crash(table, *args, **kwargs):
        if table.name == "pots" or step == "rename":
            raise SystemExit
        original_method(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, step, simulate_crash)
        apply.apply_script(schema, script, RUN)
    apply.apply_script(schema, script, RUN)
    assert (
        to_multiset(schema.table("pots").rows()) == to_multiset([(11, 1), (21, 2)])
        and get_audit_statuses(schema) == ["SUCCESS"] * 3
    )
    assert get_table_names(schema) == {
        "pots",
        f"pots_backup_{BASE_TIMESTAMP_SUFFIX}",
        *METADATA_TABLES,
    }


@pytest.mark.parametrize(
    "script",
    [
        "DROP TABLE {}\n.pots;",
        "DROP TABLE IF EXISTS`pots`;",
        "TRUNCATE TABLE {} . pots;",
    ],
)
def test_snapshot_handles_unusual_table_identifier_formatting(schema, pots, script):
    schema.execute(f"CREATE TABLE {schema.name} (decoy INT)")
    apply.apply_script(schema, script.format(schema.name), RUN)
    assert to_multiset(
        schema.table(f"pots_backup_{BASE_TIMESTAMP_SUFFIX}").rows()
    ) == to_multiset([(1, "a")])
    assert not pots.exists() or pots.rows().isEmpty()


def test_destructive_statements_with_unresolved_targets_are_rejected(schema, pots):
    scripts = [
        "DROP TABLE IF EXISTS IDENTIFIER('pots');",
        "EXECUTE IMMEDIATE 'DROP TABLE pots';",
        "WITH none AS (SELECT 2, 'b') INSERT OVERWRITE pots SELECT * FROM none;",
        f"DROP SCHEMA {schema.name} CASCADE;",
    ]
    for script in scripts:
        with pytest.raises(apply.StatementFailed):
            apply.apply_script(schema, script, RUN)
    assert to_multiset(pots.rows()) == to_multiset([(1, "a")]) and get_audit_statuses(
        schema
    ) == ["FAILED"] * len(scripts)


@pytest.mark.parametrize(
    "first, second", [(Run("commit", 1), Run("commit", 2)), (RUN, RUN)]
)
def test_scripts_in_same_commit_run_fully_with_separate_snapshots(
    schema, pots, first, second
):
    insert = "INSERT INTO pots VALUES (2, 'b');"
    apply.apply_script(schema, f"DELETE FROM pots WHERE id = 9;\n{insert}", first)
    apply.apply_script(schema, f"TRUNCATE TABLE pots;\n{insert}", second)
    assert to_multiset(pots.rows()) == to_multiset([(2, "b")])
    assert [
        schema.table(f"pots_backup_{BASE_TIMESTAMP_SUFFIX}{suffix}").rows().count()
        for suffix in ("", "_2")
    ] == [1, 2]


def test_adds_missing_script_columns_to_audit_table(schema, pots):
    schema.execute(f"CREATE TABLE ddl_audit_log ({SCHEMAS['audit_log']})")
    assert [apply.apply_script(schema, "SELECT 1;", RUN) for _ in range(2)] == [
        ["SELECT 1;"],
        [],
    ]


def test_derived_rollback_reverts_script(schema, pots):
    schema.execute("CREATE TABLE lids AS SELECT 5 AS id")
    script = """
        ALTER TABLE pots RENAME COLUMN glaze TO finish;
        ALTER TABLE pots ADD COLUMN glaze INT;
        CREATE TABLE cups AS SELECT * FROM pots;
        DROP TABLE lids;
    """
    apply.apply_script(schema, script, RUN)
    apply.apply_script(schema, apply.derive_rollback(schema, script, RUN), Run("undo"))
    assert [row.asDict() for row in pots.rows().collect()] == [{"id": 1, "glaze": "a"}]
    assert (
        to_multiset(schema.table("lids").rows()) == to_multiset([(5,)])
        and not schema.table("cups").exists()
    )


def test_renaming_partitioned_table_preserves_rows(schema):
    script = """
        CREATE TABLE old USING parquet PARTITIONED BY (site) AS SELECT 1 AS id, 'north' AS site;
        ALTER TABLE old RENAME TO new;
        CREATE TABLE old USING parquet PARTITIONED BY (site) AS SELECT 2 AS id, 'north' AS site;
        DROP TABLE old;
    """
    apply.apply_script(schema, script, RUN)
    assert to_multiset(schema.table("new").rows()) == to_multiset([(1, "north")])


def test_session_settings_are_scoped_to_script(spark, schema):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    script = "SET TIME ZONE 'Asia/Tokyo';\nCREATE TABLE zones AS SELECT current_timezone() AS zone;"
    list(islice(apply.apply_stepwise(schema, script, RUN), 1))
    apply.apply_script(schema, script, RUN)
    assert schema.table("zones").rows().first().zone == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.session.timeZone") == original_timezone


def test_use_switches_schema_for_statements_and_snapshots(spark, schema, pots):
    other_schema = Schema.scratch(spark)
    other_schema.execute("CREATE TABLE pots AS SELECT 2 AS id")
    apply.apply_script(schema, f"USE {other_schema.name};\nDROP TABLE pots;", RUN)
    assert pots.exists() and get_table_names(other_schema) == {
        f"pots_backup_{BASE_TIMESTAMP_SUFFIX}"
    }


def test_format_setting_overrides_script_storage_format(spark, schema):
    script = "CREATE TABLE t (id INT COMMENT 'using care') USING lakeformat;"
    with settings(spark, {FORMAT_SETTING: "orc"}):
        assert apply.apply_script(schema, script, RUN) == [script]
    layout = schema.table("t").layout()
    assert (layout.provider, layout.columns["id"].metadata) == (
        "orc",
        {"comment": "using care"},
    )


def test_scripts_run_in_push_order_and_continue_after_failure(spark, schema):
    other_schema = Schema.scratch(spark)
    pushes = [
        (
            1,
            schema.name,
            "c1",
            BASE_TIME + timedelta(minutes=2),
            "INSERT INTO t VALUES (1);",
        ),
        (2, schema.name.upper(), "c2", BASE_TIME, "CREATE TABLE t (id INT);"),
        (3, schema.name, "c3", BASE_TIME + timedelta(minutes=1), "TRUNCATE t;"),
        (4, other_schema.name, "c4", BASE_TIME, "CREATE TABLE t AS SELECT 2 AS id;"),
        (5, other_schema.name, "c5", BASE_TIME, "DROP TABLE t; -- oops"),
    ]
    columns = "script_id BIGINT, schema_name STRING, commit_id STRING, pushed_at TIMESTAMP_NTZ, sql_text STRING"
    outcomes = [
        apply_scripts(target, create_df(spark, columns, *pushes))
        for target in (schema, other_schema)
    ]
    assert outcomes == [{"applied": 2, "failed": 1}, {"applied": 1, "refused": 1}]
    assert [
        target.table("t").rows().first().id for target in (schema, other_schema)
    ] == [1, 2]


def create_queue_df(schema, *scripts):
    columns = "script_id BIGINT, sql_text STRING, schema_name STRING, commit_id STRING, pushed_at TIMESTAMP_NTZ"
    pushes = (
        (*script, schema.name, RUN.commit_id, BASE_TIME + timedelta(minutes=n))
        for n, script in enumerate(scripts)
    )
    return create_df(schema.spark, columns, *pushes)


def test_scripts_without_pending_statements_trigger_no_extra_spark_jobs(spark, schema):
    audit_rows = [
        (schema.name, BASE_TIME, RUN.commit_id, "SELECT 1;", "EXECUTE", "SUCCESS", n, 0)
        for n in range(0, 30, 3)
    ]
    write_audit(
        schema,
        create_df(
            spark, f"{SCHEMAS['audit_log']}, script_id BIGINT, seq BIGINT", *audit_rows
        ),
    )

    def count_spark_jobs(n_repeats):
        queue_df = create_queue_df(
            schema, *enumerate(["SELECT 1;", "SELECT 2; -- oops", None] * n_repeats)
        )
        sc = spark.sparkContext
        job_group = f"{schema.name}-{n_repeats}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert apply_scripts(schema, queue_df) == {
                "applied": 2 * n_repeats,
                "refused": n_repeats,
            }
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # With adaptive query execution, the job count for the same query can vary by one.
    assert count_spark_jobs(10) <= count_spark_jobs(1) + 2
    assert get_audit_statuses(schema) == ["SUCCESS"] * 10


def test_queue_resumes_with_only_pending_statements(spark, schema, monkeypatch):
    other_schema = Schema.scratch(spark)
    captured_steps = []
    statements = [
        f"USE {other_schema.name};",
        "CREATE TABLE t (id INT);",
        *["INSERT INTO t VALUES (1);"] * 2,
    ]
    script = "\n".join(statements)
    scripts_without_id = ["SELECT 1;", "SELECT 'é';"]
    list(islice(apply.apply_stepwise(schema, script, Run(RUN.commit_id, 1)), 3))
    for sql_text in scripts_without_id:
        apply.apply_script(schema, sql_text, RUN)
    monkeypatch.setattr(
        rollout,
        "apply_steps",
        lambda *args: captured_steps.append(args[1]) or apply.apply_steps(*args),
    )
    queue_df = create_queue_df(
        schema,
        (1, script),
        (1, script),
        *((None, sql_text) for sql_text in scripts_without_id),
    )
    assert apply_scripts(schema, queue_df) == {"applied": 4}
    assert captured_steps == [[(0, statements[0]), (3, statements[3])]] * 2
    assert (
        other_schema.table("t").rows().count() == 2
        and get_audit_statuses(schema) == ["SUCCESS"] * 6
    )


def test_audit_archive_deduplicates_events(spark, schema):
    first = ("s", BASE_TIME, "c", "SELECT '\\' é", "EXECUTE", "SUCCESS")
    second = ("S", *first[1:])
    late = ("s", BASE_TIME - timedelta(days=90), *first[2:])
    archive = schema.table("archive")
    for batch in ([first, first], [], [first, second, late], [late]):
        append_audit(archive, create_df(spark, SCHEMAS["audit_log"], *batch))
    assert to_multiset(archive.rows().drop("logged_month")) == to_multiset(
        [first, second, late]
    )


def test_reconciliation_creates_tables_only_with_auto_fix_and_never_drops(
    spark, schema, pots, tmp_path
):
    manifest = tmp_path / "declared.yaml"
    with pytest.raises(FileNotFoundError):
        reconcile_schema(schema, str(manifest))
    manifest.write_text("""
        tables:
          - {name: broken, columns: [{name: id, type: STRNG}]}
          - {name: Mugs, columns: [{name: b, type: INT}, {name: a, type: 'DECIMAL(5,1)'}]}
    """)
    spark.range(1).createOrReplaceTempView("mugs")
    report_df = reconcile_schema(schema, str(manifest)).select("table_name", "status")
    assert to_multiset(report_df) == to_multiset(
        [("broken", None), ("mugs", None), ("pots", "REVIEW_REQUIRED")]
    )
    assert get_table_names(schema) == {"pots", "ddl_audit_log"}

    reconcile_schema(schema, str(manifest), auto_fix=True)
    spark.catalog.dropTempView("mugs")
    assert sorted(get_audit_statuses(schema)) == [
        "FAILED",
        "REVIEW_REQUIRED",
        "REVIEW_REQUIRED",
        "SUCCESS",
    ]
    assert (
        schema.table("mugs").rows().dtypes == [("b", "int"), ("a", "decimal(5,1)")]
        and pots.rows().count() == 1
    )


def test_column_repairs_produce_declared_schema(spark, schema, pots, tmp_path):
    manifest = "tables: [{name: Pots, columns: [{name: ID, type: 'decimal(5, 1)'}, {name: order, type: DATE}]}]"
    column_defs = [
        {"name": name, "type": data_type} for name, data_type in pots.rows().dtypes
    ]
    write_input(tmp_path, "manifests", [(1, "s", "m", "c", BASE_TIME, manifest)])
    write_input(
        tmp_path, "live_tables", [("s", "pots", False, None, None, column_defs)]
    )
    repairs = column_repair_plan(spark, str(tmp_path)).collect()
    assert [repair.column_name for repair in repairs if repair.status is None] == [
        "order"
    ]
    apply.apply_script(schema, "\n".join(repair.statement for repair in repairs), RUN)
    assert pots.rows().dtypes == [
        ("id", "decimal(5,1)"),
        ("order", "date"),
    ] and to_multiset(pots.rows()) == to_multiset([(1, None)])


@pytest.fixture
def deploy(schema, tmp_path):
    (tmp_path / "declared.yaml").write_text("tables: [{name: pots, columns: []}]")

    def deploy_script(
        script, commit_id="commit", message="Change", approved=None, **options
    ):
        (tmp_path / "change.sql").write_text(script)
        push = Push(str(tmp_path / "change.sql"), commit_id, message, approved)
        return deploy_push(
            schema, push, str(tmp_path / "declared.yaml"), str(tmp_path), **options
        )

    return deploy_script


def test_drop_requires_approval_but_revert_does_not(schema, pots, deploy, tmp_path):
    # Dummy commit hash.
    commit_id = "d" * 40
    assert deploy("INSERT INTO pots VALUES (2, 'b');").decision == "SKIP"
    assert json.loads((tmp_path / "commit/changeset.json").read_text()) == {
        "ddls": [],
        "is_drop": False,
    }
    assert [
        deploy("DROP TABLE pots;", approved=approval).decision
        for approval in (None, False)
    ] == ["BLOCKED"] * 2
    assert get_table_names(schema) == {"pots"}

    drop_result = deploy("DROP TABLE pots;", commit_id, approved=True)
    assert to_multiset(drop_result.drift.select("table_name", "drift")) == to_multiset(
        [("pots", "MISSING")]
    )
    assert (
        json.loads((tmp_path / commit_id / "changeset.json").read_text())["commit_id"]
        == commit_id
    )
    assert (
        (tmp_path / commit_id / "rollback.sql")
        .read_text()
        .endswith(f"FROM pots_backup_{BASE_TIMESTAMP_SUFFIX};")
    )

    revert_result = deploy(
        "DROP TABLE pots;",
        message=f'Revert "Change"\n\nThis reverts commit {commit_id}.',
    )
    assert (revert_result.decision, revert_result.drift) == (
        "RESTORE",
        None,
    ) and to_multiset(pots.rows()) == to_multiset([(1, "a")])


def test_failed_deployment_publishes_rollback_for_applied_statements(
    schema, pots, deploy, tmp_path
):
    with pytest.raises(apply.StatementFailed):
        deploy(
            "DROP TABLE pots;\nSELECT 1 FROM absent;\nCREATE TABLE cups (id INT);",
            approved=True,
        )
    expected_rollback = f"DROP TABLE IF EXISTS pots;\nCREATE TABLE pots AS SELECT * FROM pots_backup_{BASE_TIMESTAMP_SUFFIX};"
    assert (tmp_path / "commit/rollback.sql").read_text() == expected_rollback


def test_truncate_creates_snapshot_even_when_approval_is_not_required(
    schema, pots, deploy
):
    assert (
        deploy(
            f"CREATE TABLE cups (id INT);\nTRUNCATE TABLE {schema.name} . pots;"
        ).decision
        == "EXECUTE"
    )
    assert to_multiset(
        schema.table(f"pots_backup_{BASE_TIMESTAMP_SUFFIX}").rows()
    ) == to_multiset([(1, "a")])


def test_model_or_strict_mode_blocks_column_drop(pots, deploy):
    script = "ALTER TABLE pots DROP COLUMN glaze;"
    responses = {script: '{"classification": "irreversible"}'}
    assert deploy(script, make_model=lambda: responses.get).decision == "BLOCKED"
    assert deploy(script, strict=True).decision == "BLOCKED"
    assert deploy(script).applied == [script] and pots.rows().columns == ["id"]
