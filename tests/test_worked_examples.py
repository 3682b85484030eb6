"""Tests comparing reports on small inputs with hand-computed results. The commit hashes are synthetic."""

from datetime import date, timedelta

import pytest

from tableguard.cli import get_reports_and_jobs
from tableguard.operators import reverts
from tableguard.plans.scratch import materialize
from tests.support import BASE_TIME, to_multiset, write_empty_inputs, write_input

A, B, C, D = (letter * 40 for letter in "abcd")


def make_timestamp(minutes, seconds=0):
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def stamp(minutes):
    return f"{make_timestamp(minutes):%Y%m%d_%H%M%S}"


def script(script_id, *statements, commit=A, minutes=0):
    return script_id, "S", commit, "f", make_timestamp(minutes), "\n".join(statements)


def commit(commit_id, parent=None, reverts=None, minutes=0):
    message = f'Revert "x"\n\nThis reverts commit {reverts}.' if reverts else "x"
    return commit_id, parent, 1, "ann", make_timestamp(minutes), message


def make_audit_row(minutes, statement, commit=A, status="SUCCESS"):
    return "s", make_timestamp(minutes), commit, statement, "EXECUTE", status


def make_backup_row(table, minutes, script_id=1, commit=A):
    return (
        "lake",
        "s",
        table,
        f"{table}_backup_{stamp(minutes)}",
        stamp(minutes),
        script_id,
        commit,
    )


def make_catalog_row(table, size_bytes=None):
    return "s", table, False, None, size_bytes, None


@pytest.fixture
def given(spark, tmp_path):
    """Write the input tables and return a function that runs a named report and collects the selected columns."""

    def write_tables(**tables):
        write_empty_inputs(tmp_path)
        for table_name, rows in tables.items():
            write_input(tmp_path, table_name, rows)
        return lambda report_name, columns="*": to_multiset(
            get_reports_and_jobs()[report_name](spark, str(tmp_path)).select(
                *columns.split()
            )
        )

    return write_tables


def test_release_gate_at_approval_window_boundaries(given):
    drop = "DROP TABLE t;"
    report = given(
        change_scripts=[
            *(script(n, drop, commit=str(n)) for n in range(1, 6)),
            script(6, drop, commit=B),
            script(7, "INSERT INTO t VALUES (1);"),
            script(8, "CREATE TABLE u (a INT);", "TRUNCATE TABLE t;", commit=C),
        ],
        git_commits=[commit(B, reverts=A)],
        approvals=[
            (1, make_timestamp(1440), True),
            (2, make_timestamp(1440, 0.000001), True),
            *((3, make_timestamp(10), approved) for approved in (True, False)),
            (4, make_timestamp(0, -0.000001), True),
            *(
                (5, make_timestamp(minutes), approved)
                for minutes, approved in ((1, None), (2, True), (2, True), (3, False))
            ),
        ],
        audit_log=[
            make_audit_row(5, drop, "3"),
            make_audit_row(5, drop, "3"),
            make_audit_row(6, drop, "3", "FAILED"),
            make_audit_row(5, drop, "5"),
        ],
        statement_runs=[
            (5, 1, 0, make_timestamp(0, 0.5), "FAILED"),
            (5, 2, 0, make_timestamp(2), "SUCCESS"),
            (3, 1, 0, make_timestamp(5), "SUCCESS"),
        ]
        + [(5, 2, 1, make_timestamp(1), "SUCCESS")] * 2,
    )
    assert report("release_decision") == to_multiset(
        [(n, "APPROVED", "EXECUTE", "EXECUTE") for n in (1, 5)]
        + [(n, "NONE", "BLOCKED", "BLOCKED") for n in (2, 4)]
        + [(3, "REFUSED", "BLOCKED", "BLOCKED"), (6, "NONE", "RESTORE", "RESTORE")]
        + [(7, "NONE", "SKIP", "SKIP"), (8, "NONE", "EXECUTE", "BLOCKED")]
    )
    assert report("approval_turnaround") == to_multiset(
        [("s", 6, 2, 1, 3, 600, 86_400)]
    )
    assert report("gate_violations") == to_multiset(
        [("3", 3, "BLOCKED", 2, 1, make_timestamp(5))]
    )
    assert report("premature_runs") == to_multiset(
        [(5, make_timestamp(0, 0.5), make_timestamp(2), 119, 2, 1)]
    )


def test_duplicate_statements_and_failed_run_retries(given):
    create = "CREATE TABLE T (a INT);"
    insert = "INSERT INTO TABLE T(a) VALUES (1);"
    drop = "DROP TABLE u;"
    report = given(
        change_scripts=[
            script(1, create, insert, insert, drop),
            script(2, create),
            script(3, drop, commit=B),
        ],
        audit_log=[
            make_audit_row(1, create),
            make_audit_row(9, create),
            make_audit_row(2, insert),
            make_audit_row(2, insert),
            make_audit_row(3, insert, status="FAILED"),
        ],
        statement_runs=[
            (1, attempt, seq, make_timestamp(attempt), "SUCCESS")
            for attempt in (1, 2, 2)
            for seq in (0, 1)
        ]
        + [
            (1, 2, 1, make_timestamp(7), "SUCCESS"),
            (1, 1, 2, make_timestamp(3), "SUCCESS"),
            (1, 2, 2, make_timestamp(4), "FAILED"),
        ],
    )
    assert report("run_status") == to_multiset(
        [
            (1, 0, "SUCCESS", make_timestamp(1), True),
            (1, 1, "SUCCESS", make_timestamp(2), True),
            (1, 2, "FAILED", make_timestamp(3), True),
        ]
        + [
            (1, 3, "NOT_RUN", None, True),
            (2, 0, "SUCCESS", make_timestamp(1), False),
            (3, 0, "NOT_RUN", None, False),
        ]
    )
    assert report("resume_plan") == to_multiset(
        [(1, 2, "FAILED", 2, f"{insert}\n{drop}")]
    )
    assert report(
        "failed_run_rollback", "script_id n_applied rollback_sql"
    ) == to_multiset([(1, 2, "DROP TABLE IF EXISTS T;")])
    assert report("retry_double_writes") == to_multiset(
        [(1, 1, "s", "t", 2, make_timestamp(1), make_timestamp(2))]
    )
    assert report("replayed_statements") == to_multiset(
        [(1, None, 0, 4, 0), (2, 1, 1, 0, 3), (3, 2, 0, 1, 1)]
    )


def test_snapshot_and_rollback_plans_for_single_script(given):
    report = given(
        change_scripts=[
            script(
                1,
                "DELETE FROM t;",
                "ALTER TABLE T ADD COLUMN b INT;",
                "UPDATE t SET b = 1;",
                "ALTER TABLE u RENAME COLUMN a TO z;",
                "drop table if exists t;",
                "DROP VIEW v;",
                "TRUNCATE w;",
            )
        ],
        snapshot_records=[
            make_backup_row("T", 2),
            make_backup_row("t", 1),
            make_backup_row("t", 0, script_id=2),
        ],
    )
    restore = [
        "DROP TABLE IF EXISTS t;",
        f"CREATE TABLE t AS SELECT * FROM t_backup_{stamp(1)};",
    ]
    manual_restore_note = "-- Metadata not found for DROP: manual restore required"
    rename = "ALTER TABLE u RENAME COLUMN z TO a;"
    assert report("snapshot_plan") == to_multiset(
        [(1, "t", 1, 2, True), (1, "u", 3, 1, False)]
    )
    assert report("risky_targets", "seq table_name") == to_multiset(
        [(1, "t"), (3, "u"), (4, "t"), (6, None)]
    )
    assert report(
        "script_risk", "n_statements n_ddl is_drop destroys_data"
    ) == to_multiset([(7, 4, True, True)])
    assert report("unprotected_data_changes") == to_multiset([(1, 0, "DELETE", "t")])
    assert report("invert_ddl") == to_multiset(
        [(1, 1, "t", "ALTER TABLE T DROP COLUMN b;"), (1, 3, "u", rename)]
    )
    expected_steps = [
        (1, 4, 0, "t", restore[0]),
        (1, 4, 1, "t", restore[1]),
        (1, 5, 0, None, manual_restore_note),
    ]
    assert report("restore_plan") == to_multiset(expected_steps)
    assert report("rollback_script") == to_multiset(
        [(1, "\n".join([manual_restore_note, *restore, rename]), 4, 1)]
    )


def test_revert_chains_and_changes_lost_on_restore(given):
    change = "TRUNCATE TABLE t;"
    late_change = "ALTER TABLE t ADD COLUMN a INT;"
    report = given(
        git_commits=[
            commit(A),
            commit(B, A, reverts=A, minutes=60),
            commit(C, B, reverts=B),
            (
                D,
                "missing",
                1,
                None,
                BASE_TIME,
                f'revert "x"\n\nThis reverts commit {A}.',
            ),
        ],
        change_scripts=[script(1, commit=B)],
        snapshot_records=[make_backup_row("T", 10), make_backup_row("t", 20)],
        live_tables=[make_catalog_row(f"t_backup_{stamp(10)}")],
        audit_log=[
            make_audit_row(10, change, D),
            make_audit_row(15, change, A),
            make_audit_row(20, change, B),
            make_audit_row(30, change, D),
            make_audit_row(31, change, D),
        ]
        + [make_audit_row(60, change, "e"), make_audit_row(60.001, late_change, "f")],
    )
    assert report("flag_reverts") == to_multiset(
        [(A, False, None), (B, True, A), (C, True, B), (D, False, None)]
    )
    assert report("revert_chains") == to_multiset(
        [(B, A, 1, "UNDOES"), (C, A, 2, "REAPPLIES")]
    )
    assert report("commit_order") == to_multiset(
        [(A, A, 0, 0), (B, A, 1, 1), (C, A, 2, 1), (D, D, 0, 0)]
    )
    assert report("revert_restore_plan") == to_multiset(
        [(B, "s", "t", A, stamp(10), f"T_backup_{stamp(10)}", True)]
    )
    assert report("revert_collateral") == to_multiset(
        [(B, "s", "t", 3, 2, make_timestamp(30))]
    )


def test_revert_collateral_avoids_join_explosion_with_recurring_commits(
    given, monkeypatch
):
    n, materialized_dfs = 400, []
    reverted_ids = [f"{i:040x}" for i in range(n)]
    report = given(
        git_commits=[
            commit(f"r{k}", reverts=reverted_ids[k], minutes=n + k) for k in range(n)
        ],
        snapshot_records=[
            make_backup_row("t", k, commit=reverted_ids[k]) for k in range(n)
        ],
        audit_log=[
            make_audit_row(minutes, "TRUNCATE TABLE t;", f"c{k}")
            for k in range(n)
            for minutes in (-1, n + k)
        ],
    )
    monkeypatch.setattr(
        reverts,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert report("revert_collateral") == to_multiset(
        (f"r{k}", "s", "t", k + 1, k + 1, make_timestamp(n)) for k in range(n)
    )
    assert max(df.count() for df in materialized_dfs) < 20 * n


def test_renamed_table_history_and_lineage(given):
    renames = ["ALTER TABLE A RENAME TO b;", "ALTER TABLE b RENAME TO c;"]
    statements = ["CREATE TABLE a (x INT);", *renames, "DROP TABLE c;"]
    report = given(
        audit_log=[
            make_audit_row(60 * n, statement, commit_id)
            for n, (statement, commit_id) in enumerate(zip(statements, (A, B, B, C)))
        ],
        change_scripts=[
            script(n, "CREATE TABLE IF NOT EXISTS a (x INT);", minutes=n)
            for n in (0, 60, 61)
        ],
    )
    assert report(
        "table_change_history", "table_name version renamed_to valid_to"
    ) == to_multiset(
        [
            ("a", 1, None, make_timestamp(60)),
            ("a", 2, "b", None),
            ("b", 1, "c", None),
            ("c", 1, None, None),
        ]
    )
    assert report("table_rename_lineage") == to_multiset(
        [("s", "a", 2, "c", 2, True), ("s", "b", 1, "c", 1, True)]
    )
    assert report("concurrent_table_changes") == to_multiset([("s", "a", 2, B, 1, 1)])
    assert report("unsafe_rollback_drops") == to_multiset(
        [(60, 0, "a", A, make_timestamp(0))]
    )


def test_drop_impact_and_broken_views(given):
    from_clauses = {
        "v": "FROM gone",
        "w": "FROM v JOIN t",
        "x": "FROM w JOIN v",
        "y": "FROM unknown.t",
    }
    report = given(
        audit_log=[
            make_audit_row(0, f"CREATE VIEW {view} AS SELECT * {from_clause};")
            for view, from_clause in from_clauses.items()
        ],
        live_tables=[make_catalog_row(name) for name in "tvxy"],
    )
    expected_impact = [
        ("gone", "v", 1),
        ("gone", "w", 2),
        ("gone", "x", 2),
        ("v", "w", 1),
        ("v", "x", 1),
        ("w", "x", 1),
    ]
    expected_impact += [("t", "w", 1), ("t", "x", 2), ("unknown.t", "y", 1)]
    assert report("drop_impact") == to_multiset(("s", *row) for row in expected_impact)
    assert report("broken_views") == to_multiset(
        [("s", "gone", "v", 1), ("s", "gone", "x", 2), ("s", "w", "x", 1)]
    )


def test_release_preflight_flags_statements_that_would_fail(given):
    report = given(
        opening_tables=[
            (1, "S", "Old", False),
            (2, "s", "temporary", True),
            (3, "s", "dropped", False),
        ],
        audit_log=[
            make_audit_row(-5, "DROP TABLE s.dropped;"),
            make_audit_row(-5, "DROP TABLE back;"),
            make_audit_row(0, "DROP TABLE old;"),
        ],
        git_commits=[commit(B, reverts=C, minutes=-5)],
        snapshot_records=[make_backup_row("back", -9, commit=C)],
        approvals=[(1, make_timestamp(1), True)],
        change_scripts=[
            script(
                1,
                "CREATE TABLE temporary (a INT);",
                "ALTER TABLE back RENAME TO front;",
                "CREATE TABLE S.old (a INT);",
                "ALTER TABLE dropped RENAME TO never;",
                "CREATE TABLE never (a INT);",
                "CREATE TABLE front (a INT);",
                "TRUNCATE TABLE back;",
                "DROP TABLE IF EXISTS back;",
                "CREATE OR REPLACE TABLE old (a INT);",
                "DROPP TABLE old;",
                "/* note */ whatever;",
                "DROP;",
            ),
            script(2, "DROP TABLE dropped;", commit=D),
        ],
    )
    assert report("release_preflight_job") == to_multiset(
        [(1, 2, "TABLE_EXISTS", "old", True), (1, 3, "TABLE_GONE", "dropped", False)]
        + [(1, 5, "TABLE_EXISTS", "front", False), (1, 6, "TABLE_GONE", "back", False)]
        + [(1, seq, "UNKNOWN_VERB", None, False) for seq in (9, 11)]
    )


def test_snapshot_health_coverage_recovery_and_expiry(given):
    truncates = [f"TRUNCATE TABLE {name};" for name in "tuv"]
    live_backup = f"t_backup_{stamp(1)}"
    missing_backup = f"u_backup_{stamp(3)}"
    expired_backup = "t_backup_20240101_000000"
    sole_backup = "z_backup_20230101_000000"
    report = given(
        change_scripts=[script(1, *truncates, "DROP TABLE w;")],
        audit_log=[make_audit_row(2.5, statement) for statement in truncates],
        snapshot_records=[
            make_backup_row("t", 1),
            make_backup_row("t", 1),
            make_backup_row("u", 3),
        ],
        live_tables=[
            make_catalog_row(live_backup.upper(), 5),
            make_catalog_row(live_backup, 7),
            make_catalog_row(expired_backup),
            make_catalog_row(sole_backup, 1),
        ],
    )
    assert report("snapshot_health", "backup_name health size_bytes") == to_multiset(
        [
            (live_backup, "OK", 7),
            (missing_backup, "GONE", None),
            (expired_backup, "UNRECORDED", None),
            (sole_backup, "UNRECORDED", 1),
        ]
    )
    expected_coverage = [("t", "COVERED"), ("u", "COPY_GONE"), ("v", "NO_RECORD")]
    assert report("snapshot_coverage", "table_name coverage") == to_multiset(
        expected_coverage
    )
    expected_recovery_points = [
        ("t", live_backup, 90),
        ("u", None, None),
        ("v", None, None),
    ]
    assert report(
        "recovery_points", "table_name backup_table age_seconds"
    ) == to_multiset(expected_recovery_points)
    assert report("snapshot_expiry_plan") == to_multiset(
        [
            (
                "s",
                expired_backup,
                "t",
                live_backup,
                None,
                f"DROP TABLE IF EXISTS {expired_backup}",
            )
        ]
    )


def test_coverage_uses_first_attempt_of_first_statement_per_table(given):
    t, u, v, w, x = (f"TRUNCATE TABLE {name};" for name in "tuvwx")
    alter = "ALTER TABLE X ADD COLUMN a INT;"
    report = given(
        change_scripts=[script(1, t, t, u, u, v, w, alter, alter, x), script(2, u)],
        audit_log=[
            make_audit_row(1, t, status="FAILED"),
            make_audit_row(2, t),
            make_audit_row(3, u),
            make_audit_row(3, u),
            make_audit_row(4, u, status="FAILED"),
        ]
        + [
            make_audit_row(5, v),
            make_audit_row(5, v, status="FAILED"),
            make_audit_row(6, w, commit=B),
            make_audit_row(7, alter),
        ],
        snapshot_records=[make_backup_row("u", 3)],
    )
    assert report("snapshot_coverage") == to_multiset(
        [
            (1, "u", True, "COPY_GONE"),
            (1, "x", True, "NO_RECORD"),
            (2, "u", True, "NO_RECORD"),
        ]
    )
    expected_statuses = [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "FAILED",
        "NOT_RUN",
        "SUCCESS",
        "NOT_RUN",
        "NOT_RUN",
    ]
    assert report("run_status", "seq status") == to_multiset(
        [*enumerate(expected_statuses), (0, "SUCCESS")]
    )


def test_coverage_and_status_handle_nulls_empty_strings_and_duplicate_scripts(given):
    t, u = "DROP TABLE t;", "DROP TABLE u;"
    report = given(
        change_scripts=[
            script(1, t, u),
            script(2, t, commit=None),
            script(3, t, commit=""),
            script(4),
        ]
        + [
            (5, "S", A, "f", make_timestamp(0), None),
            script(6, t, commit=B),
            script(6, t, commit=B),
        ],
        audit_log=[
            make_audit_row(1, t, status=None),
            make_audit_row(2, t),
            ("s", None, A, u, "EXECUTE", "SUCCESS"),
            make_audit_row(3, u, A, "FAILED"),
        ]
        + [
            make_audit_row(4, t, commit=None),
            make_audit_row(5, None),
            make_audit_row(6, t, commit=B),
            make_audit_row(7, t, commit=B),
        ],
    )
    assert report("snapshot_coverage", "script_id table_name") == to_multiset(
        [(1, "u"), (3, "t"), (6, "t")]
    )
    assert report("run_status", "script_id status logged_at") == to_multiset(
        [
            (1, "NOT_RUN", make_timestamp(1)),
            (1, "SUCCESS", None),
            (2, "NOT_RUN", None),
            (3, "SUCCESS", make_timestamp(4)),
        ]
        + [(6, "SUCCESS", make_timestamp(6)), (6, "SUCCESS", make_timestamp(7))]
    )


def test_audit_log_failure_and_drift_reports(given):
    alter = "alter table t add column a INT;"
    drop = "DROP TABLE t;"
    drift_findings = [
        (
            "S",
            make_timestamp(n),
            "reconciliation",
            "DROP TABLE IF EXISTS X",
            "DRIFT_EXTRA_TABLE",
            "",
        )
        for n in (1, 1, 8)
    ]
    failures = [
        make_audit_row(1, alter, A, "FAILED"),
        make_audit_row(2, alter, B, "FAILED"),
        make_audit_row(3, drop, C, "FAILED"),
    ]
    report = given(
        audit_log=[
            *drift_findings,
            *failures,
            failures[0],
            make_audit_row(4, drop, C),
            make_audit_row(5, drop, D, "FAILED"),
        ],
        live_tables=[make_catalog_row("x", 3)],
    )
    assert report("audit_summary") == to_multiset(
        [("s", date(2025, 3, 1), 5, 4, 4, 4, 1.0, 0, 2)]
    )
    assert report("failure_recovery_time") == to_multiset(
        [
            ("s", A, make_timestamp(1), 2, make_timestamp(4), 180),
            ("s", D, make_timestamp(5), 1, None, None),
        ]
    )
    assert report("frequent_failure_shapes") == to_multiset(
        [("ALTER TABLE ADD COLUMN", 3, 5), ("DROP TABLE", 2, 5)]
    )
    assert report("drift_backlog") == to_multiset(
        [("s", "x", 2, make_timestamp(1), make_timestamp(8), True, 3)]
    )


def test_conflicting_and_invalid_model_responses(given):
    reversible = '{"classification": " Reversible"}'
    irreversible = '{"classification": "irreversible"}'
    drop_view = "DROP VIEW v;"
    drop_column = "ALTER TABLE t DROP COLUMN a;"
    responses = [
        (drop_view, 1, irreversible),
        (drop_view, 1, reversible),
        (drop_view, 2, "no idea"),
        (drop_column, 0, irreversible),
        ("DROP x;", 0, None),
    ]
    report = given(
        model_replies=[
            (n, statement, make_timestamp(minutes), response)
            for n, (statement, minutes, response) in enumerate(responses)
        ]
    )
    expected_verdicts = [
        (drop_view, 3, 2, 1, "reversible"),
        (drop_column, 1, 1, 1, "irreversible"),
        ("DROP x;", 1, 0, 0, None),
    ]
    assert report("model_verdicts") == to_multiset(expected_verdicts)
    assert report("model_rule_disagreement") == to_multiset(
        [("DROP VIEW", 1, 0, 1, 1), ("ALTER TABLE", 1, 1, 0, 0)]
    )


def test_large_destructive_release_is_flagged_as_outlier(given):
    baseline_scripts = [
        script(
            n, *["SELECT 1;"] * (2 + n % 3), *["DROP TABLE t;"] * (n % 2), commit=str(n)
        )
        for n in range(200)
    ]
    report = given(
        change_scripts=[*baseline_scripts, script(200, *["DROP TABLE t;"] * 80)],
        git_commits=[commit(A)],
        audit_log=[make_audit_row(1, "DROP TABLE t;", status="FAILED")],
    )
    assert report("unusual_releases", "script_id reasons author") == to_multiset(
        [(200, ["SIZE", "DESTRUCTIVENESS"], "ann")]
    )
