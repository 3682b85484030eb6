"""Tests that compare declared tables and drift with a brute-force Python reference implementation."""

import re
from collections import defaultdict

import pytest
import yaml

from tableguard.jobs import reconcile, streams
from tableguard.operators.declarations import COLUMN_TYPES
from tableguard.plain_sql import load_plain_sql
from tableguard.reports import drift
from tests.support import BASE_TIME, to_multiset, read_input, run_duckdb


class BruteForceDriftDetector:
    def __init__(self, data_dir):
        self.manifests = read_input(data_dir, "manifests")
        self.files = defaultdict(list)
        for row in sorted(
            self.manifests, key=lambda row: (row["pushed_at"], row["manifest_id"])
        ):
            if (entries := self.entries(row["yaml_text"])) is not None:
                self.files[row["schema_name"].lower(), row["file_path"]].append(
                    (row["manifest_id"], entries)
                )
        self.desired = {
            (schema, name.lower()): (versions[-1][0], columns)
            for (schema, _), versions in sorted(self.files.items())
            for name, columns in versions[-1][1]
        }
        self.live = defaultdict(list)
        for row in read_input(data_dir, "live_tables"):
            if not row["is_temporary"]:
                self.live[row["schema_name"].lower(), row["table_name"].lower()].append(
                    row["column_defs"]
                )
        self.schemas = {schema for schema, _ in self.files}
        self.missing = self.desired.keys() - self.live.keys()
        self.extra = {
            (schema, name)
            for schema, name in self.live.keys() - self.desired.keys()
            if schema in self.schemas
            and not re.search("^ddl_audit_log$|_backup_", name)
        }

    @staticmethod
    def entries(yaml_text):
        try:
            tables = yaml.load(yaml_text, yaml.CBaseLoader).get("tables", []).copy()
            return [
                (
                    table["name"],
                    [
                        (column["name"], column["type"])
                        for column in table["columns"].copy()
                    ],
                )
                for table in tables
            ]
        except (yaml.YAMLError, AttributeError, KeyError, TypeError):
            return None

    def create_sql(self, key):
        return (
            f"CREATE TABLE {key[1]} ({', '.join(map(' '.join, self.desired[key][1]))})"
        )

    def can_create(self, key):
        columns = self.desired[key][1]
        return bool(
            re.fullmatch("[a-z0-9_]+", key[1])
            and 0 < len(columns) == len({name.lower() for name, _ in columns})
            and all(
                re.match("[A-Z]*", data_type.upper())[0] in COLUMN_TYPES
                for _, data_type in columns
            )
        )


@pytest.fixture
def truth(data_dir):
    return BruteForceDriftDetector(data_dir)


def test_scan_lists_all_entries_and_quarantines_invalid_manifests(
    spark, data_dir, truth, tmp_path
):
    versions = dict(
        version for file_versions in truth.files.values() for version in file_versions
    )
    assert to_multiset(
        reconcile.scan_manifests(spark, data_dir, str(tmp_path))
    ) == to_multiset(
        (
            manifest_id,
            pos,
            name,
            [column[0] for column in columns],
            [column[1] for column in columns],
        )
        for manifest_id, entries in versions.items()
        for pos, (name, columns) in enumerate(entries)
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/manifests/rejected=true").filter(
        "problem <> ''"
    )
    assert to_multiset(rejected_df.select("manifest_id", "yaml_text")) == to_multiset(
        (row["manifest_id"], row["yaml_text"])
        for row in truth.manifests
        if row["manifest_id"] not in versions
    )


def test_desired_tables(spark, data_dir, truth):
    expected = [
        (*key, manifest_id, truth.create_sql(key))
        for key, (manifest_id, _) in truth.desired.items()
    ]
    assert to_multiset(drift.desired_tables(spark, data_dir)) == to_multiset(expected)


def test_missing_and_extra_tables_match_set_differences(spark, messy_dir):
    truth = BruteForceDriftDetector(messy_dir)
    assert to_multiset(
        drift.missing_tables(spark, messy_dir).drop("statement")
    ) == to_multiset(truth.missing)
    assert to_multiset(
        drift.extra_tables(spark, messy_dir).drop("statement")
    ) == to_multiset(truth.extra)


def test_manifest_changes(spark, data_dir, truth):
    expected = []
    for versions in truth.files.values():
        previous_id, previous = None, {}
        for manifest_id, entries in versions:
            current = {name.lower(): str(columns).lower() for name, columns in entries}
            change_types = dict.fromkeys(
                (name for name, _ in current.items() ^ previous.items()), "CHANGED"
            )
            change_types |= dict.fromkeys(current.keys() - previous.keys(), "ADDED")
            change_types |= dict.fromkeys(previous.keys() - current.keys(), "REMOVED")
            expected += [
                (manifest_id, name, previous_id, change_type)
                for name, change_type in change_types.items()
            ]
            previous_id, previous = manifest_id, current
    assert to_multiset(drift.manifest_changes(spark, data_dir)) == to_multiset(expected)


def test_column_drift(spark, data_dir, truth):
    def normalize_column_types(columns):
        normalized = (
            (name.lower(), data_type.upper().replace(" ", ""))
            for name, data_type in columns
            if None not in (name, data_type)
        )
        return dict(sorted(normalized, reverse=True))

    expected = []
    for key, (_, columns) in truth.desired.items():
        if live_column_defs := [
            column_defs
            for column_defs in truth.live.get(key, [])
            if column_defs is not None
        ]:
            declared = normalize_column_types(columns)
            live = normalize_column_types(
                entry.values()
                for column_defs in live_column_defs
                for entry in column_defs
                if entry
            )
            for name in {name for name, _ in declared.items() ^ live.items()}:
                drift_type = (
                    "MISSING"
                    if name not in live
                    else "TYPE" if name in declared else "EXTRA"
                )
                expected.append(
                    (*key, name, drift_type, declared.get(name), live.get(name))
                )
    assert expected and to_multiset(drift.column_drift(spark, data_dir)) == to_multiset(
        expected
    )


def test_report_audits_only_extra_tables(spark, data_dir, truth, tmp_path):
    report_df = reconcile.reconcile_report_job(
        spark, data_dir, str(tmp_path), lambda: BASE_TIME
    )
    assert to_multiset(report_df) == to_multiset(
        [(*key, "MISSING", truth.create_sql(key), None) for key in truth.missing]
        + [
            (*key, "EXTRA", f"DROP TABLE IF EXISTS {key[1]}", "REVIEW_REQUIRED")
            for key in truth.extra
        ]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/audit/batch-0")) == to_multiset(
        (
            schema,
            BASE_TIME,
            "reconciliation",
            f"DROP TABLE IF EXISTS {name}",
            "DRIFT_EXTRA_TABLE",
            "REVIEW_REQUIRED",
        )
        for schema, name in truth.extra
    )


def test_auto_fix_rerun_repeats_only_unresolved_actions(spark, data_dir, truth):
    first_run = [
        (
            *key,
            "reconciliation",
            truth.create_sql(key),
            "AUTO_CREATE",
            "SUCCESS" if truth.can_create(key) else "FAILED",
        )
        for key in truth.missing
    ] + [
        (
            *key,
            "reconciliation",
            f"DROP TABLE IF EXISTS {key[1]}",
            "DRIFT_EXTRA_TABLE",
            "REVIEW_REQUIRED",
        )
        for key in truth.extra
    ]
    assert {row[-1] for row in first_run} == {"SUCCESS", "FAILED", "REVIEW_REQUIRED"}
    assert to_multiset(
        reconcile.reconcile_auto_fix_job(spark, data_dir, n_runs=2)
    ) == to_multiset(
        [(1, *row) for row in first_run]
        + [(2, *row) for row in first_run if row[-1] != "SUCCESS"]
    )


def test_drift_causes(spark, data_dir, truth):
    authors = {
        row["commit_id"]: row["author"] for row in read_input(data_dir, "git_commits")
    }
    columns, rows = run_duckdb(
        data_dir,
        load_plain_sql("table_change_history")
        + " ORDER BY logged_at, commit_id, statement",
    )
    causes = {
        (change["schema_name"], name): (
            change["statement"],
            change["commit_id"],
            change["logged_at"],
            authors.get(change["commit_id"]),
        )
        for change in (dict(zip(columns, row)) for row in rows)
        for name in (change["table_name"], change["renamed_to"])
    }
    drift_types = dict.fromkeys(truth.missing, "MISSING") | dict.fromkeys(
        truth.extra, "EXTRA"
    )
    expected = [
        (*key, drift_type, *causes.get(key, [None] * 4))
        for key, drift_type in drift_types.items()
    ]
    assert to_multiset(drift.drift_causes(spark, data_dir)) == to_multiset(expected)


def test_drift_counts(spark, data_dir, truth):
    assert to_multiset(streams.drift_stream(spark, data_dir)) == to_multiset(
        (
            schema,
            *(
                sum(key[0] == schema for key in keys)
                for keys in (truth.desired, truth.missing, truth.extra)
            ),
        )
        for schema in truth.schemas
    )
