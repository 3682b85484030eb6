"""Tests for Python worker memory usage during manifest parsing, using synthetic manifests."""

import weakref

import pytest

from tableguard.jobs import reconcile, streams
from tableguard.sources import manifests
from tests.support import BASE_TIME, to_multiset, write_input

N_MANIFESTS, N_COLUMNS = 30, 1000


@pytest.fixture
def wide_dir(tmp_path):
    columns = ", ".join(f"{{name: c{i}, type: INT}}" for i in range(N_COLUMNS))
    rows = [
        (
            i,
            "s",
            f"{i}.yaml",
            "c",
            BASE_TIME,
            f"tables: [{{name: t{i}, columns: [{columns}]}}]",
        )
        for i in range(N_MANIFESTS)
    ]
    write_input(tmp_path, "manifests", rows)
    write_input(tmp_path, "live_tables", [])
    return str(tmp_path)


@pytest.fixture
def most_held(monkeypatch, tmp_path):
    """Return a function that reports the peak number of parsed manifests in a worker's memory."""
    original_parse = manifests._tables_or_problem
    log_path = tmp_path / "held"
    weak_refs = []

    class TrackedTables(list):
        pass

    def parse_and_track(yaml_text):
        tables = TrackedTables(original_parse(yaml_text)[0])
        weak_refs.append(weakref.ref(tables))
        with log_path.open("a") as log_file:
            print(sum(ref() is not None for ref in weak_refs), file=log_file)
        return tables, None

    monkeypatch.setattr(manifests, "_tables_or_problem", parse_and_track)
    return lambda: max(map(int, log_path.read_text().split()))


def test_drift_stream_limits_manifests_in_memory(spark, wide_dir, most_held):
    assert to_multiset(streams.drift_stream(spark, wide_dir)) == to_multiset(
        [("s", N_MANIFESTS, N_MANIFESTS, 0)]
    )
    assert most_held() <= 10


def test_scan_limits_manifests_in_memory(spark, wide_dir, most_held):
    entries_df = reconcile.scan_manifests(spark, wide_dir).selectExpr(
        "manifest_id", "table_name", "size(column_names)"
    )
    assert to_multiset(entries_df) == to_multiset(
        (i, f"t{i}", N_COLUMNS) for i in range(N_MANIFESTS)
    )
    assert most_held() <= 10


def test_report_limits_manifests_in_memory(spark, wide_dir, most_held):
    report_df = reconcile.reconcile_report_job(spark, wide_dir).select(
        "table_name", "drift"
    )
    assert to_multiset(report_df) == to_multiset(
        (f"t{i}", "MISSING") for i in range(N_MANIFESTS)
    )
    assert most_held() <= 10


def test_auto_fix_limits_manifests_in_memory(spark, wide_dir, most_held):
    audit_df = reconcile.reconcile_auto_fix_job(spark, wide_dir).select(
        "table_name", "status"
    )
    assert to_multiset(audit_df) == to_multiset(
        (f"t{i}", "SUCCESS") for i in range(N_MANIFESTS)
    )
    assert most_held() <= 10
