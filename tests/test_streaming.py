"""Tests that streaming results match batch results regardless of arrival order, batch boundaries, restarts and replays."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tableguard import files
from tableguard.jobs.feed import get_feed_layout
from tableguard.jobs.streams import deploy_attempts_stream, drift_stream
from tableguard.plain_sql import with_ctes
from tableguard.session import settings
from tableguard.sources.batches import BatchLog, KeyedTable
from tableguard.sources.tables import SCHEMAS, Inputs
from tableguard.streaming.approvals import ApprovalGate
from tableguard.streaming.audit import FailureAlerts
from tableguard.streaming.drift import DriftCounts
from tableguard.streaming.feed import FeedLoader
from tests import messy
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    to_multiset,
    create_df,
    write_input,
)


@pytest.fixture
def run_unevenly(spark, tmp_path, monkeypatch):
    """Run a job on the messy tables in three shuffled batches, injecting a failure after the second batch's writes."""

    def run(job, *table_names):
        inputs = Inputs(spark, str(tmp_path / "inbox"))
        tables = messy.tables()
        for batch_index in range(3):
            for name in table_names:
                write_input(
                    inputs.folder,
                    name,
                    random.Random(1).sample(tables[name], len(tables[name]))[
                        batch_index::3
                    ],
                )
            if batch_index == 1:
                fail_after_write(job, map(inputs.stream, table_names))
            job.start(*map(inputs.stream, table_names)).awaitTermination()
        return job.result()

    def fail_after_write(job, streams):
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("crashed on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(job, "process", process_then_fail)
            job.catch_up(*streams)

    return run


def test_each_feed_line_is_loaded_or_rejected_once(
    schema, messy_dir, tmp_path, run_unevenly
):
    job = FeedLoader(schema.table("lines"), get_feed_layout(), str(tmp_path))
    loaded_df = run_unevenly(job, "employee_feed")
    assert_matches_sql(
        loaded_df,
        messy_dir,
        with_ctes("SELECT * RENAME (received_at AS created_date) FROM accepted_lines"),
    )
    line_ids = loaded_df.select("line_id").union(job.misfits.read().select("line_id"))
    assert to_multiset(line_ids) == to_multiset(
        {row[:1] for row in messy.tables()["employee_feed"]}
    )


def test_drift_counts_are_independent_of_arrival_order(
    spark, messy_dir, tmp_path, run_unevenly
):
    job = DriftCounts(spark, str(tmp_path), Inputs(spark, messy_dir)["live_tables"])
    assert to_multiset(run_unevenly(job, "manifests")) == to_multiset(
        drift_stream(spark, messy_dir)
    )


def test_running_query_processes_new_files(spark, tmp_path):
    write_input(tmp_path, "audit_log", [])
    job = FailureAlerts(spark, str(tmp_path / "alerts"))
    query = job.start(
        Inputs(spark, str(tmp_path)).stream("audit_log"), every="1 second"
    )
    try:
        failure_df = create_df(
            spark,
            SCHEMAS["audit_log"],
            ("S", BASE_TIME, "c", "DROP;", "EXECUTE", "FAILED"),
        )
        failure_df.write.parquet(f"{tmp_path}/audit_log.parquet", mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result()) == to_multiset([("s", BASE_TIME, 1, 1, BASE_TIME)])


def test_late_event_merges_two_deploy_attempts(spark, tmp_path):
    def ingest_events(*minutes):
        audit_rows = [
            (
                "s",
                BASE_TIME + timedelta(minutes=minute),
                "c",
                "SELECT 1;",
                "EXECUTE",
                "SUCCESS",
            )
            for minute in minutes
        ]
        write_input(tmp_path, "audit_log", audit_rows)
        return deploy_attempts_stream(spark, str(tmp_path), str(tmp_path / "output"))

    assert ingest_events(0, 10).count() == 2
    assert to_multiset(ingest_events(5, 10)) == to_multiset(
        [("s", "c", BASE_TIME, BASE_TIME + timedelta(minutes=10), 3, False)]
    )


def test_approval_request_stays_open_until_deadline(spark, tmp_path):
    write_input(
        tmp_path, "change_scripts", [(1, "s", "c", "f", BASE_TIME, "DROP TABLE t;")]
    )
    write_input(tmp_path, "approvals", [])
    job = ApprovalGate(spark, str(tmp_path / "gate"))
    inputs = Inputs(spark, str(tmp_path))
    job.catch_up(inputs.stream("change_scripts"), inputs.stream("approvals"))
    assert [
        job.result(BASE_TIME + timedelta(hours=hours)).first().outcome
        for hours in (24, 25)
    ] == ["OPEN", "TIMED_OUT"]


def test_per_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    n_batches = 14
    exists_calls = []
    original_exists = files.exists
    for day in range(n_batches):
        # Each file has ten new rows, one late event for the first day, and a duplicate of the first row.
        timestamps = [BASE_TIME + timedelta(days=day, hours=hour) for hour in range(10)]
        timestamps += [BASE_TIME + timedelta(seconds=day + 1), BASE_TIME]
        write_input(
            tmp_path,
            "audit_log",
            [("s", ts, "c", "DROP;", "EXECUTE", "FAILED") for ts in timestamps],
        )
    stream_reader = spark.readStream.schema(SCHEMAS["audit_log"]).option(
        "maxFilesPerTrigger", 1
    )
    job = FailureAlerts(spark, str(tmp_path / "alerts"))
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.setattr(
            files,
            "exists",
            lambda *args: exists_calls.append(1) or original_exists(*args),
        )
        patch.delattr(BatchLog, "_read")
        query = job.start(stream_reader.parquet(f"{tmp_path}/audit_log.parquet"))
        query.awaitTermination()
    state_update_counts = [
        operator.numRowsUpdated
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert (
        len(state_update_counts) == 2 * n_batches
        and max(state_update_counts) <= 12
        and len(exists_calls) <= 12 * n_batches
    )
    assert sum(row.n_failed for row in job.result().collect()) == 11 * n_batches


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id INT")
    log.append(0, create_df(spark, "id INT", [1]))
    (tmp_path / "batch-0/_SUCCESS").unlink()
    assert log.read().isEmpty() and log.next_batch_id() == 0
    for attempt in (2, 3):
        log.append(0, create_df(spark, "id INT", [attempt]))
    assert to_multiset(log.read()) == to_multiset([(2,)])


def test_compaction_limits_directories_scanned(spark, tmp_path):
    schema_ddl = "key INT, version INT"
    table = KeyedTable(spark, str(tmp_path), schema_ddl, ["key"], ["version"], fan_in=2)
    for batch_id in [*range(11), 7]:
        table.append(
            batch_id,
            create_df(spark, schema_ddl, (batch_id % 4, batch_id), (9, -batch_id)),
        )
    assert (
        to_multiset(table.read())
        == to_multiset([(0, 8), (1, 9), (2, 10), (3, 7), (9, 0)])
        and table.next_batch_id() == 11
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batches-0-7",
        "batches-8-9",
        "batch-10",
    }
