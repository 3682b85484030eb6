"""Tests for LLM classification and trained models. All responses, URLs and tokens are fake."""

import io
import json
import urllib.error
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel

from tableguard.jobs import advice
from tableguard.models import habits
from tableguard.models.asking import classify_with_model
from tableguard.models.hosted import (
    NAME_SETTING,
    TOKEN_VARIABLE,
    URL_SETTING,
    HostedModel,
)
from tableguard.models.reversibility import predict_reversibility
from tableguard.session import settings
from tableguard.sources.tables import SCHEMAS
from tests.support import (
    BASE_TIME,
    to_multiset,
    create_df,
    read_input,
    run_duckdb,
    write_input,
)

DDLS = [
    ("DROP VIEW v;", "DROP"),
    ("DROP VIEW v;", "DROP"),
    ("DROP TABLE t;", "DROP"),
    ("ALTER x;", "ALTER"),
    ("ALTER y;", "ALTER"),
]


def test_failed_model_call_affects_only_its_statement(spark):
    responses = {
        "DROP VIEW v;": '{"classification": "Reversible"}',
        "ALTER x;": 42,
        "ALTER y;": chr(0xD800),
    }
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(statement):
        call_count.add(1)
        return responses[statement]

    labelled_df = classify_with_model(
        create_df(spark, "statement STRING, ddl_type STRING", *DDLS),
        lambda: fake_model,
        n_tasks=2,
    )
    expected_labels = (
        [("reversible", "model")] * 2
        + [("irreversible", "rule")]
        + [("reversible", "rule")] * 2
    )
    assert to_multiset(labelled_df) == to_multiset(
        ddl + label for ddl, label in zip(DDLS, expected_labels)
    )
    assert call_count.value == 4


def test_falls_back_to_rule_when_model_initialization_fails(spark):
    labelled_df = classify_with_model(
        create_df(spark, "statement STRING, ddl_type STRING", *DDLS),
        lambda: 1 / 0,
        n_tasks=1,
    )
    assert to_multiset(labelled_df.select("classification", "label_source")) == {
        ("irreversible", "rule"): 3,
        ("reversible", "rule"): 2,
    }


@pytest.mark.parametrize(
    "status, n_requests", [(429, 2), (503, 2), (None, 2), (401, 1)]
)
def test_hosted_client_retries_only_transient_errors(monkeypatch, status, n_requests):
    monkeypatch.setenv(TOKEN_VARIABLE, "made-up-token")
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise (
                urllib.error.HTTPError(request.full_url, status, "no", {}, None)
                if status
                else TimeoutError
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "the reply"}}]}')

    call_model = HostedModel(
        "https://model.invalid/chat",
        "small",
        pauses_seconds=(0,),
        open_url=fake_urlopen,
    ).connect()
    if n_requests == 1:
        pytest.raises(urllib.error.HTTPError, call_model, "DROP TABLE t;")
    else:
        assert call_model("DROP TABLE t;") == "the reply"
    assert (
        len(requests) == n_requests
        and requests[0].get_header("Authorization") == "Bearer made-up-token"
    )
    assert json.loads(requests[0].data)["messages"][-1] == {
        "role": "user",
        "content": "DROP TABLE t;",
    }


def test_hosted_responses_are_cached_and_only_failures_are_retried(spark, tmp_path):
    write_input(
        tmp_path,
        "change_scripts",
        [(1, "s", "c", "f", BASE_TIME, "DROP VIEW v;\nSELECT 1;\nDROP TABLE t;")],
    )
    fake_model = SimpleNamespace(
        connect=lambda: lambda statement: {
            "DROP VIEW v;": '{"classification": "reversible"}'
        }[statement]
    )
    for _ in range(2):
        labelled_df = advice.classify_with_hosted_model(
            spark, str(tmp_path), str(tmp_path / "out"), fake_model
        )
    assert to_multiset(labelled_df.drop("script_id", "statement")) == to_multiset(
        [(0, "reversible", "model"), (2, "irreversible", "rule")]
    )
    requests_df = spark.read.parquet(
        f"{tmp_path}/out/model_replies", recursiveFileLookup=True
    ).select("statement")
    assert to_multiset(requests_df) == {("DROP VIEW v;",): 1, ("DROP TABLE t;",): 2}


def test_hosted_model_without_token_falls_back_to_rule(spark, tmp_path):
    write_input(
        tmp_path, "change_scripts", [(1, "s", "c", "f", BASE_TIME, "DROP VIEW v;")]
    )
    with settings(
        spark, {URL_SETTING: "https://model.invalid/chat", NAME_SETTING: "small"}
    ):
        labelled_df = advice.classify_with_hosted_model(spark, str(tmp_path))
    assert to_multiset(labelled_df) == to_multiset(
        [(1, 0, "DROP VIEW v;", "irreversible", "rule")]
    )


def test_reversibility_model_outperforms_rule_on_holdout_set(
    spark, sample_dir, tmp_path
):
    rows = advice.learn_reversibility(spark, sample_dir, str(tmp_path)).collect()
    n_model_correct = sum(row.predicted == row.verdict for row in rows)
    n_rule_correct = sum(
        row.statement.upper().startswith("DROP") == (row.verdict == "irreversible")
        for row in rows
    )
    assert (
        len(rows) >= 200
        and n_model_correct >= 0.93 * len(rows)
        and n_model_correct > n_rule_correct
    )

    unseen_examples = {
        "alter table q drop column w": "irreversible",
        "ALTER TABLE q ADD COLUMN w INT COMMENT 'never DROP COLUMN w';": "reversible",
    }
    loaded_model = PipelineModel.load(f"{tmp_path}/reversibility_model")
    predictions_df = predict_reversibility(
        loaded_model, create_df(spark, "statement STRING", *zip(unseen_examples))
    )
    assert (
        dict(predictions_df.select("statement", "predicted").collect())
        == unseen_examples
    )


def test_failure_scores_rank_holdout_runs_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = advice.predict_run_failure(spark, sample_dir).collect()
    _, outcomes = run_duckdb(
        sample_dir,
        """
        SELECT script_id, bool_or(status = 'FAILED') FROM change_scripts JOIN audit_log USING (commit_id)
        WHERE action = 'EXECUTE' AND pushed_at >= '2024-10-01' GROUP BY script_id
        """,
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(outcomes) and all(
        0 <= row.p_failure <= 1 for row in rows
    )
    failed_scores, passed_scores = (
        [row.p_failure for row in rows if row.failed is outcome]
        for outcome in (True, False)
    )
    assert sum(
        (pos > neg) + (pos == neg) / 2 for pos in failed_scores for neg in passed_scores
    ) >= 0.7 * len(failed_scores) * len(passed_scores)

    scripts = read_input(sample_dir, "change_scripts")
    training_commit_ids = {
        script["commit_id"]
        for script in scripts
        if script["pushed_at"] < advice.HOLDOUT_START
    }
    relabelled_audit_rows = (
        row if row["commit_id"] in training_commit_ids else row | {"status": "FAILED"}
        for row in read_input(sample_dir, "audit_log")
    )
    write_input(tmp_path, "change_scripts", (script.values() for script in scripts))
    write_input(tmp_path, "audit_log", (row.values() for row in relabelled_audit_rows))
    rescored = advice.predict_run_failure(spark, str(tmp_path)).drop("failed").collect()
    assert dict(rescored) == pytest.approx(
        {row.script_id: row.p_failure for row in rows}
    )


def test_push_anomaly_detection_uses_per_schema_baseline(spark):
    monday_morning = datetime(2024, 1, 1, 9)
    add_column_sql = "ALTER TABLE t ADD COLUMN c INT;\n"
    pushes = [
        (
            "small",
            monday_morning + timedelta(weeks=week),
            add_column_sql * (2 + week % 3),
        )
        for week in range(150)
    ]
    pushes += [
        (
            "bulk",
            monday_morning + timedelta(weeks=week, hours=-6),
            add_column_sql * (40 + week),
        )
        for week in range(20)
    ]
    anomalies = {
        ("small", monday_morning, add_column_sql * 50): ["SIZE"],
        ("small", monday_morning - timedelta(hours=6), add_column_sql * 3): ["TIMING"],
        ("small", monday_morning, "DROP TABLE t;\n" * 3): ["DESTRUCTIVENESS"],
    }
    scripts = [
        (script_id, schema, "c", "f", pushed_at, sql_text)
        for script_id, (schema, pushed_at, sql_text) in enumerate([*anomalies, *pushes])
    ]
    flagged_df = habits.score_pushes(
        create_df(spark, SCHEMAS["change_scripts"], *scripts)
    ).filter("size(reasons) > 0")
    assert to_multiset(flagged_df.select("script_id", "reasons")) == to_multiset(
        enumerate(anomalies.values())
    )
