"""Jobs that query or train models to support the release review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, xxhash64

from tableguard.functions.times import timestamp_literal
from tableguard.models import habits, reversibility, run_failure
from tableguard.models.asking import query_model
from tableguard.models.hosted import HostedModel
from tableguard.operators.labels import BY_RULE, apply_verdicts, model_verdicts
from tableguard.operators.statements import detect_ddl, split_statements
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import materialize
from tableguard.sources.batches import BatchLog
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import SCHEMAS, Inputs
from tableguard.warehouse.catalog import utc_now

HOLDOUT_START = datetime(2024, 10, 1)


def classify_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: HostedModel | None = None,
) -> DataFrame:
    """Classify all DDL statements with a hosted LLM, falling back to rule-based labels.

    ``model`` defaults to the one configured in the session. Replies are cached in ``model_replies`` in the output
    directory. To save cost, statements with a usable reply there, or in the input table of the same name, are not
    sent again. Without a model, only the cached replies and the rule are used.
    """
    inputs = Inputs(spark, data_dir)
    model = model or HostedModel.from_settings(spark)
    reply_log = BatchLog(
        spark,
        OutputStore(spark, output_dir).path("model_replies"),
        SCHEMAS["model_replies"],
    )
    ddls = detect_ddl(
        split_statements(inputs["change_scripts"].select("script_id", "sql_text"))
    )

    def label_statements() -> DataFrame:
        replies = (
            reply_log.read().unionByName(inputs["model_replies"])
            if "model_replies" in inputs
            else reply_log.read()
        )
        return apply_verdicts(ddls, model_verdicts(replies))

    if model is not None:
        replies = query_model(
            label_statements().filter(col("label_source") == BY_RULE), model.connect
        )
        timestamped = replies.withColumn("asked_at", timestamp_literal(utc_now()))
        reply_log.append(
            reply_log.next_batch_id(),
            timestamped.withColumn("reply_id", xxhash64("statement", "asked_at")),
        )
    return label_statements().select(
        "script_id", "seq", "statement", "classification", "label_source"
    )


def learn_reversibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a reversibility classifier on the LLM verdicts, then label the holdout set.

    Statements first queried on or after ``held_out_from`` form the holdout set.
    """
    verdicts = materialize(
        model_verdicts(Inputs(spark, data_dir)["model_replies"]).dropna(
            subset="verdict"
        )
    )
    is_held_out = col("first_asked_at") >= timestamp_literal(held_out_from)
    model = reversibility.train_reversibility(verdicts.filter(~is_held_out))
    model.write().overwrite().save(
        OutputStore(spark, output_dir).claim("reversibility_model")
    )
    return reversibility.predict_reversibility(
        model, verdicts.filter(is_held_out).select("statement", "verdict")
    )


def predict_run_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a failure model on the runs pushed before ``held_out_from``, then score the holdout runs."""
    inputs = Inputs(spark, data_dir)
    scripts = inputs["change_scripts"]
    is_held_out = col("pushed_at") >= timestamp_literal(held_out_from)
    model = run_failure.train_run_failure(
        scripts.filter(~is_held_out), inputs["audit_log"]
    )
    model.write().overwrite().save(
        OutputStore(spark, output_dir).claim("run_failure_model")
    )
    runs = skew_join(
        scripts.filter(is_held_out),
        run_failure.get_commit_outcomes(inputs["audit_log"]),
        ["commit_id"],
        "inner",
    )
    return run_failure.predict_failure(
        model, runs.select("script_id", "failed", "sql_text")
    )


def unusual_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pushes that are anomalous for their schema, with their author and run outcome, if any."""
    inputs = Inputs(spark, data_dir)
    flagged = habits.score_pushes(inputs["change_scripts"]).filter(size("reasons") > 0)
    with_authors = skew_join(
        flagged, inputs["git_commits"].select("commit_id", "author"), ["commit_id"]
    )
    return skew_join(
        with_authors,
        run_failure.get_commit_outcomes(inputs["audit_log"]),
        ["commit_id"],
    )
