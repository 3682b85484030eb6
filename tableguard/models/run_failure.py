"""Predict the probability that a script fails during execution, based on historical runs."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode_outer, product, when

from tableguard.functions.skeleton import extract_skeleton, extract_skeleton_ngrams
from tableguard.functions.statements import split_script
from tableguard.models import term_classifier
from tableguard.operators.audit import EXECUTE, FAILED
from tableguard.plans.joins import skew_join


def get_commit_outcomes(audit_log: DataFrame) -> DataFrame:
    """Return each executed commit and whether any statement ``failed``, even if a retry later succeeded."""
    attempts = audit_log.filter(col("action") == EXECUTE)
    return attempts.groupBy("commit_id").agg(
        bool_or(col("status") == FAILED).alias("failed")
    )


def train_run_failure(scripts: DataFrame, audit_log: DataFrame) -> PipelineModel:
    """Train a per-statement failure classifier on the audit rows for the commits in ``scripts``.

    The log records which statement failed, which is far more informative than a run-level label.
    """
    commits = scripts.select("commit_id").distinct()
    examples = (
        skew_join(
            audit_log.filter(col("action") == EXECUTE),
            commits,
            ["commit_id"],
            "left_semi",
        )
        .groupBy("commit_id", "statement")
        .agg(bool_or(col("status") == FAILED).alias("label"))
        .groupBy(extract_skeleton(col("statement")).alias("form"), "label")
        .agg(count("*").alias("weight"))
    )
    return term_classifier.train(
        examples.withColumn("terms", extract_skeleton_ngrams(col("form"))),
        regularization=0.01,
    )


def predict_failure(model: PipelineModel, scripts: DataFrame) -> DataFrame:
    """Replace ``sql_text`` with ``p_failure``, the probability that at least one statement in the script fails."""
    group_columns = [name for name in scripts.columns if name != "sql_text"]
    statements = scripts.select(
        *group_columns, explode_outer(split_script(col("sql_text"))).alias("statement")
    )
    features = statements.withColumn(
        "terms", extract_skeleton_ngrams(extract_skeleton(col("statement")))
    )
    scored = term_classifier.score(model, features, "p")
    p_success = product(when(col("statement").isNotNull(), 1 - col("p")).otherwise(1.0))
    return scored.groupBy(*group_columns).agg((1 - p_success).alias("p_failure"))
