"""Train a classifier on LLM verdicts, so that statements can be labelled without calling the LLM."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tableguard.functions.skeleton import extract_skeleton, extract_skeleton_ngrams
from tableguard.functions.statements import IRREVERSIBLE, REVERSIBLE
from tableguard.models import term_classifier


def train_reversibility(verdicts: DataFrame) -> PipelineModel:
    """Train on ``statement`` and ``verdict`` rows, aggregated into one weighted example per skeleton and label."""
    label = (col("verdict") == IRREVERSIBLE).alias("label")
    by_skeleton = verdicts.groupBy(
        extract_skeleton(col("statement")).alias("form"), label
    )
    examples = by_skeleton.agg(count("*").alias("weight")).withColumn(
        "terms", extract_skeleton_ngrams(col("form"))
    )
    return term_classifier.train(examples, regularization=0.01)


def predict_reversibility(model: PipelineModel, statements: DataFrame) -> DataFrame:
    """Add ``p_irreversible`` and the ``predicted`` label to ``statements``."""
    features = statements.withColumn(
        "terms", extract_skeleton_ngrams(extract_skeleton(col("statement")))
    )
    predicted = when(col("p_irreversible") >= 0.5, IRREVERSIBLE).otherwise(REVERSIBLE)
    return term_classifier.score(model, features, "p_irreversible").withColumn(
        "predicted", predicted
    )
