"""Logistic regression on hashed term frequencies, shared by both ML models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tableguard.plans.scratch import materialize
from tableguard.sources.literal import create_literal_df

_N_FEATURES = 2**13


def train(training_df: DataFrame, regularization: float) -> PipelineModel:
    """Fit a classifier on the columns ``terms`` (an array of strings), ``label`` (boolean) and ``weight``."""
    # Add one empty example per class so that fitting still works when the training data is empty or single-class.
    placeholder_df = create_literal_df(
        training_df.sparkSession,
        "terms ARRAY<STRING>, label DOUBLE, weight DOUBLE",
        [{"terms": [], "label": label, "weight": 1.0} for label in (0.0, 1.0)],
    )
    df = materialize(
        training_df.selectExpr(
            "terms", "double(label) AS label", "double(weight) AS weight"
        ).union(placeholder_df)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=regularization, maxIter=50, tol=1e-3
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(df)


def score(model: PipelineModel, df: DataFrame, output_column: str) -> DataFrame:
    """Score ``df``, replacing its ``terms`` column with the positive-class probability in ``output_column``."""
    passthrough_columns = [name for name in df.columns if name != "terms"]
    return model.transform(df).select(
        *passthrough_columns, vector_to_array("probability")[1].alias(output_column)
    )
