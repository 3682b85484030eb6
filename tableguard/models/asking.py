"""Classify DDL by calling a pluggable model on the executors, with a rule-based fallback."""

import logging
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from tableguard.operators.labels import apply_verdicts, reply_label
from tableguard.plans.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

Model = Callable[[str], str | None]
ModelFactory = Callable[[], Model]


def query_model(
    statements: DataFrame, model_factory: ModelFactory, n_tasks: int | None = None
) -> DataFrame:
    """Return the model's ``reply_text`` for each distinct ``statement``, or null if the call or initialisation fails.

    ``model_factory`` runs once per task and returns a function from a statement to a raw reply. ``n_tasks`` limits
    concurrent calls. Every evaluation of the result calls the model again, so materialise it before reuse.
    """

    @pandas_udf("string")
    def fetch_replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _init_model(model_factory)
        for batch in batches:
            yield pd.Series(
                [_call_model(model, statement) for statement in batch], dtype=object
            )

    # Calls are slow and statements are small, so the partition count must not be based on data size.
    n_tasks = n_tasks or statements.sparkSession.sparkContext.defaultParallelism
    distinct_statements = statements.select("statement").distinct().repartition(n_tasks)
    return distinct_statements.withColumn(
        "reply_text", fetch_replies.asNondeterministic()("statement")
    )


def fetch_model_verdicts(
    statements: DataFrame, model_factory: ModelFactory, n_tasks: int | None = None
) -> DataFrame:
    """Return a ``verdict`` per distinct statement. Replies are materialised so that retries cannot change them."""
    replies = materialize(query_model(statements, model_factory, n_tasks))
    return replies.withColumn("verdict", reply_label(col("reply_text")))


def classify_with_model(
    ddls: DataFrame, model_factory: ModelFactory, n_tasks: int | None = None
) -> DataFrame:
    """Label ``ddls`` with the model, falling back to the rule if the model fails or returns no valid label."""
    return apply_verdicts(ddls, fetch_model_verdicts(ddls, model_factory, n_tasks))


def _init_model(model_factory: ModelFactory) -> Model:
    try:
        return model_factory()
    except Exception as error:
        log.warning("The model could not be set up, so the rule decides: %s", error)
        return lambda statement: None


def _call_model(model: Model, statement: str) -> str | None:
    try:
        reply = model(statement)
    except Exception as error:
        log.info("A call to the model failed: %s", error)
        return None
    # Arrow rejects lone surrogates, and one such reply would fail the whole batch.
    return reply.encode(errors="replace").decode() if isinstance(reply, str) else None
