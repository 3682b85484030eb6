"""Apply the queued change scripts for a single schema."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    lower,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from tableguard.functions.statements import is_ambiguous, split_script
from tableguard.operators.audit import EXECUTE, SUCCESS
from tableguard.plans.once import with_column_once
from tableguard.warehouse.apply import (
    AmbiguousScript,
    StatementFailed,
    apply_steps,
    derive_script_id,
)
from tableguard.warehouse.audit import read_audit
from tableguard.warehouse.catalog import Schema
from tableguard.warehouse.ledger import Run
from tableguard.warehouse.runner import SESSION_STATEMENT

log = logging.getLogger(__name__)

_RUN_KEY = ["commit_id", "script_id"]


def apply_scripts(schema: Schema, scripts_df: DataFrame) -> Counter[str]:
    """Apply the schema's rows of ``change_scripts`` in push order. Other schemas require separate runs.

    A single query splits and validates all queued scripts and compares them with the audit table. Already applied
    scripts are never fetched to the driver, and neither they nor refused scripts trigger additional queries.

    A failed or refused script does not block later ones, and calling this again resumes where it left off.
    Returns the counts of ``applied``, ``failed`` and ``refused`` scripts; see the audit table for details.
    """
    queue_df = scripts_df.filter(lower("schema_name") == schema.name.lower())
    n_scripts = queue_df.count()
    pending_df = _find_pending_scripts(queue_df, read_audit(schema)).orderBy(
        "pushed_at", "given_id"
    )
    outcomes = Counter(
        _try_apply_script(schema, script) for script in pending_df.toLocalIterator()
    )
    return outcomes + Counter(applied=n_scripts - outcomes.total())


def _find_pending_scripts(queue_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the scripts that have either ambiguous statements (``doubtful``) or ``steps`` left to execute.

    The steps resume from the first statement that has not succeeded, preceded by any earlier USE, SET and RESET.
    """

    def build_statement_key(statement: Column, seq: Column) -> Column:
        # Use a string key because array_except hashes strings but compares structs pairwise.
        return concat(seq.cast("string"), lit(" "), statement)

    def should_execute(step: Column) -> Column:
        return (step.seq >= col("resume_at")) | step.statement.rlike(
            f"(?U)^{SESSION_STATEMENT.pattern}"
        )

    succeeded_df = audit_df.filter(
        (col("action") == EXECUTE) & (col("status") == SUCCESS)
    )
    applied_keys_df = succeeded_df.groupBy(*_RUN_KEY).agg(
        collect_set(build_statement_key(col("statement"), col("seq"))).alias(
            "successes"
        )
    )
    scripts_df = queue_df.select(
        "commit_id",
        "pushed_at",
        col("script_id").alias("given_id"),
        coalesce("script_id", derive_script_id(col("sql_text"))).alias("script_id"),
        split_script(col("sql_text")).alias("statements"),
    ).join(applied_keys_df, _RUN_KEY, "left")
    unapplied_keys = array_except(
        transform("statements", build_statement_key), coalesce("successes", array())
    )
    scripts_df = with_column_once(
        scripts_df,
        "resume_at",
        substring_index(get(unapplied_keys, 0), " ", 1).cast("int"),
    )
    scripts_df = with_column_once(
        scripts_df, "doubtful", F.filter("statements", is_ambiguous)
    )
    all_steps = transform(
        "statements",
        lambda text, seq: struct(seq.alias("seq"), text.alias("statement")),
    )
    is_refused = size("doubtful") > 0
    return scripts_df.filter(is_refused | col("resume_at").isNotNull()).select(
        *_RUN_KEY,
        "pushed_at",
        "given_id",
        "doubtful",
        when(~is_refused, F.filter(all_steps, should_execute)).alias("steps"),
    )


def _try_apply_script(schema: Schema, script: Row) -> str:
    try:
        if script.doubtful:
            raise AmbiguousScript(script.doubtful)
        list(
            apply_steps(
                schema,
                list(map(tuple, script.steps)),
                Run(script.commit_id, script.script_id),
            )
        )
    except (AmbiguousScript, StatementFailed) as error:
        log.warning("Script %s in %s: %s", script.script_id, schema.name, error)
        return "refused" if isinstance(error, AmbiguousScript) else "failed"
    return "applied"
