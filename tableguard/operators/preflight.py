"""Preflight checks that find statements that would fail, before a script is executed.

A table that appears in no listing or audited change has unknown existence and is not assumed present or missing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    length,
    lit,
    lower,
    map_zip_with,
    nvl,
    stack,
    struct,
    substr,
    try_element_at,
    when,
)

from tableguard.functions import statements as stmt
from tableguard.functions.aggregates import collect_ordered_list
from tableguard.functions.arrays import let
from tableguard.functions.text import keyword_pattern
from tableguard.operators.history import TABLE_KEY
from tableguard.operators.inventory import get_listings
from tableguard.plans.joins import flag_matches
from tableguard.plans.timeline import Timeline, preceding

UNKNOWN_VERB = "UNKNOWN_VERB"
TABLE_EXISTS = "TABLE_EXISTS"
TABLE_GONE = "TABLE_GONE"

# Valid leading keywords for a statement in a change script.
_VERBS = """
    CREATE ALTER DROP TRUNCATE INSERT UPDATE DELETE MERGE SELECT SET USE GRANT REVOKE COMMENT ANALYZE OPTIMIZE
""".split()
_PROBLEMS_TYPE = "ARRAY<STRUCT<seq: BIGINT, problem: STRING, table_name: STRING>>"
_EVENT_ORDER = Timeline(
    TABLE_KEY, "logged_at", ["is_restore", "commit_id", "statement", "is_present"]
)


def build_presence_events(changes: DataFrame, restores: DataFrame) -> DataFrame:
    """Build timestamped table existence events from audited ``changes`` and the ``restores`` required by reverts."""
    exists_after = (col("operation") != "DROP") & col("renamed_to").isNull()
    presence = stack(lit(2), "table_name", exists_after, "renamed_to", lit(True)).alias(
        "table_name", "is_present"
    )
    audited = changes.select(
        "schema_name", "logged_at", "commit_id", "statement", presence
    ).dropna(subset="table_name")
    restored = restores.selectExpr(
        *TABLE_KEY,
        "committed_at AS logged_at",
        "true AS is_present",
        "true AS is_restore",
    )
    events = audited.withColumn("is_restore", lit(False)).unionByName(
        restored, allowMissingColumns=True
    )
    return events.withColumn("table_name", _strip_own_schema(col("table_name")))


def find_problems(
    statements: DataFrame, initial_tables: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the ``problem`` and ``table_name`` of each invalid statement. ``stops_run`` flags the first per script.

    Each script is validated against ``initial_tables``, updated with the ``events`` that precede its push.
    """
    statement = col("statement")
    unrecognized = statements.filter(
        ~statement.startswith("/*") & ~stmt.statement_type(statement).isin(_VERBS)
    )
    problems = _find_table_conflicts(statements, initial_tables, events).unionByName(
        unrecognized.select("script_id", "seq", lit(UNKNOWN_VERB).alias("problem")),
        allowMissingColumns=True,
    )
    return problems.withColumn(
        "stops_run", col("seq") == F.min("seq").over(Window.partitionBy("script_id"))
    )


def _find_table_conflicts(
    statements: DataFrame, initial_tables: DataFrame, events: DataFrame
) -> DataFrame:
    statement = col("statement")
    name_pattern = stmt.NAME_BEFORE_LIST
    change = stmt.parse_table_change(statement)
    steps = statements.filter(stmt.is_table_change(statement)).select(
        "script_id",
        "seq",
        "pushed_at",
        lower("schema_name").alias("schema_name"),
        _strip_own_schema(change["table_name"]).alias("table_name"),
        _strip_own_schema(change["renamed_to"]).alias("renamed_to"),
        (change["operation"] == "DROP").alias("drops"),
        statement.rlike(
            keyword_pattern(f"^CREATE TABLE (?!IF NOT EXISTS {name_pattern})")
        ).alias("needs_absent"),
        statement.rlike(
            keyword_pattern(
                f"^(?:ALTER|TRUNCATE|DROP) TABLE (?!IF EXISTS {name_pattern})"
            )
        ).alias("needs_present"),
    )
    initial_listings = get_listings(initial_tables).withColumn(
        "table_name", _strip_own_schema(col("table_name"))
    )
    steps_with_presence = _EVENT_ORDER.as_of(
        steps, "pushed_at", events, was_present=preceding(col("is_present"))
    )
    exists_at_push = coalesce("was_present", when(col("was_listed"), True)).alias(
        "at_push"
    )
    step = struct(
        "seq",
        "table_name",
        "renamed_to",
        "drops",
        "needs_absent",
        "needs_present",
        exists_at_push,
    )
    return (
        flag_matches(steps_with_presence, initial_listings, TABLE_KEY, "was_listed")
        .groupBy("script_id")
        .agg(collect_ordered_list(step, col("seq")).alias("steps"))
        .select("script_id", inline(_validate_steps(col("steps"))))
    )


def _validate_steps(steps: Column) -> Column:
    """Validate a script's steps in order and return the problems. An invalid step does not affect later steps."""

    def apply_step(state: Column, step: Column) -> Column:
        exists = coalesce(try_element_at(state.tables, step.table_name), step.at_push)
        problem = when(step.needs_absent & exists, TABLE_EXISTS).when(
            step.needs_present & ~exists, TABLE_GONE
        )
        rename_updates = create_map(
            step.table_name, lit(False), step.renamed_to, lit(True)
        )
        updates = when(step.renamed_to != step.table_name, rename_updates).otherwise(
            create_map(step.table_name, ~step.drops)
        )
        next_state = state.withField(
            "tables",
            map_zip_with(updates, state.tables, lambda _, new, old: nvl(new, old)),
        )

        def record_problem(code: Column) -> Column:
            entry = struct(
                step.seq.alias("seq"),
                code.alias("problem"),
                step.table_name.alias("table_name"),
            )
            return state.withField("problems", array_append(state.problems, entry))

        return let(
            problem,
            lambda code: when(code.isNull(), next_state).otherwise(
                record_problem(code)
            ),
        )

    initial_state = struct(create_map(), array()).cast(
        f"STRUCT<tables: MAP<STRING, BOOLEAN>, problems: {_PROBLEMS_TYPE}>"
    )
    return aggregate(steps, initial_state, apply_step).problems


def _strip_own_schema(name: Column) -> Column:
    """Strip the schema qualifier from ``name`` if it matches the row's ``schema_name``."""
    qualifier = concat(lower("schema_name"), lit("."))
    return when(
        name.startswith(qualifier), substr(name, length(qualifier) + 1)
    ).otherwise(name)
