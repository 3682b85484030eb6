"""Classify DDL as reversible or irreversible from model replies, with a rule-based fallback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    max_by,
    size,
    struct,
    transform,
    when,
)

from tableguard.functions.aggregates import collect_ordered_list
from tableguard.functions.statements import IRREVERSIBLE, REVERSIBLE, rule_label
from tableguard.functions.strict_json import parse_object, string_member
from tableguard.functions.text import leading_words, strip
from tableguard.plans.joins import skew_join
from tableguard.sources.changesets import explode_changesets

BY_MODEL, BY_RULE = "model", "rule"


def reply_label(reply: Column) -> Column:
    """Extract a raw reply's label, or null unless it is a single strict JSON object with a valid ``classification``."""
    parsed_label = lower(
        strip(string_member(parse_object(reply, "classification"), "classification"))
    )
    return get(array_intersect(array(parsed_label), lit([REVERSIBLE, IRREVERSIBLE])), 0)


def model_verdicts(replies: DataFrame) -> DataFrame:
    """Return reply counts, the first request time and the latest valid label (``verdict``) for each statement."""
    label = col("label")
    return (
        replies.withColumn("label", reply_label(col("reply_text")))
        .groupBy("statement")
        .agg(
            count("*").alias("n_replies"),
            count(label).alias("n_usable"),
            count_if(label == IRREVERSIBLE).alias("n_irreversible"),
            max_by(
                label, when(label.isNotNull(), struct("asked_at", "reply_id"))
            ).alias("verdict"),
            F.min("asked_at").alias("first_asked_at"),
        )
    )


def apply_verdicts(ddls: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Set ``classification`` to the model verdict or the rule-based fallback, recording which in ``label_source``."""
    valid_verdicts = verdicts.select("statement", "verdict").filter(
        col("verdict").isNotNull()
    )
    return (
        skew_join(ddls, valid_verdicts, ["statement"])
        .withColumns(
            {
                "classification": coalesce("verdict", rule_label(col("ddl_type"))),
                "label_source": when(col("verdict").isNull(), BY_RULE).otherwise(
                    BY_MODEL
                ),
            }
        )
        .drop("verdict")
    )


def collect_labelled_ddls(position: Column) -> Column:
    """Aggregate a script's or file's labelled statements into a change set ``ddls`` array, ordered by ``position``."""
    return collect_ordered_list(
        struct(
            "statement", col("ddl_type").alias("type"), "classification", "label_source"
        ),
        position,
    )


def label_changesets(changesets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Label every statement in each change set and add ``needs_approval``, which is null if there is no DDL."""
    labelled_df = (
        apply_verdicts(explode_changesets(changesets), verdicts)
        .groupBy("file_id")
        .agg(
            collect_labelled_ddls(col("pos")).alias("ddls"),
            bool_or(col("classification") == IRREVERSIBLE).alias("needs_approval"),
        )
    )
    return (
        changesets.drop("ddls")
        .join(labelled_df, "file_id", "left")
        .withColumn("ddls", coalesce("ddls", array()))
    )


def label_changesets_by_rule(changesets: DataFrame) -> DataFrame:
    """Apply rule-based labels only. Equivalent to :func:`label_changesets` with no verdicts, but avoids the joins."""
    ddls = transform(
        "ddls",
        lambda ddl: ddl.withField("classification", rule_label(ddl["type"])).withField(
            "label_source", lit(BY_RULE)
        ),
    )
    needs_approval = when(
        size("ddls") > 0, array_contains("ddls.classification", IRREVERSIBLE)
    )
    return changesets.withColumn("ddls", ddls).withColumn(
        "needs_approval", needs_approval
    )


def model_rule_disagreement(verdicts: DataFrame) -> DataFrame:
    """Count how often the model is stricter than the rule, more lenient, or inconsistent, per statement type."""
    verdict = col("verdict")
    rule_verdict = rule_label(get("words", 0))
    return (
        verdicts.filter(verdict.isNotNull())
        .withColumn("words", leading_words(col("statement"), 2))
        .groupBy(array_join("words", " ").alias("kind"))
        .agg(
            count("*").alias("n_statements"),
            count_if((verdict == IRREVERSIBLE) & (rule_verdict == REVERSIBLE)).alias(
                "n_stricter"
            ),
            count_if((verdict == REVERSIBLE) & (rule_verdict == IRREVERSIBLE)).alias(
                "n_laxer"
            ),
            count_if(col("n_irreversible").between(1, col("n_usable") - 1)).alias(
                "n_unstable"
            ),
        )
    )
