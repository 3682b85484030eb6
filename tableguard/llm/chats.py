"""Deduplicate logged conversations and render the most complete version of each as training text.

A service that logs the full history with every request produces many snapshots of one conversation, each a prefix of
the next. A rolling hash identifies every prefix of every conversation. A conversation whose final hash matches a
proper prefix of another is such a snapshot, and an anti-join on the hashes removes it before rendering.

All logic uses Spark SQL expressions. Conversations are split into parts of bounded length and combined through one
summary row per part, so even a very long conversation is distributed across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tableguard.functions.arrays import let, prefix_scan
from tableguard.llm.columns import text_or_empty
from tableguard.plans.once import with_column_once
from tableguard.plans.scratch import Workspace, materialize

UNKNOWN_ROLE = "unknown"
_PART_KEYS = ["conv_id", "part"]
_SORT_COLUMNS = ["unnumbered", "turn", "digest"]
# The two 64-bit halves of a hash.
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between role and text, and after the text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    reply_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Render the conversations in ``turns``, dropping any that are a prefix of a longer one.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their ordered
    roles and texts, ignoring gaps in turn numbers. Among duplicates, the smallest ``conv_id`` is kept. The result has
    ``conv_id``, ``part``, ``n_turns``, the rendered ``text`` and ``reply_spans``, the code point ranges of ``text``
    written by ``template.reply_role``, for use as a loss mask.

    ``part`` is the turn number divided by ``turns_per_part``, so a conversation is usually one row with part 0. A
    longer one spans several rows; concatenate their texts in ``part`` order to reconstruct it. Texts are not escaped.

    Duplicate rows are removed. Distinct rows with the same turn number are all kept, ordered by SHA-256 digest, and
    rows with a null turn number sort last in part 0. A null role becomes ``UNKNOWN_ROLE`` and a null text becomes
    empty. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input gives an empty result.
    """
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    text = text_or_empty()
    turn_no = col("turn")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(
            call_function("div", turn_no.cast("long"), lit(turns_per_part)), lit(0)
        ).alias("part"),
        turn_no.isNull().alias("unnumbered"),
        turn_no.cast("long").alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    with Workspace() as workspace:
        prefixes = workspace.store(
            _compute_prefix_hashes(
                workspace.store(turns.select(*_PART_KEYS, *_SORT_COLUMNS).distinct())
            )
        )
        parts = materialize(
            prefixes.select(*_PART_KEYS)
            .distinct()
            .join(_find_maximal_conversations(prefixes), "conv_id", "left_semi")
        )

    sorted_turns = sort_array(collect_list(struct(*_SORT_COLUMNS, "role", "text")))
    # Repartition once so that the join, deduplication and aggregation share a single shuffle of the texts.
    deduplicated = (
        turns.repartition(*_PART_KEYS)
        .join(parts, _PART_KEYS)
        .dropDuplicates([*_PART_KEYS, *_SORT_COLUMNS])
    )
    grouped = deduplicated.groupBy(*_PART_KEYS).agg(sorted_turns.alias("turns"))
    return with_column_once(
        grouped, "rendered", _render_turns(col("turns"), template)
    ).select(*_PART_KEYS, "rendered.*")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return the hash of the conversation prefix ending at each turn, with an ``is_last`` flag.

    The rolling hash is a cumulative XOR of the hashes of each turn and its position. XOR is associative, so a part
    needs only the turn count and combined hash of the preceding parts.
    """
    conv_window = Window.partitionBy("conv_id")
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(*_SORT_COLUMNS)
    preceding_parts = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )

    part_sizes = turns.groupBy(*_PART_KEYS).count()
    n_before = coalesce(F.sum("count").over(preceding_parts), lit(0))
    n_turns = F.sum("count").over(conv_window)
    indexed = turns.join(
        part_sizes.select(
            *_PART_KEYS, n_before.alias("n_before"), n_turns.alias("n_turns")
        ),
        _PART_KEYS,
    )
    indexed = indexed.withColumn(
        "position", col("n_before") + row_number().over(part_window)
    )
    turn_hashes = indexed.withColumns(
        {half: xxhash64(lit(half), "position", "digest") for half in _HASH_COLUMNS}
    )

    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(
        *(bit_xor(half).alias(half) for half in _HASH_COLUMNS)
    )
    preceding_hashes = (
        coalesce(bit_xor(half).over(preceding_parts), lit(0)).alias(f"{half}_before")
        for half in _HASH_COLUMNS
    )
    rolling_hashes = (
        bit_xor(half).over(part_window).bitwiseXOR(col(f"{half}_before")).alias(half)
        for half in _HASH_COLUMNS
    )
    is_last = (col("position") == col("n_turns")).alias("is_last")
    return turn_hashes.join(
        part_hashes.select(*_PART_KEYS, *preceding_hashes), _PART_KEYS
    ).select(*_PART_KEYS, *rolling_hashes, is_last)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` of each distinct conversation that is not a proper prefix of another.

    Both sides are aggregated before the join, so common prefixes and duplicate conversations do not cause skew.
    """
    final_hashes = (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    return final_hashes.join(
        prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct(),
        _HASH_COLUMNS,
        "left_anti",
    ).select("conv_id")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.before_role), turn.role, lit(template.after_role))
        return concat(header, turn.text, lit(template.after_text))

    def get_reply_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_text)
        span = struct((end - length(turn.text)).alias("start"), end.alias("end"))
        return when(turn.role == template.reply_role, span)

    def build_result(rendered_turns: Column) -> Column:
        turn_ends = prefix_scan(transform(rendered_turns, lambda text: length(text)))
        return struct(
            size(rendered_turns).cast("long").alias("n_turns"),
            array_join(rendered_turns, "").alias("text"),
            array_compact(zip_with(turns, turn_ends, get_reply_span)).alias(
                "reply_spans"
            ),
        )

    return let(transform(turns, render_turn), build_result)
