"""Tests for chat formatting. All conversations in this file are synthetic."""

import random
import re

import pytest

from tableguard.llm import queries
from tableguard.llm.chats import ChatTemplate, format_chats
from tests.llm import brute_force
from tests.llm.texts import with_conflicting_columns
from tests.support import to_multiset, create_df, read_input

PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", *rows)
    )


def assert_equals_brute_force(formatted_df, rows):
    texts, replies = {}, {}
    for row in sorted(formatted_df.collect()):
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
        replies.setdefault(row.conv_id, []).extend(
            row.text[start:end] for start, end in row.reply_spans
        )
    expected = brute_force.maximal_conversations(rows).items()
    assert texts == {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        for conv_id, messages in expected
    }
    assert replies == {
        conv_id: [text for role, text in messages if role == "assistant"]
        for conv_id, messages in expected
    }


@pytest.mark.parametrize("turns_per_part", [4, 10_000])
def test_deduplicates_prefixes_regardless_of_turn_numbers_and_part_size(
    spark, turns_per_part
):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[position % 2],
            rng.choice(["yes", "yes", "yes", "nö😀"]),
        )
        for conv_id in range(150)
        for position, turn in enumerate(
            sorted(rng.sample(range(-6, 14), rng.randint(1, 9)))
        )
    ]
    assert 10 < len(brute_force.maximal_conversations(rows)) < 100
    assert_equals_brute_force(
        format_chats(table(spark, rows + rows[::7]), turns_per_part=turns_per_part),
        rows,
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "no id"),
    ]
    rows += [(3, 0, "a", "bc"), (4, 0, "ab", "c")]
    assert to_multiset(format_chats(table(spark, rows), PLAIN_TEMPLATE)) == to_multiset(
        [
            (1, 0, 2, "<unknown>;<user>last;", []),
            (2, 0, 1, f"<assistant>{long_text};", [(11, 1_000_011)]),
            (3, 0, 1, "<a>bc;", []),
            (4, 0, 1, "<ab>c;", []),
        ]
    )
    assert format_chats(table(spark, [])).isEmpty()


def test_orders_tied_turns_consistently_across_conversations(spark):
    rows = [
        (7, 0, "user", "p"),
        (7, 0, "user", "q"),
        (6, 3, "user", "q"),
        (6, 3, "user", "p"),
    ]
    assert to_multiset(
        format_chats(table(spark, rows), PLAIN_TEMPLATE).select("conv_id", "n_turns")
    ) == to_multiset([(6, 2)])


def test_sample_data_matches_brute_force(spark, sample_dir):
    formatted_df = queries.chat_formatting(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        formatted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_equals_brute_force(
        formatted_df,
        [tuple(row.values()) for row in read_input(sample_dir, "conversations")],
    )
