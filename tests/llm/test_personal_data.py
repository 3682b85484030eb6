"""All addresses and numbers in this file are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.llm import queries
from tableguard.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    BLANK_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    *"@.-+_() 0é😀",
    *"a b.c 25 256 1.2.3.4 4111111111111111 +1555 5550100".split(),
    " dot ",
    " one ",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    unobfuscated_spans = [span[:3] for span in find_spans(text) if not span.disguised]
    assert unobfuscated_spans == brute_force.spans(
        text, brute_force.PERSONAL_DATA_DETECTORS
    )


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo dot doe AT mail DOT example dot org"),
        ("email", "jo(at)example.org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jо＠еxample.оrg"),
        ("email", "j\u200bo\u200b@exam\u00adple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("card", "four one one one 1111 １１１１ one-one-one-one"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "five five five, zero one zero 0199"),
        ("phone", "+49 (٣٠) fünf fünf fünf 0100–2①"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = f"😀 ﬁve two\u200b [at] words: {disguise}; and one more"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Look at example.org for one or two of the dot com firms.",
        "the server at 192.0.2.17 or write at jo.doe@example.org",
        "order 1234567890 six times, or ask jo@example.org at example.com",
        "call +1 (555) 010-0199 one more time",
    ],
)
def test_ordinary_words_are_not_flagged_as_obfuscation(text):
    assert not any(span.disguised for span in find_spans(text))


def test_partially_obfuscated_email_also_reports_unobfuscated_span():
    assert find_spans("jоhn@example.org") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " @" * 50_000
    texts = [
        *BLANK_TEXTS,
        f"{long_text} jo@example.org",
        "jo@192.0.2.1 or jo (at) example (dot) org.",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(texts), (4, texts[4]), (None, "192.0.2.1")]
        )
    )
    mixed_spans = [
        ("email", 0, 12, False),
        ("ip", 3, 12, False),
        ("email", 16, 41, True),
    ]
    assert to_multiset(
        find_personal_data(docs_df).select("doc_id", "personal_data")
    ) == to_multiset(
        [
            (0, []),
            (1, []),
            (2, []),
            (3, [("email", len(long_text) + 1, len(texts[3]), False)]),
            (4, mixed_spans),
            (4, mixed_spans),
        ]
        + [(None, [("ip", 0, 9, False)])]
    )
    redacted_texts = [
        *BLANK_TEXTS,
        f"{long_text} <EMAIL>",
        "<EMAIL> or <EMAIL>.",
        "<EMAIL> or <EMAIL>.",
        "<IP>",
    ]
    assert to_multiset(redact_personal_data(docs_df).drop("doc_id")) == to_multiset(
        (text, *CONFLICTING_COLUMNS) for text in redacted_texts
    )
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()


def test_sample_spans_match_brute_force(spark, sample_dir, sample_docs):
    expected = [
        brute_force.span_report(*row, brute_force.PERSONAL_DATA_DETECTORS)
        for row in sample_docs
    ]
    assert to_multiset(
        queries.personal_data_spans(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)
