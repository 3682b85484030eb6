"""All keys, tokens and passwords in this file are synthetic test data."""

import random

from tableguard.llm import queries
from tableguard.llm.randomness import ENCODINGS, run_battery
from tableguard.llm.secret_scan import find_secrets
from tests.llm import brute_force
from tests.llm.texts import BLANK_TEXTS, create_documents_df, with_conflicting_columns
from tests.support import to_multiset, evaluate_expression

NON_RANDOM_TOKENS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean2",
    "get_user_account_balance_by_id",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "/usr/share/documentation/readme",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "aB3" * 12,
    "-" * 40,
    "123e4567-e89b-12d3-a456-426614174000",
]


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding][0], k=length))


def spans_by_id(secrets_df):
    return {
        row.doc_id: [span[:3] for span in row.secrets] for row in secrets_df.collect()
    }


def test_pattern_based_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *":= \"'😀é\n",
        "token",
        "Api_Key",
        "ſecret",
        "abc",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "token: ",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    detected_spans = spans_by_id(find_secrets(create_documents_df(spark, rows)))
    pattern_spans = {
        doc_id: [span for span in spans if span[0] != "random"]
        for doc_id, spans in detected_spans.items()
    }
    assert pattern_spans == {
        doc_id: brute_force.spans(text, brute_force.SECRET_DETECTORS)
        for doc_id, text in rows
    }
    assert {span[0] for spans in pattern_spans.values() for span in spans} == set(
        brute_force.SECRET_DETECTORS
    )


def test_detects_random_tokens_and_ignores_non_random_tokens(spark):
    keys = [
        random_token(seed, encoding, 20 + seed)
        for seed in range(60)
        for encoding in ENCODINGS
        if encoding != "hex"
    ]
    detected_spans = spans_by_id(
        find_secrets(
            create_documents_df(
                spark, enumerate(f"é {token}." for token in NON_RANDOM_TOKENS + keys)
            )
        )
    )
    assert [
        token
        for doc_id, token in enumerate(NON_RANDOM_TOKENS)
        if detected_spans[doc_id]
    ] == []
    n_detected = sum(
        detected_spans[doc_id] == [("random", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys, len(NON_RANDOM_TOKENS))
    )
    assert n_detected >= 0.98 * len(keys)


def test_detects_span_and_encoding_of_key_with_prefix_or_path(spark):
    key_formats = [
        ("key-", "upper_hex", 32, ""),
        ("otp-", "base32", 32, ""),
        ("key_", "base36", 32, ""),
        ("com/api/webhooks/incoming/", "base62", 24, "/messages"),
    ]
    keys = [
        (prefix, random_token(seed, encoding, length), suffix, encoding)
        for prefix, encoding, length, suffix in key_formats
        for seed in range(100)
    ]
    first_key, second_key = (random_token(seed, "upper_hex", 20) for seed in (1, 2))
    expected_by_text = {
        f"{first_key}/between/{second_key}_{second_key[1:]}": [
            ("random", 0, 20),
            ("random", 29, 49),
        ],
        f"key-{random_token(1, 'hex', 32)}": [("hex", 4, 36)],
        "-".join(random_token(seed, "base62", 24) for seed in (1, 2)): [
            ("random", 0, 49)
        ],
        **{f"docs/{token}_index": [] for token in NON_RANDOM_TOKENS},
    }
    texts = [
        *expected_by_text,
        *(f"😀 {prefix}{key}{suffix}." for prefix, key, suffix, _ in keys),
    ]
    detected_spans = {
        row.doc_id: row.secrets
        for row in find_secrets(create_documents_df(spark, enumerate(texts))).collect()
    }
    assert {
        text: [span[:3] for span in detected_spans[doc_id]]
        for doc_id, text in enumerate(expected_by_text)
    } == expected_by_text
    n_detected = sum(
        [span[:4] for span in detected_spans[doc_id]]
        == [("random", 2 + len(prefix), 2 + len(prefix + key), encoding)]
        for doc_id, (prefix, key, _, encoding) in enumerate(keys, len(expected_by_text))
    )
    assert n_detected >= 0.98 * len(keys)


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    for encoding in ("hex", "base32", "base62"):
        results = evaluate_expression(
            spark,
            run_battery,
            [random_token(seed, encoding, 64) for seed in range(400)],
        )
        assert {result.encoding for result in results} == {encoding}
        for field in ("uniformity", "balance", "runs", "correlation", "p_value"):
            p_values = sorted(result[field] for result in results)
            assert p_values[20] > 0.01 and 0.35 < p_values[200] < 0.65


def test_find_secrets_handles_edge_cases(spark):
    blob = random_token(1, "base64", 200_000)
    key = random_token(2, "base62", 32)
    texts = [*BLANK_TEXTS, blob, f"secret={key}", f"{'ab' * 12} " * 5000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (4, texts[4]), (None, texts[4])])
    )
    secrets_df = find_secrets(docs_df)
    assert secrets_df.count() == 8 and spans_by_id(secrets_df) == {
        **dict.fromkeys(range(3), []),
        3: [("random", 0, 200_000)],
        **dict.fromkeys([4, None], [("assign", 0, 39)]),
        5: [("hex", 25 * i, 25 * i + 24) for i in range(5000)],
    }
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_sample_spans_match_brute_force(spark, sample_dir, sample_docs):
    expected = [
        brute_force.span_report(*row, brute_force.SECRET_DETECTORS)
        for row in sample_docs
    ]
    assert to_multiset(
        queries.secret_spans(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)
