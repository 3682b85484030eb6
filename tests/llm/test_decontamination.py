import random

import pytest

from tableguard.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    BLANK_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, create_df


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id BIGINT, text STRING", *items)
    )


def assert_equals_brute_force(result_df, rows, items, width=10):
    def validate_and_convert(row):
        hit_positions = {
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        }
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        return row.doc_id, row.n_words, hit_positions, row.item_ids

    assert sorted(map(validate_and_convert, result_df.collect())) == list(
        brute_force.contamination(rows, items, width)
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    item_words = generate_words(1, 25)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:12])),
        (9, " ".join(item_words[:12])),
        (2, "Lone"),
        (3, "two, É"),
    ]
    items += [(None, "three more words"), *enumerate(BLANK_TEXTS, 20)]
    texts = [
        "--".join(item_words[:10]),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18] + ["gap"] + item_words[18:]),
        " ".join(reversed(item_words)),
        "LONE two É lonely two é three more_words two",
        f"{generate_text(2, 100_000)} {' '.join(item_words[5:])}",
        *BLANK_TEXTS,
    ]
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "clean")])
    )
    assert_equals_brute_force(
        find_contamination(docs_df, make_benchmark(spark, items)), rows, items
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS) for row in rows if row[0] not in (0, 4, 5)
    ]
    assert to_multiset(
        drop_contaminated(docs_df, make_benchmark(spark, items))
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize("width", [2, 6])
def test_saturated_filter_and_common_shingles_do_not_affect_results(spark, width):
    rng = random.Random(width)
    rows, items = (
        [
            (n, " ".join(rng.choices("abc", k=rng.randint(4, max_words))))
            for n in range(20)
        ]
        for max_words in (60, 8)
    )
    result_df = find_contamination(
        create_documents_df(spark, rows),
        make_benchmark(spark, items),
        width,
        filter_bytes=8,
    )
    assert_equals_brute_force(result_df, rows, items, width)


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, 0, [], [], False)])
    assert find_contamination(
        create_documents_df(spark, []), make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
