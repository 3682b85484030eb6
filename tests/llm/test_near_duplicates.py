import pytest

from tableguard.llm import linking
from tableguard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    BLANK_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_words(1, 40)
    long_text = generate_text(2, 100_000)
    texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[:25]),
        " ".join(words[:15]),
        "Two  WORDS",
        "two\twords\n",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 3, 500),
        *BLANK_TEXTS,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "two words")]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)),
        shingle_words=3,
        threshold=0.85,
    )
    # Sharing 17 of 20 shingles is exactly at the threshold. Documents 1 and 2 are connected only through document 0.
    assert to_multiset(result_df.drop("kept")) == to_multiset(
        [
            (0, 20, 0),
            (1, 17, 0),
            (2, 23, 0),
            (3, 13, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
        ]
        + [(8, 99_998, 8), (9, 99_998, 8), (10, 0, 10), (11, 0, 11), (12, 0, 12)]
    )


@pytest.mark.parametrize("block_bytes, is_refined", [(10_000, True), (60_000, False)])
def test_large_candidate_groups_near_threshold_have_no_false_negatives(
    spark, monkeypatch, block_bytes, is_refined
):
    passage = generate_text(4, 100)
    original = generate_text(5, 60)
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + n, 1 + n % 40)}" for n in range(120)
    ]
    # The original is not in the input, and its variants match each other only when their edits are close together.
    variants = [replace_random_words(original, n, 1) for n in range(150)]
    rows = list(enumerate(shared_prefix_texts + variants))
    refine_calls = []
    original_refine = linking._rare_shingle_lists
    monkeypatch.setattr(linking, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(
        linking,
        "_rare_shingle_lists",
        lambda *args: refine_calls.append(True) or original_refine(*args),
    )
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, rows), 3, 0.85)
    ) == to_multiset(brute_force.near_duplicates(rows, 3, 0.85))
    assert any(refine_calls) == is_refined


def test_large_cluster_needs_one_comparison_per_member(spark, monkeypatch):
    original = generate_text(6, 200)
    rows = list(
        enumerate(
            [replace_random_words(original, n, 1) for n in range(1500)]
            + [original] * 1500
        )
    )
    comparison_counts = []
    original_confirm = linking._confirm
    monkeypatch.setattr(
        linking,
        "_confirm",
        lambda *args: comparison_counts.append(args[0].count())
        or original_confirm(*args),
    )
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows + rows[:1]))
    )
    assert (
        to_multiset(deduped_df) == to_multiset([(*rows[0], *CONFLICTING_COLUMNS)])
        and sum(comparison_counts) <= 1600
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"sketch_size": 4}]
)
def test_rejects_options_that_would_miss_matches(spark, options):
    with pytest.raises(ValueError):
        find_near_duplicates(create_documents_df(spark, []), **options)
