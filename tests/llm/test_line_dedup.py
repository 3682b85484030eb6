import random

import pyarrow as pa
import pytest

from tableguard.llm import line_dedup, queries
from tableguard.llm.line_dedup import dedup_lines
from tableguard.llm.line_signatures import LshBanding, compute_band_keys
from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    BLANK_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_near_duplicate_line_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 30)
    rng = random.Random(1)
    originals = [generate_text(n, 10 + 5 * n) for n in range(12)]
    lines = [
        replace_random_words(rng.choice(originals), n, rng.randrange(4))
        for n in range(400)
    ]
    lines += [
        f"Posted by {generate_text(n, 2)} in the general discussion forum of the guild"
        for n in range(100)
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::100])) for n in range(100)]
    assert to_multiset(dedup_lines(create_documents_df(spark, rows))) == to_multiset(
        brute_force.dedup_lines(rows)
    )


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 30)
    long_line = generate_text(2, 40_000)
    rows = [
        (5, f"{line}\n\n  {line}\r\nok\nok\n"),
        (-3, f"x\n{line}!"),
        (7, long_line),
        (8, f"{replace_random_words(long_line, 3, 100)}\nOK"),
        (9, " x "),
        *enumerate(BLANK_TEXTS, 10),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, rows[0], (9, " a "), (None, "unnamed")])
        )
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_removed"]
    expected = [
        (5, "\nok\n", 3),
        (-3, f"x\n{line}!", 0),
        (7, long_line, 0),
        (8, "OK", 1),
        (9, "", 1),
    ]
    expected += [(doc_id, text, 0) for doc_id, text in enumerate(BLANK_TEXTS, 10)]
    assert to_multiset(deduped_df) == to_multiset(
        (*row[:2], *CONFLICTING_COLUMNS, *row[2:]) for row in expected
    )


def test_preserves_invalid_utf8_bytes(spark):
    # The text deliberately contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'FFFE0A610A610A62') AS text")
    assert to_multiset(
        dedup_lines(docs_df).selectExpr("hex(text)", "n_removed")
    ) == to_multiset([("FFFE0A610A62", 1)])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("n_shingles", [18, 90, 900])
def test_lsh_banding_finds_pairs_at_threshold(n_shingles):
    texts = [
        generate_text(n, n_shingles // 2)[: n_shingles * 10 // 9 + 6]
        for n in range(1000)
    ]
    shift = n_shingles // 9
    sides = [text[:-shift] for text in texts], [text[shift:] for text in texts]
    a, b = (set(brute_force.runs(side[0], 7)) for side in sides)
    assert len(a & b) / len(a | b) == 0.8
    left_keys, right_keys = (
        compute_band_keys(pa.array(side), 7, LshBanding()) for side in sides
    )
    assert (left_keys == right_keys).any(axis=1).sum() >= 990


def test_removes_duplicate_lines_from_sample_data(spark, sample_dir, sample_docs):
    deduped_rows = queries.line_dedup(spark, sample_dir).collect()
    original_texts = dict(sample_docs)
    lines = [
        line.strip()
        for row in deduped_rows
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(deduped_rows) == len(original_texts) and len(lines) == len(set(lines))
    assert all(
        set(row.text.split("\n")) - {""} <= set(original_texts[row.doc_id].split("\n"))
        for row in deduped_rows
    )
