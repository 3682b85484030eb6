import random
import re

from pyspark.sql.functions import avg, col, xxhash64

from tableguard.llm import queries
from tableguard.llm.corpus import read_table, get_trusted_doc_ids
from tableguard.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    BLANK_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def test_sample_counts_match_brute_force(spark, sample_dir, sample_docs):
    scored_df = queries.quality_rules(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", scored_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(scored_df.drop("kept", "score")) == to_multiset(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in sample_docs
    )


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(1)
    repeated_text = generate_text(1, 15)
    texts = [
        *BLANK_TEXTS,
        "a b 😀#|\x0bc\n \n \na\na\na\r\n",
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 30)} {repeated_text}",
        f"{repeated_text} {generate_text(3, 29)} {repeated_text}",
        f"{generate_text(4, 60_000)} " * 2 + "the " * 50_000,
        *(" ".join(rng.choices("abc", k=length)) for length in range(40)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_df = assess_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, "doc_id BIGINT"))
    )
    # With no trusted documents, every score is 0, so only the count-based rules affect the result.
    expected_counts = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    ]
    assert to_multiset(scored_df) == to_multiset(
        (*row, not row[-1], 0.0) for row in expected_counts
    )
    assert [row[-1] for row in expected_counts[4:8]] == [True, False, False, True]


def test_model_predicts_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    is_held_out = xxhash64("doc_id") % 2 == 0
    model = fit_quality_model(
        docs_df, get_trusted_doc_ids(spark, sample_dir).where(~is_held_out)
    )
    scored_df = assess_quality(docs_df, model).join(
        read_table(spark, sample_dir, "labels").where(is_held_out), "doc_id"
    )
    pass_rate_by_label = dict(
        scored_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05


def test_filter_preserves_columns_and_min_score_is_inclusive(spark):
    # The second text is a synthetic low-quality document.
    clean_text = generate_text(1, 200)
    noisy_text = " ".join(f"{word}$$$" for word in generate_text(2, 200).split())
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, clean_text),
                (1, clean_text),
                (2, noisy_text),
                (3, None),
                (None, clean_text),
            ],
        )
    )
    model = fit_quality_model(
        docs_df,
        create_df(spark, "doc_id BIGINT", [1], [1], [None], [99]),
        n_buckets=512,
    )
    assert model == fit_quality_model(
        docs_df.repartition(5), create_df(spark, "doc_id BIGINT", [1]), n_buckets=512
    )
    assert to_multiset(drop_low_quality(docs_df, model)) == to_multiset(
        [(1, clean_text, *CONFLICTING_COLUMNS)] * 2
    )
    noisy_text_score = assess_quality(docs_df, model).where("doc_id = 2").first().score
    assert drop_low_quality(docs_df, model, min_score=noisy_text_score).count() == 3


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert assess_quality(docs_df, fit_quality_model(docs_df, docs_df)).isEmpty()
