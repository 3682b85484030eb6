import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tableguard.llm.corpus import get_piece_model_path
from tests.llm.texts import (
    BLANK_TEXTS,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = generate_text("question", 12)


def table(spark, rows):
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        *((doc_id, text, None, "web", len(text or "")) for doc_id, text in rows),
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = create_df(
        spark,
        "doc_id BIGINT, quality INT, toxic INT",
        *((doc_id, 1, 0) for doc_id in range(6)),
        (7, None, None),
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    create_df(spark, "item_id BIGINT, text STRING", (1, QUESTION)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    footer = generate_text("footer", 60)
    story_words = generate_words("story", 200)
    texts = [
        f"{generate_text(0, 100)}\n{footer}",
        f"{generate_text(1, 100)}\n{footer}.",
        f"{generate_text(0, 100)}\n{footer}",
        " ".join(story_words),
        "\n".join(
            " ".join(story_words[start : start + 20]) for start in range(0, 200, 20)
        ),
        f"{generate_text(5, 100)} {QUESTION}",
        "too short",
        # Synthetic low-quality text.
        " | ".join(generate_words(7, 40_000)),
    ]
    table(spark, enumerate(texts)).write.parquet(f"{folder}/documents.parquet")
    tokenizer = SentencePieceProcessor(model_file=str(get_piece_model_path()))
    retained_texts = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert retained_texts == {0: texts[0], 1: generate_text(1, 100), 3: texts[3]}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [3, 3, 4]),
        ("line_dedup", [0, 1, 2, 3]),
        ("near_duplicates", [0, 1, 2, 3]),
        ("decontamination", [0, 1, 2, 3, 3, 4]),
        ("sentencepiece", [0, 1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = generate_text(1, 30_000)
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *enumerate(BLANK_TEXTS),
                (3, long_text),
                (3, long_text),
                (4, long_text),
                (None, long_text),
            ],
        )
    )
    docs_df = docs_df.withColumns(
        {column: lit(0) for column in ("n_removed", "original", "score", "ids")}
    )
    result_df = stage(spark, docs_df, folder)
    assert to_multiset(result_df.select("doc_id")) == to_multiset(zip(ids))
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, table(spark, []), folder).isEmpty()
