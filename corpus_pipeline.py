"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless of their names.
Every stage processes the full text, breaks ties by the smallest ``doc_id``, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tableguard.llm.corpus import get_piece_model_path, read_table, get_trusted_doc_ids
from tableguard.llm.decontamination import drop_contaminated
from tableguard.llm.line_dedup import dedup_lines
from tableguard.llm.near_duplicates import drop_near_duplicates
from tableguard.llm.quality import drop_low_quality, fit_quality_model
from tableguard.llm.queries import token_digests
from tableguard.llm.sentencepiece_bpe import encode, load_piece_model
from tableguard.plans.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or dissimilar to the trusted documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped, but those that were already empty are kept. Duplicate rows and
    rows with a null id are dropped.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    doc = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    all_lines_removed = (col("n_removed") > 0) & ~col("text").rlike(r"\S")
    return (
        deduped_df.filter(~all_lines_removed).select(doc.alias("doc")).select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity of at least 0.8.

    Documents with no words are all kept. Duplicate rows and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or have a null id. Keep those with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text. Treat null as empty."""
    encoded_df = encode(
        docs, load_piece_model(get_piece_model_path()), decode_again=True
    )
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
