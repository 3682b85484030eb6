"""Run each operator on its full input table in a data directory. Large outputs are summarized as counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, sha2, size, struct, transform

from tableguard.llm import personal_data, secret_scan
from tableguard.llm.chats import format_chats
from tableguard.llm.corpus import get_piece_model_path, read_table, get_trusted_doc_ids
from tableguard.llm.decontamination import find_contamination
from tableguard.llm.line_dedup import dedup_lines
from tableguard.llm.near_duplicates import find_near_duplicates
from tableguard.llm.quality import assess_quality, fit_quality_model
from tableguard.llm.sentencepiece_bpe import encode, load_piece_model
from tableguard.llm.token_counts import WordPieceCounter, count_tokens, load_word_pieces
from tableguard.llm.warc import write_warc
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import materialize, new_scratch_path


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.85
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, score and pass/fail flags, with well-labelled documents as the trusted set."""
    docs = read_table(spark, sf_dir, "documents")
    return assess_quality(
        docs, fit_quality_model(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate document lines, keeping the first occurrence of each."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of a longer conversation."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated personal data, plus all spans, obfuscated or not."""
    detections = personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    )
    unobfuscated_spans = F.filter("personal_data", lambda span: ~span.disguised)
    return _build_span_report(
        detections, personal_data.KINDS, unobfuscated_spans, col("personal_data")
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matching benchmark items."""
    overlaps = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = _digest(col("item_ids")).alias("items_sha256")
    return overlaps.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans, including random tokens."""
    detections = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    pattern_spans = F.filter("secrets", lambda span: span.kind != "random")
    return _build_span_report(
        detections, secret_scan.KINDS[:-1], pattern_spans, col("secrets")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching against the SentencePiece vocabulary."""
    counter = WordPieceCounter(*load_word_pieces(get_piece_model_path(tokenizer_dir)))
    return count_tokens(read_table(spark, sf_dir, "documents"), counter)


def sentencepiece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    model = load_piece_model(get_piece_model_path(tokenizer_dir))
    return encode(
        read_table(spark, sf_dir, "documents"), model, decode_again=True
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns from ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _digest(col("ids").cast("ARRAY<STRING>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` or a shared scratch path, then read back and summarize each record."""
    collection = write_warc(
        read_table(spark, sf_dir, "pages"), output or new_scratch_path(spark, "warc")
    )
    payload_stats = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = (
        collection.read_records(collection.index())
        .withColumn("measured", payload_stats)
        .drop("url", "payload")
    )
    records = materialize(records)
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "measured"
    ).distinct()
    revisits = skew_join(
        records.filter("record_type = 'revisit'").drop("measured"),
        originals,
        originals.columns[:2],
    )
    return responses.unionByName(revisits).select(
        "page_id", "measured.*", "record_type", "refers_to"
    )


def _digest(values: Column) -> Column:
    return sha2(concat_ws(",", values), 256)


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_csv = concat_ws(",", format_spans(all_spans)).alias("spans")
    return detections.select(
        "doc_id",
        *map(count, kinds),
        _digest(format_spans(base_spans)).alias("base_sha256"),
        spans_csv,
    )
