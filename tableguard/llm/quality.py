"""Assess document quality using text statistics and similarity to trusted text relative to the whole corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts of the trusted documents and of the
whole corpus define two multinomial distributions, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). A document's score is its mean log-likelihood ratio per n-gram.

Uses only Spark SQL expressions. Fitting shuffles one row per bucket per task; scoring shuffles one row per document.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tableguard.functions.arrays import index_range, let
from tableguard.llm.columns import drop_null_ids, select_id_and_text
from tableguard.plans.once import with_column_once

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# A document fails if its n-grams are, on average, over 10% less likely under the trusted model than the corpus model.
MIN_SCORE = math.log(0.9)

_WORD, _SYMBOL = r"[^\x20\x09-\x0D]+", "[#*$%&|<>]"
# A run of ASCII punctuation, or a run of any other non-whitespace characters.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Weights are fixed-point integers so that scores do not depend on summation order.
_WEIGHT_SCALE = 10**6


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted probability to corpus probability, scaled by ``_WEIGHT_SCALE``."""

    weights: tuple[int, ...]

    def weight_of(self, bucket: Column) -> Column:
        # A single JSON literal, constant-folded into an array by the optimizer, avoids one expression node per weight.
        return from_json(
            lit(json.dumps(self.weights, separators=(",", ":"))), "ARRAY<BIGINT>"
        )[bucket]


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 2**15,
    max_trusted: int = 100_000,
) -> QualityModel:
    """Fit a model in one pass from the n-gram counts of all ``docs`` and of those with a ``doc_id`` in ``trusted_ids``.

    Only the ``max_trusted`` trusted ids with the smallest hashes are used, which bounds the size of the only broadcast.

    Each trusted count is shrunk towards its expected value under the corpus distribution to discount sampling noise.
    Otherwise, good documents would be penalized for every n-gram missing from a small trusted set. As a result, all
    weights are 0 when there are no trusted documents. Buckets that never occur in the corpus also have weight 0.
    """
    sample = (
        drop_null_ids(trusted_ids)
        .select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged = select_id_and_text(docs).join(
        broadcast(sample.withColumn("is_trusted", lit(True))), "doc_id", "left"
    )
    counts = (
        _explode_hashed_ngrams(flagged, n_buckets)
        .filter(col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(count("*").alias("n_all"), count("is_trusted").alias("n_trusted"))
        .collect()
    )
    total_all = sum(row.n_all for row in counts)
    total_trusted = sum(row.n_trusted for row in counts)
    corpus_probs = {row.bucket: row.n_all / total_all for row in counts}
    ratios = {
        row.bucket: _shrunk_ratio(
            row.n_trusted, corpus_probs[row.bucket] * total_trusted
        )
        for row in counts
    }
    normalizer = math.fsum(
        ratios[bucket] * prob for bucket, prob in corpus_probs.items()
    )
    weights = {
        bucket: round(_WEIGHT_SCALE * math.log(ratio / normalizer))
        for bucket, ratio in ratios.items()
    }
    return QualityModel(tuple(weights.get(bucket, 0) for bucket in range(n_buckets)))


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the following quality metrics for each row. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in characters;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a word trigram that occurs more than once;
    - ``base_failed``: whether there are fewer than ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT`` are repeated;
    - ``kept``: whether the document passes both the base rules and ``min_score``;
    - ``score``: the score from ``model``.

    Rows are scored independently on their full text, so duplicate rows and null ids are preserved. ``min_score`` is
    inclusive. Null text is treated as empty: its counts and score are 0 and it fails. Other columns are ignored.
    Empty input returns an empty result.
    """
    with_stats = with_column_once(
        select_id_and_text(docs), "counts", _compute_text_stats(col("text"))
    )
    rows = with_stats.select(
        monotonically_increasing_id().alias("row"), "doc_id", "counts.*", "text"
    )
    score = coalesce(avg(model.weight_of(col("bucket"))) / _WEIGHT_SCALE, lit(0.0))
    scored = (
        _explode_hashed_ngrams(rows, len(model.weights))
        .groupBy(*rows.columns[:-1])
        .agg(score.alias("score"))
    )
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    is_accepted = ~failed & (col("score") >= min_score)
    return scored.select(
        *rows.columns[1:-1],
        failed.alias("base_failed"),
        is_accepted.alias("kept"),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, with all columns. Null ids are dropped."""
    rejected_ids = (
        assess_quality(docs, model, min_score).filter("NOT kept").select("doc_id")
    )
    return drop_null_ids(docs).join(rejected_ids, "doc_id", "left_anti")


def _shrunk_ratio(observed: int, expected: float) -> float:
    """Return ``observed / expected`` after shrinking the count up to two standard deviations towards ``expected``."""
    margin = 2 * math.sqrt(max(observed, expected))
    return (
        min(max(expected, observed - margin), observed + margin) / expected
        if expected
        else 1.0
    )


def _explode_hashed_ngrams(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``text`` into one row per unigram and one per bigram, each with its hash ``bucket``.

    The last bigram is padded with an end-of-text marker, and text without tokens yields only null buckets. Aggregate
    the result immediately so that whole-stage codegen avoids materializing the exploded rows.
    """
    token = col("token")
    next_token = coalesce(get("tokens", col("place") + 1), lit(" "))
    return (
        docs.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .withColumn("hash", explode(array(F.hash(token), F.hash(token, next_token))))
        .withColumn("bucket", when(token.isNotNull(), pmod("hash", lit(n_buckets))))
    )


def _compute_text_stats(text: Column) -> Column:
    def build_stats(words: Column) -> Column:
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n) time.

    Spark arrays have no constant-time membership test. However, removing the repeated trigrams preserves the order of
    the singletons (trigrams that occur once), so a two-pointer scan over both arrays can classify each trigram.
    """

    def scan_trigrams(trigrams: Column, singletons: Column) -> Column:
        def build_state(
            n_singles: Column, uncovered: Column, covered: Column
        ) -> Column:
            return struct(
                n_singles.alias("n_singles"),
                uncovered.alias("uncovered"),
                covered.alias("covered"),
            )

        def update_state(acc: Column, trigram: Column) -> Column:
            singleton_state = build_state(
                acc.n_singles + 1, acc.uncovered + 1, acc.covered
            )
            repeated_state = build_state(
                acc.n_singles, lit(1), acc.covered + least(acc.uncovered, lit(3))
            )
            return when(
                get(singletons, acc.n_singles) == trigram, singleton_state
            ).otherwise(repeated_state)

        return aggregate(
            trigrams, build_state(lit(0), lit(3), lit(0)), update_state
        ).covered

    def compute_coverage(trigrams: Column) -> Column:
        def count_covered_words(repeats: Column) -> Column:
            n_covered = let(
                array_except(trigrams, repeats),
                lambda singletons: scan_trigrams(trigrams, singletons),
            )
            return when(size(repeats) > 0, n_covered).otherwise(0)

        repeats = let(
            sort_array(trigrams),
            lambda hashes: F.filter(hashes, lambda x, i: x == get(hashes, i + 1)),
        )
        return let(repeats, count_covered_words)

    starts = index_range(size(words) - 2)
    return let(
        transform(starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2])),
        compute_coverage,
    )
