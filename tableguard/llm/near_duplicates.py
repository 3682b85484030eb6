"""Near-duplicate document detection using bottom-k MinHash.

A document's sketch is the k smallest hashes of its word shingles under a single hash function. An inverted index on
these hashes finds overlapping sketches. The k smallest values across two sketches are a uniform sample of the union of
the two shingle sets, so the fraction present in both estimates the Jaccard index and prunes most candidate pairs. The
remaining pairs are verified on their full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    greatest,
    least,
    lit,
    size,
    sort_array,
)

from tableguard.llm.columns import ASCII_WHITESPACE, drop_null_ids, select_id_and_text
from tableguard.llm.flat_text import (
    iter_chunks,
    build_normalization_table,
    concat_ranges,
    sorted_unique_by_segment,
    split_words,
)
from tableguard.llm.linking import (
    JaccardSimilarity,
    threshold_to_fraction,
    build_prefix_index,
    ceil_fraction,
    find_similar_components,
    join_pair_columns,
)
from tableguard.plans.scratch import Workspace, materialize

# Probability that a pair exactly at the threshold is missed because its sketches overlap too little.
FALSE_NEGATIVE_RATE = 1e-9
_NORMALIZATION_TABLE = build_normalization_table(ASCII_WHITESPACE)
_SKETCH_SCHEMA = "doc_id BIGINT, size BIGINT, fingerprint BINARY, values ARRAY<BIGINT>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words, and a
    shorter document forms a single shingle. Documents match if their shingle sets have a Jaccard index of at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is marked
    ``kept``. A larger ``sketch_size`` trades a larger index for fewer comparisons; it does not change the result.

    Null, empty or blank text has no shingles and matches nothing. Texts are never truncated. Rows with the same
    ``doc_id`` are assumed to be duplicates and produce one row; rows with a null ``doc_id`` are dropped. Other columns
    are ignored, and empty input produces an empty result.
    """
    docs = select_id_and_text(drop_null_ids(docs))
    similarity = JaccardSimilarity(
        partial(_hash_word_shingles, shingle_words), threshold_to_fraction(threshold)
    )
    least_agreement = _min_sketch_overlap(sketch_size, similarity.threshold)
    with Workspace() as work:
        sketches = work.store(
            docs.mapInArrow(
                partial(_compute_sketches, shingle_words, sketch_size), _SKETCH_SCHEMA
            )
        )
        # Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
        by_shingle_set = sketches.filter("size > 0").groupBy(
            "fingerprint", "size", "values"
        )
        unique_sketches = work.store(by_shingle_set.agg(F.min("doc_id").alias("id")))

        min_overlap = least(
            ceil_fraction(col("size"), similarity.threshold), lit(least_agreement)
        )
        members = work.store(build_prefix_index(unique_sketches, min_overlap, work))
        indexed = unique_sketches.drop("fingerprint").join(members, "id", "left_semi")
        candidates = work.store(
            indexed.join(docs.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(
                ["id"]
            )
        )
        prefilter = partial(
            _filter_candidate_pairs,
            candidates,
            sketch_size,
            similarity.threshold,
            least_agreement,
        )
        components = find_similar_components(members, candidates, similarity, prefilter)

        component_lookup = unique_sketches.join(components, "id", "left").select(
            "fingerprint", "id", "component"
        )
        component_id = F.min(coalesce("component", "id", "doc_id")).alias(
            "component_id"
        )
        by_doc = sketches.join(component_lookup, "fingerprint", "left").groupBy(
            "doc_id"
        )
        result = materialize(
            by_doc.agg(F.max("size").alias("n_shingles"), component_id)
        )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component from :func:`find_near_duplicates`, preserving all columns."""
    retained = find_near_duplicates(docs, shingle_words, threshold).filter("kept")
    return docs.join(
        retained, docs["doc_id"] == retained["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def _hash_word_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, _NORMALIZATION_TABLE)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return words.shingle_hashes(width)[concat_ranges(words.bounds[:-1], counts)], counts


def _compute_sketches(
    width: int, sketch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = sorted_unique_by_segment(
            *_hash_word_shingles(width, chunk["text"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": [len(values) for values in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(values) for values in shingle_sets
                ],
                "values": pa.array(
                    [values[:sketch_size] for values in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _min_sketch_overlap(sketch_size: int, threshold: Fraction) -> int:
    """Return the overlap a similar pair reaches in a full union sketch, except with probability ``FALSE_NEGATIVE_RATE``."""
    overlap, cumulative_prob = -1, Fraction(0)
    while cumulative_prob <= FALSE_NEGATIVE_RATE:
        overlap += 1
        n_combinations = math.comb(sketch_size, overlap)
        cumulative_prob += (
            n_combinations
            * threshold**overlap
            * (1 - threshold) ** (sketch_size - overlap)
        )
    if overlap == 0:
        raise ValueError(
            f"Sketches of {sketch_size} values would miss pairs of similarity {float(threshold)}"
        )
    return overlap


def _filter_candidate_pairs(
    sketches: DataFrame,
    sketch_size: int,
    threshold: Fraction,
    least_agreement: int,
    pairs: DataFrame,
) -> DataFrame:
    """Keep the ``pairs`` that could reach ``threshold``, based on their set sizes and union sketch overlap."""
    union_sketch = F.slice(
        sort_array(array_union("values_a", "values_b")), 1, sketch_size
    )
    overlap = size(
        array_intersect(array_intersect("values_a", "values_b"), union_sketch)
    )
    min_overlap = ceil_fraction(greatest("size_a", "size_b"), threshold)
    return (
        join_pair_columns(pairs, sketches, "size", "values")
        .filter(least("size_a", "size_b") >= min_overlap)
        .filter(overlap >= least(min_overlap, lit(least_agreement)))
        .select("a", "b")
    )
