"""Compute exact connected components of similar texts from candidate buckets.

Bucket members that are already connected need no comparison, so buckets are resolved in stages of increasing cost.
Each stage handles only what the previous one left unresolved:

1. Each text is compared with one hub, the most representative member of its buckets. This connects a near-duplicate
   cluster of any size with one comparison per member.
2. Buckets with two or three members are compared pairwise. Larger buckets are grouped by their main (largest)
   component, and each group is split into blocks of bounded size. Blocks of texts outside the main component are
   compared with all blocks using matrix multiplication.
3. Groups with many blocks outside the main component, typically distinct texts that share boilerplate, are first
   re-bucketed by their rarest shingles. This prefix filter is exact and separates texts with enough unique content.

Buckets are never truncated or collected into a single task, and every edge is verified on the full shingle sets.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tableguard.llm.flat_text import (
    iter_chunks,
    distinct,
    concat_ranges,
    sorted_unique_by_segment,
    sanitize_utf8,
)
from tableguard.llm.union_find import connected_components, local_union_find
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import Workspace

SMALL_BUCKET, FEW_BLOCKS = 3, 3
# Target block size in bytes, and the minimum size counted per text, which also bounds the number of texts per block.
BLOCK_BYTES, _LEAST_BYTES = 2**19, 2**10
_RARE_HOLDERS, _SHINGLES_PER_PRODUCT = 8, 2048
_EDGE_SCHEMA = "a BIGINT, b BIGINT"


class JaccardSimilarity(NamedTuple):
    """Treats texts as similar if the Jaccard index of their shingle sets is at least ``threshold``.

    ``shingles`` takes an array of texts and returns a 64-bit fingerprint per shingle and the shingle count per text.
    """

    shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    threshold: Fraction

    def reached(
        self, n_shared: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        return (
            n_shared * self.threshold.denominator
            >= (size_sum - n_shared) * self.threshold.numerator
        )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert ``threshold`` to a fraction so that floating-point error cannot exclude pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded up."""
    return ceil(count.cast("long") * fraction.numerator / fraction.denominator)


def build_prefix_index(
    sets: DataFrame, min_overlap: Column, work: Workspace
) -> DataFrame:
    """Build a prefix-filtered inverted index of ``sets`` (id, size, values), returned as bucket membership rows.

    Each set omits its ``min_overlap - 1`` most frequent values, which have the longest posting lists. Two sets with
    at least ``min_overlap`` values in common still share a bucket. ``min_overlap`` may reference the set's ``size``
    and ``least_size``, the size of the smallest set containing the value.
    """
    entries = sets.select("id", "size", explode("values").alias("bucket"))
    counts = entries.groupBy("bucket").agg(
        F.count("*").alias("popularity"), F.min("size").alias("least_size")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("popularity"), "bucket")
    return (
        entries.join(work.store(counts.filter("popularity > 1")), "bucket")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= min_overlap)
        .select("bucket", "id", "popularity")
    )


def find_similar_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Return the ``id`` and ``component`` of each text connected to a smaller id through similar pairs.

    ``members`` has ``bucket``, ``id`` and the bucket's ``popularity``; ``texts`` has each member's ``id`` and ``text``.
    Both are read repeatedly and should be materialized. Similar texts that share a bucket always get the same
    component. ``prefilter`` may drop pairs (``a``, ``b``) that cannot match before their texts are joined in.
    """
    with Workspace() as work:
        known = connected_components(
            _confirm(prefilter(_pair_with_hubs(members)), texts, similarity)
        )
        pairs, groups = _find_remaining_candidates(members, known, texts, work)
        large_groups = _count_blocks_per_group(groups).filter(
            col("n_outer") > FEW_BLOCKS
        )
        if large_groups.count():
            to_rebucket = skew_join(
                groups, large_groups, ["main"], "left_semi"
            ).dropDuplicates(["id"])
            refined_pairs, refined_groups = _find_remaining_candidates(
                _rare_shingle_lists(to_rebucket, similarity, work), known, texts, work
            )
            pairs = pairs.union(refined_pairs)
            groups = work.store(
                skew_join(groups, large_groups, ["main"], "left_anti")
                .unionByName(refined_groups)
                .distinct()
            )
        edges = _confirm(prefilter(pairs.distinct()), texts, similarity).union(
            _compare_in_blocks(groups, similarity)
        )
        return connected_components(edges.union(known))


def join_pair_columns(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b`` to ``pairs`` by joining ``a`` and ``b`` to the ``id`` of ``rows``."""
    for side in "ab":
        aliased = rows.select(
            col("id").alias(side),
            *(col(name).alias(f"{name}_{side}") for name in columns),
        )
        pairs = pairs.join(aliased, side)
    return pairs


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its hub: the member of its buckets with the highest total bucket ``popularity``."""
    hub_score = struct(
        F.sum("popularity").over(Window.partitionBy("id")).alias("typicality"), "id"
    )
    hubs = (
        members.withColumn("standing", hub_score)
        .groupBy("bucket")
        .agg(F.max("standing").alias("hub"))
    )
    best_hubs = (
        skew_join(members, hubs, ["bucket"], "inner")
        .groupBy("id")
        .agg(F.max("hub").alias("hub"))
    )
    return best_hubs.select(col("id").alias("a"), col("hub.id").alias("b")).filter(
        "a != b"
    )


def _find_remaining_candidates(
    members: DataFrame, known: DataFrame, texts: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs and groups from buckets that still span multiple components.

    Small buckets produce pairs. Larger buckets produce groups: rows of ``id``, ``component`` and ``text``, keyed by
    the bucket's largest component, ``main``.
    """
    component = coalesce("component", "id").alias("component")
    labeled = work.store(
        members.join(known, "id", "left").select("bucket", "id", component)
    )
    main_component = max_by("component", struct("count", "component")).alias("main")
    component_counts = labeled.groupBy("bucket", "component").count()
    mixed_buckets = (
        component_counts.groupBy("bucket")
        .agg(main_component, F.sum("count").alias("size"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    unresolved = work.store(skew_join(labeled, mixed_buckets, ["bucket"], "inner"))
    is_small = col("size") <= SMALL_BUCKET

    a, b = (
        unresolved.filter(is_small).selectExpr(
            "bucket", f"id AS {side}", f"component AS {side}_in"
        )
        for side in "ab"
    )
    pairs = a.join(b, "bucket").filter("a < b AND a_in != b_in").select("a", "b")
    groups = unresolved.filter(~is_small).select("main", "id", "component").distinct()
    return pairs, work.store(groups.join(texts.select("id", "text"), "id"))


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    return join_pair_columns(pairs, texts, "text").mapInArrow(
        partial(_filter_similar_pairs, similarity), _EDGE_SCHEMA
    )


def _filter_similar_pairs(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that meet the threshold, using one sort per chunk of packed (pair index, fingerprint, side) keys."""
    for chunk in iter_chunks(batches, "text_a", "text_b", size=2**17):
        n_bits, keys_by_side = len(chunk).bit_length(), []
        pair_prefixes = np.arange(len(chunk) + 1, dtype=np.uint64) << (64 - n_bits)
        for side, name in enumerate(["text_a", "text_b"]):
            fingerprints, counts = similarity.shingles(chunk[name])
            keys_by_side.append(
                np.repeat(pair_prefixes[:-1], counts)
                | fingerprints >> (n_bits + 1) << 1
                | side
            )
        keys = distinct(np.sort(np.concatenate(keys_by_side)))
        size_sum = np.diff(keys.searchsorted(pair_prefixes))
        n_union = np.diff(distinct(keys | 1).searchsorted(pair_prefixes))
        yield chunk.select(["a", "b"]).filter(
            similarity.reached(size_sum - n_union, size_sum)
        )


def _rare_shingle_lists(
    texts: DataFrame, similarity: JaccardSimilarity, work: Workspace
) -> DataFrame:
    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            values = pa.array(
                sorted_unique_by_segment(*similarity.shingles(chunk["text"])),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"id": chunk["id"], "size": values.value_lengths(), "values": values}
            )

    sets = work.store(
        texts.select("id", "text").mapInArrow(
            compute_shingle_sets, "id BIGINT, size INT, values ARRAY<BIGINT>"
        )
    )
    threshold = similarity.threshold
    size = col("size")
    min_overlap_with_smallest = ceil_fraction(
        size + col("least_size"), threshold / (1 + threshold)
    )
    return build_prefix_index(
        sets, greatest(ceil_fraction(size, threshold), min_overlap_with_smallest), work
    )


def _count_blocks_per_group(groups: DataFrame) -> DataFrame:
    """Count the blocks each group needs for texts outside (``n_outer``) and inside (``n_inner``) its main component."""
    is_outer = col("component") != col("main")
    text_bytes = greatest(octet_length("text"), lit(_LEAST_BYTES))
    return groups.groupBy("main").agg(
        ceil(F.sum(when(is_outer, text_bytes)) / BLOCK_BYTES).alias("n_outer"),
        ceil(F.sum(when(~is_outer, text_bytes)) / BLOCK_BYTES).alias("n_inner"),
    )


def _compare_in_blocks(groups: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the edges between components in each group, processing each pair of blocks independently.

    Texts outside the main component get non-negative block ids and are compared with every block. The main component
    gets negative block ids, and its blocks are never compared with each other.
    """
    is_outer = col("component") != col("main")
    block = when(is_outer, pmod(xxhash64("id"), "n_outer")).otherwise(
        -1 - pmod(xxhash64("id"), "n_inner")
    )
    paired_blocks = sequence(
        when(is_outer, -col("n_inner")).otherwise(0), col("n_outer") - 1
    )

    def find_edges(block_pair: pa.Table) -> pa.Table:
        return pa.table(list(_link_block_pair(similarity, block_pair)), ["a", "b"])

    return (
        skew_join(groups, _count_blocks_per_group(groups), ["main"], "inner")
        .select(
            "main",
            "component",
            "text",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("main", "low", "high")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _link_block_pair(
    similarity: JaccardSimilarity, block_pair: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges connecting the components of similar texts across two blocks, or within one."""
    sets = sorted_unique_by_segment(
        *similarity.shingles(sanitize_utf8(block_pair["text"].combine_chunks()))
    )
    block = block_pair["block"].to_numpy()
    component = block_pair["component"].to_numpy()
    sizes = np.array([*map(len, sets)])
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    n_shared = _compute_intersection_sizes(sets, left, right)
    a, b = np.nonzero(similarity.reached(n_shared, sizes[left, None] + sizes[right]))
    return local_union_find(component[left[a]], component[right[b]])


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by ``left`` with every other set indexed by ``right``.

    Frequent values are counted by matrix multiplication. Rare values, which are far more numerous, are counted pairwise.
    """
    values, n_sets = np.concatenate(sets), len(sets)
    order = values.argsort()
    set_ids = np.repeat(np.arange(n_sets), [*map(len, sets)])[order]
    starts = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))
    counts = np.diff(starts, append=len(values))

    is_rare = (counts > 1) & (counts <= _RARE_HOLDERS)
    positions = concat_ranges(starts[is_rare], counts[is_rare])
    n_following = np.repeat((starts + counts)[is_rare], counts[is_rare]) - positions - 1
    pair_indices = (
        np.repeat(set_ids[positions], n_following) * n_sets
        + set_ids[concat_ranges(positions + 1, n_following)]
    )
    pair_counts = np.bincount(pair_indices, minlength=n_sets**2).reshape(n_sets, n_sets)
    n_shared = pair_counts[np.ix_(left, right)] + pair_counts[np.ix_(right, left)].T

    frequent = np.flatnonzero(counts > _RARE_HOLDERS)
    for offset in range(0, len(frequent), _SHINGLES_PER_PRODUCT):
        batch = frequent[offset : offset + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((n_sets, len(batch)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], counts[batch])],
            np.repeat(np.arange(len(batch)), counts[batch]),
        ] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return n_shared
