"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

A benchmark window is a set of word shingles. A document that contains the window contains all of them, so with
shingles ordered by corpus frequency the prefix filter needs only one: the window's rarest. That shingle is the only
join key between documents and windows. Its offsets on both sides give the window's candidate position. Length and
position filters prune impossible candidates, and the rest are verified by comparing their words with the window's.

Neither side has to be small. A fixed-size Bloom filter drops shingles that are in no window before the shuffles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tableguard.llm.columns import drop_null_ids, select_id_and_text, text_or_empty
from tableguard.llm.flat_text import (
    TokenizedTexts,
    iter_chunks,
    build_normalization_table,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import Workspace, materialize

SHINGLE_WORDS = 3
_NORMALIZATION_TABLE = build_normalization_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
_ROWS_PER_BATCH = 2**15
_WINDOW_SCHEMA = "item_id STRING, words ARRAY<STRING>, shingles ARRAY<BIGINT>"
_PROBE_SCHEMA = "doc_id BIGINT, n_words BIGINT, shingle BIGINT, place BIGINT, context_start BIGINT, context ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    filter_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per document describing its overlap with the benchmark.

    The result has ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each ``benchmark`` item
    (``item_id``, ``text``) is split into sliding windows of ``window_words`` words; a shorter item is a single window.
    ``hit_spans`` are the zero-based, end-exclusive word ranges covered by matching windows, and ``n_hit`` is their
    total length. ``item_ids`` are the ids of the matching items, as sorted strings.

    ``filter_bytes``, a power of two, is the size of each of the two broadcast Bloom filters. It does not affect the
    result; about 100 bytes per benchmark word keeps the false positive rate low.

    Null, empty and blank texts have no words, in either input. Texts are never truncated. Duplicate items count once,
    and an item with a null id can match but is not listed. Rows that share a ``doc_id`` are treated as duplicates and
    produce one row; rows with a null ``doc_id`` are dropped. Other columns are ignored. With an empty benchmark every
    document is clean, and an empty corpus gives an empty result.
    """
    if filter_bytes < 8 or filter_bytes.bit_count() != 1:
        raise ValueError(
            f"filter_bytes must be a power of two from 8 upwards, not {filter_bytes}"
        )
    docs = select_id_and_text(drop_null_ids(docs))
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    with Workspace() as workspace:
        windows = workspace.store(
            items.mapInArrow(
                partial(_extract_windows, window_words), _WINDOW_SCHEMA
            ).distinct()
        )
        widths = [
            row[0]
            for row in windows.select(least(size("words"), lit(SHINGLE_WORDS)))
            .distinct()
            .collect()
        ]
        prefixes = workspace.store(
            _find_rarest_shingles(windows, docs, widths, filter_bytes)
        )
        probe_fn = partial(
            _generate_probes,
            _build_bloom_filter(prefixes, filter_bytes),
            widths,
            window_words,
        )
        probes = workspace.store(docs.mapInArrow(probe_fn, _PROBE_SCHEMA))
        occurrences = workspace.store(_find_occurrences(probes, prefixes))

        matched_windows = (
            occurrences.select("doc_id", "words").distinct().join(windows, "words")
        )
        item_ids = matched_windows.groupBy("doc_id").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        doc_lengths = probes.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
        return materialize(
            doc_lengths.join(_merge_hit_spans(occurrences), "doc_id", "left")
            .join(item_ids, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce("hit_spans", array()).alias("hit_spans"),
                coalesce("item_ids", array()).alias("item_ids"),
                col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` reports as clean, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select("doc_id")
    )
    return drop_null_ids(docs).join(materialize(contaminated), "doc_id", "left_anti")


def _find_rarest_shingles(
    windows: DataFrame, docs: DataFrame, widths: list[int], filter_bytes: int
) -> DataFrame:
    """Return each distinct window's ``words``, its rarest ``shingle`` in ``docs`` and that shingle's ``offset``."""
    shingles = windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(
        _count_shingles, _build_bloom_filter(shingles, filter_bytes), widths
    )
    counts = (
        docs.mapInArrow(count_fn, "shingle BIGINT, n BIGINT")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    rarest = F.min(struct(coalesce("n", lit(0)).alias("n"), "shingle", "offset")).alias(
        "rarest"
    )
    rarest_per_window = (
        skew_join(shingles, counts, ["shingle"]).groupBy("words").agg(rarest)
    )
    return rarest_per_window.select("words", "rarest.shingle", "rarest.offset")


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = col("place") - col("offset")
    length = size("words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidate_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), length
    )
    matches = probes.join(prefixes, "shingle").filter(
        when(in_bounds, candidate_words) == col("words")
    )
    return matches.select(
        "doc_id", start.alias("start"), (start + length).alias("end"), "words"
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent occurrences into ``hit_spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", col("start") > prev_max_end)
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        )
    )


def _build_bloom_filter(shingles: DataFrame, n_bytes: int) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of size ``n_bytes`` over the ``shingle`` column."""
    bitset = np.zeros(n_bytes // 8, np.int64)
    bitmask = bit_or(expr("shiftleft(1L, int(shingle & 63))"))
    masks_by_index = (
        shingles.groupBy(shiftright("shingle", 6).bitwiseAND(len(bitset) - 1))
        .agg(bitmask)
        .toArrow()
    )
    bitset[masks_by_index[0].to_numpy()] = masks_by_index[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitset)


def _filter_shingles(
    words: TokenizedTexts, widths: list[int], bitset: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of the shingles that pass the Bloom filter, in batches of bounded size."""
    for width in widths:
        hashes = words.shingle_hashes(width).view(np.int64)
        is_set = (bitset[(hashes >> 6) & (len(bitset) - 1)] >> (hashes & 63)) & 1
        positions = np.flatnonzero(is_set.astype(bool) & (words.room() >= width))
        for batch_start in range(0, len(positions), _ROWS_PER_BATCH):
            batch_positions = positions[batch_start : batch_start + _ROWS_PER_BATCH]
            yield batch_positions, hashes[batch_positions]


def _take_slices(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def _extract_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = min(SHINGLE_WORDS, window_words)
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"], _NORMALIZATION_TABLE)
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        item_idx = np.repeat(np.arange(len(chunk)), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        lengths = np.minimum(n_words[item_idx], window_words)
        hashes = words.shingle_hashes(width).view(np.int64)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(item_idx),
                "words": _take_slices(
                    words.strings().cast(chunk["text"].type), starts, lengths
                ),
                "shingles": _take_slices(
                    pa.array(hashes), starts, np.maximum(lengths - width + 1, 1)
                ),
            }
        )


def _count_shingles(
    wanted: Broadcast, widths: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        for _, hashes in _filter_shingles(
            split_words(chunk["text"], _NORMALIZATION_TABLE), widths, wanted.value
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
            )


def _generate_probes(
    wanted: Broadcast,
    widths: list[int],
    window_words: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate prefix shingle with its context words, plus one null-shingle row per document."""
    column_names = ["doc_id", "n_words", "shingle", "place", "context_start", "context"]
    for chunk in iter_chunks(batches, "text"):
        words, text_type = (
            split_words(chunk["text"], _NORMALIZATION_TABLE),
            chunk["text"].type,
        )
        n_words = np.diff(words.bounds)
        strings = words.strings().cast(text_type)
        null_columns = [
            pa.nulls(len(chunk), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.list_(text_type))
        ]
        yield pa.record_batch([chunk["doc_id"], n_words, *null_columns], column_names)
        for positions, hashes in _filter_shingles(words, widths, wanted.value):
            doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
            offsets = positions - words.bounds[doc_idx]
            start = np.maximum(offsets - window_words + 1, 0)
            end = np.minimum(offsets + window_words, n_words[doc_idx])
            context = _take_slices(strings, words.bounds[doc_idx] + start, end - start)
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(doc_idx),
                    n_words[doc_idx],
                    hashes,
                    offsets,
                    start,
                    context,
                ],
                column_names,
            )
