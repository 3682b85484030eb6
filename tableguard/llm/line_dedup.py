"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a digest and a MinHash signature of its character shingles. Distinct lines that share an LSH band are
compared exactly, similar lines are clustered with union-find, and the first line of each component is kept.

Nearly all digests and band keys are unique, so one Spark row for each would dominate the cost of the job. Instead,
they are packed into binary values and shuffled to shards of bounded size. Each shard emits only the first occurrence
of each distinct line and the band keys shared by multiple lines.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tableguard.functions.arrays import let
from tableguard.llm.columns import deduplicate_by_id, select_id_and_text
from tableguard.llm.flat_text import (
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    pack_rows,
    mix64,
    sanitize_utf8,
)
from tableguard.llm.line_signatures import (
    LshBanding,
    compute_band_keys,
    character_shingles,
)
from tableguard.llm.linking import (
    JaccardSimilarity,
    threshold_to_fraction,
    find_similar_components,
)
from tableguard.plans.joins import skew_join
from tableguard.plans.once import with_column_once
from tableguard.plans.scratch import Workspace, materialize

# Number of line records a task buffers before packing, and the target number per shard.
LINES_PER_PACKING, LINES_PER_SHARD = 2**14, 2**14
# Fraction of documents sampled to estimate the shard count. Does not affect the result.
_SIZING_SAMPLE_FRACTION = 1 / 32

# Line record layout. The id is the first half of the digest. A span is encoded as byte offset * 2**32 + length.
# Each document also has one sentinel record whose span is its negated line count.
_LINE_COLUMNS = ["id", "check", "doc_id", "span"]
_ID, _CHECK, _DOC_ID, _SPAN = range(len(_LINE_COLUMNS))
_SCAN_COLUMNS = ["bucket", "id", "doc_id", "span"]
# A partition's spans are much smaller than its texts, so build the hash table from the spans and stream the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 7,
    threshold: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Remove duplicate lines from ``text`` and report the number removed per document in ``n_removed``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Two lines match if they are equal, or if
    ``banding`` selects them as candidates and their sets of ``shingle_chars``-character shingles have a Jaccard index
    of at least ``threshold``. Matches form connected components within and across documents. Each component keeps its
    first line in the smallest ``doc_id``, unchanged. Blank lines are always kept.

    Null text stays null, and a document keeps its row even if every line is removed. Lines are never truncated.
    For duplicate ``doc_id`` values the maximum text is used, and rows with a null ``doc_id`` are dropped. Other columns
    pass through, except that an existing ``n_removed`` is overwritten. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    similarity = JaccardSimilarity(
        partial(character_shingles, shingle_chars), threshold_to_fraction(threshold)
    )
    with Workspace() as work:
        scan_results = work.store(
            _scan_lines(select_id_and_text(docs), shingle_chars, banding)
        )
        lines = scan_results.where("bucket IS NULL").drop("bucket")
        members = work.store(
            _deduplicate_buckets(
                scan_results.where("bucket IS NOT NULL").select("bucket", "id")
            )
        )
        candidates = work.store(
            _with_line_text(
                _filter_member_lines(members, lines), select_id_and_text(docs)
            )
        )

        position_cols = ["doc_id", "span"]
        labeled = candidates.join(
            find_similar_components(members, candidates, similarity), "id", "left"
        )
        first_lines = labeled.groupBy(coalesce("component", "id")).agg(
            F.min(struct(*position_cols)).alias("first")
        )
        duplicates = candidates.join(
            first_lines.select("first.*"), position_cols, "left_anti"
        )
        doc_spans = _collect_spans_by_document(lines, "new").join(
            _collect_spans_by_document(duplicates, "similar"), "doc_id", "left"
        )
        spans = sort_array(coalesce(array_except("new", "similar"), "new"))
        retained_spans = materialize(doc_spans.select("doc_id", spans.alias("spans")))
    return _rebuild_documents(docs, retained_spans)


def _scan_lines(texts: DataFrame, width: int, banding: LshBanding) -> DataFrame:
    """Return each distinct line's first occurrence (null ``bucket``) and the shared band keys (non-null ``bucket``)."""
    n_sampled = (
        texts.sample(_SIZING_SAMPLE_FRACTION, seed=0)
        .agg(F.sum(regexp_count("text", lit("\n")) + 1))
        .first()[0]
        or 0
    )
    n_shards = int(n_sampled / _SIZING_SAMPLE_FRACTION) // LINES_PER_SHARD + 1

    def hash_and_pack_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches, "text", size=2**18):
            buffer.append(_build_line_records(chunk, width, banding))
            if sum(map(len, buffer)) >= LINES_PER_PACKING:
                yield from _pack_by_shard(np.concatenate(buffer), n_shards)
                buffer = []
        if buffer:
            yield from _pack_by_shard(np.concatenate(buffer), n_shards)

    binary_texts = texts.withColumn("text", col("text").cast("binary"))
    packed = binary_texts.mapInArrow(
        hash_and_pack_lines, "of_keys BOOLEAN, shard BIGINT, records BINARY"
    )
    return packed.groupBy("of_keys", "shard").applyInArrow(
        _scan_shard, ", ".join(f"{name} BIGINT" for name in _SCAN_COLUMNS)
    )


def _build_line_records(
    docs: pa.RecordBatch, width: int, banding: LshBanding
) -> np.ndarray:
    """Build line records with their band keys appended. Blank lines use their position as a digest to stay unique."""
    doc_lines = pc.split_pattern(docs["text"].cast(pa.binary()), "\n")
    doc_ids = docs["doc_id"].to_numpy()
    n_lines = doc_lines.value_lengths().to_numpy()
    lengths = pc.binary_length(doc_lines.flatten()).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    starts = offsets[:-1] - np.repeat(
        offsets[lengths_to_offsets(n_lines)[:-1]], n_lines
    )
    positions = np.column_stack([np.repeat(doc_ids, n_lines), starts << 32 | lengths])

    lines = pc.ascii_trim_whitespace(
        sanitize_utf8(doc_lines.flatten().view(pa.string()))
    )
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    is_blank = pc.binary_length(lines).to_numpy()[:, None] == 0
    digest_halves = np.where(
        is_blank, positions, np.frombuffer(digests, np.int64).reshape(-1, 2)
    )
    sentinels = np.column_stack(
        [*(doc_ids, -n_lines) * 2, np.zeros((len(docs), banding.bands), np.int64)]
    )
    return np.concatenate(
        [
            np.column_stack(
                [digest_halves, positions, compute_band_keys(lines, width, banding)]
            ),
            sentinels,
        ]
    )


def _pack_by_shard(records: np.ndarray, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Deduplicate ``records``, then hash-partition the lines by digest and their band keys by key.

    A key that is duplicated within this batch is known to be shared and is flagged in its lowest bit. To prevent skew
    from hot keys, only one copy goes to the key's shard and the rest are distributed by line id.
    """

    def partition_rows(
        rows: np.ndarray, partition_keys: np.ndarray, is_band_keys: bool
    ) -> pa.RecordBatch:
        shards = (mix64(partition_keys.view(np.uint64)) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order, (shard_ids, sizes) = shards.argsort(kind="stable"), np.unique(
            shards, return_counts=True
        )
        columns = [
            np.full(len(shard_ids), is_band_keys),
            shard_ids.astype(np.int64),
            pack_rows(rows.take(order, axis=0), sizes),
        ]
        return pa.record_batch(columns, ["of_keys", "shard", "records"])

    lines, keys = np.hsplit(_keep_first_occurrences(records), [len(_LINE_COLUMNS)])
    yield partition_rows(lines, lines[:, _ID] + lines[:, _CHECK], is_band_keys=False)
    has_keys = keys.any(axis=1)
    ids = np.repeat(lines[has_keys, _ID], keys.shape[1])
    keys = keys[has_keys].ravel() & -2
    dup_indices = np.flatnonzero(_is_duplicate(keys))
    shard_keys = keys.copy()
    shard_keys[dup_indices] = np.where(
        pd.Index(keys[dup_indices]).duplicated(), ids[dup_indices], keys[dup_indices]
    )
    keys[dup_indices] |= 1
    yield partition_rows(np.column_stack([keys, ids]), shard_keys, is_band_keys=True)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return pd.Index(keys).isin(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])


def _keep_first_occurrences(records: np.ndarray) -> np.ndarray:
    order = np.lexsort([records[:, _SPAN], records[:, _DOC_ID]])
    digests = pd.DataFrame(records[:, [_ID, _CHECK]][order])
    return records[order[~digests.duplicated()]]


def _scan_shard(shard: pa.Table) -> pa.Table:
    values = np.frombuffer(
        flatten_bytes(shard["records"].combine_chunks())[0], np.int64
    )
    if shard["of_keys"][0].as_py():
        keys, ids = values.reshape(-1, 2).T
        is_flagged = keys & 1 == 1
        candidates = np.flatnonzero(is_flagged | _is_duplicate(keys & -2))
        entries = pd.DataFrame(
            {
                "bucket": keys[candidates] & -2,
                "id": ids[candidates],
                "known": is_flagged[candidates],
            }
        ).drop_duplicates()
        result = entries[entries["known"] | entries["bucket"].duplicated(keep=False)]
    else:
        result = dict(
            zip(
                _LINE_COLUMNS,
                _keep_first_occurrences(values.reshape(-1, len(_LINE_COLUMNS))).T,
                strict=True,
            )
        )
    return pa.table(
        {
            name: result.get(name, pa.nulls(len(result["id"]), pa.int64()))
            for name in _SCAN_COLUMNS
        }
    )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct lines, keeping one bucket per distinct set of lines."""
    entries = entries.distinct()
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), bit_xor("id").alias("content")
    )
    unique_buckets = (
        buckets.where("size > 1").groupBy("content").agg(F.min("bucket"), F.sum("size"))
    )
    return skew_join(
        entries,
        unique_buckets.drop("content").toDF("bucket", "popularity"),
        ["bucket"],
        "inner",
    )


def _filter_member_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose ids appear in ``members``. On an id collision, only the first line is returned."""
    first_position = F.min(struct("doc_id", "span")).alias("first")
    return (
        lines.join(members.select("id").distinct(), "id")
        .groupBy("id")
        .agg(first_position)
        .select("id", "first.*")
    )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_lines(data: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("text", _extract_span(data, line.span)),
        )

    lines_by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("id", "span")).alias("wanted")
    )
    joined = texts.join(lines_by_doc.hint(_SHUFFLE_HASH_HINT), "doc_id")
    return joined.select(
        "doc_id", inline(let(col("text").cast("binary"), extract_lines))
    )


def _collect_spans_by_document(lines: DataFrame, name: str) -> DataFrame:
    # Map-side aggregation would not reduce the shuffle, because a document's lines are spread across shards.
    return (
        lines.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("span").alias(name))
    )


def _extract_span(data: Column, span: Column) -> Column:
    start = shiftright(span, 32).cast("int")
    length = span.bitwiseAND(2**31 - 1).cast("int")
    return substring(data, start + 1, length).cast("string")


def _rebuild_documents(docs: DataFrame, retained_spans: DataFrame) -> DataFrame:
    def concat_retained_lines(data: Column) -> Column:
        return array_join(
            transform("spans", lambda span: when(span >= 0, _extract_span(data, span))),
            "\n",
        )

    text = col("doc.text").cast("string")
    n_lines = -get("spans", 0)
    rebuilt = col("doc").withField(
        "text", when(text.isNotNull(), let(text.cast("binary"), concat_retained_lines))
    )
    rebuilt = rebuilt.withField("n_removed", n_lines - (size("spans") - 1))
    joined = docs.select("doc_id", struct("*").alias("doc")).join(
        retained_spans.hint(_SHUFFLE_HASH_HINT), "doc_id", "left"
    )
    return with_column_once(joined, "rebuilt", rebuilt).select("rebuilt.*")
