"""SentencePiece BPE encoding and decoding with vectorised merges.

The distinct words of a batch are stored in one flat array of symbols. Each iteration finds the lowest-ranked pair in
every word, merges its leftmost occurrence for all words at once, and compacts the array. A word is removed from the
array once it has no mergeable pairs.
"""

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tableguard.llm.columns import select_id_and_text
from tableguard.llm.flat_text import (
    iter_chunks,
    flatten_code_points,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    strings_from_offsets,
    sanitize_utf8,
)

WORD_BOUNDARY_MARKER = "▁"
# Vectorised merging takes up to one iteration per symbol, which is quadratic in word length. Longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 1024
_CHUNK_SIZE = 2**21
_NO_RANK = np.int32(2**31 - 1)
_Piece = ModelProto.SentencePiece


class PieceModel:
    """Lookup tables for BPE with byte fallback. A symbol is a piece id, or ``~c`` for an unknown code point c."""

    def __init__(
        self,
        pieces: dict[str, int],
        scores: list[float],
        byte_ids: list[int],
        surfaces: list[bytes],
    ):
        """``pieces`` maps normal pieces, with boundary markers as spaces, to ids. Ids decode to ``surfaces``."""
        self.size = len(surfaces)
        self._byte_ids = np.array(byte_ids, np.int32)
        characters = sorted(
            (ord(piece), piece_id)
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        )
        self._characters, self._character_ids = np.array(characters, np.int32).T.copy()

        merges = sorted(
            (pieces[piece[:split]] << 32 | pieces[piece[split:]], piece_id)
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._pairs, self._merged = np.array(
            [*merges, (2**63 - 1, 0)], np.int64
        ).T.copy()
        # Pieces with the same score share a rank, so ties are broken by position.
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1].astype(
            np.int32
        )[self._merged]

        normal_ids = set(pieces.values())
        initial_surfaces = [
            text.removeprefix(b" ") if i in normal_ids else text
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(text) for text in surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        ids, n_ids = self._encode_words(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        return to_list_array(
            ids[concat_ranges(lengths_to_offsets(n_ids)[indices], n_ids[indices])],
            lengths_to_offsets(n_ids[indices])[bounds],
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().to_numpy().copy()
        offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"Token ids must lie between 0 and {self.size - 1}")
        # Strip the dummy prefix space added during encoding from the first non-empty piece of each text.
        non_empty = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first[first < offsets[1:]]] += self.size
        return sanitize_utf8(
            pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"").view(
                pa.string()
            )
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        code_points, lengths = flatten_code_points(words)
        code_points = code_points.view(np.int32)
        indices = np.minimum(
            np.searchsorted(self._characters, code_points), len(self._characters) - 1
        )
        symbols = np.where(
            self._characters[indices] == code_points,
            self._character_ids[indices],
            ~code_points,
        )
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        offsets = lengths_to_offsets(lengths)

        is_short = np.repeat(lengths <= MAX_VECTORIZED_WORD_LENGTH, lengths)
        results = [
            (symbols[:0], word_ids[:0]),
            *self._merge_in_rounds(symbols[is_short], word_ids[is_short]),
        ]
        for word_id in np.flatnonzero(lengths > MAX_VECTORIZED_WORD_LENGTH):
            merged = self._merge_off_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]]
            )
            results.append((merged, np.full(len(merged), word_id, np.int32)))
        symbols, word_ids = map(np.concatenate, zip(*results, strict=True))
        order = np.argsort(word_ids, kind="stable")
        ids, word_ids = self._spell_out_unknown(symbols[order], word_ids[order])
        return ids, np.bincount(word_ids, minlength=len(words))

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged piece id of each symbol pair. The id is only valid if the pair has a rank."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return (
            np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK),
            self._merged[indices],
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorised merges, yielding the symbols and word ids of the words completed in each iteration."""
        ranks = np.empty_like(symbols)
        merged = np.empty_like(symbols)
        changed = np.arange(len(symbols))
        while len(symbols):
            next_pos = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed], merged[changed] = self._look_up(
                symbols[changed], symbols[next_pos]
            )
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks[starts - 1] = _NO_RANK

            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            yield symbols[~is_active], word_ids[~is_active]

            merge_pos = best[can_merge] & 0xFFFFFFFF
            symbols[merge_pos], is_active[merge_pos + 1] = merged[merge_pos], False
            is_dirty = np.zeros(len(symbols), bool)
            active = np.flatnonzero(is_active)
            is_dirty[merge_pos] = is_dirty[merge_pos - 1] = True
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            merged = merged[active]
            changed = np.flatnonzero(is_dirty[active])

    def _merge_off_heap(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word with a heap in O(n log n) time, in the same order as the vectorised path."""
        end, symbols = len(symbols), np.append(symbols, np.int32(-1))
        ranks, merged = (
            column.tolist() for column in self._look_up(symbols[:-1], symbols[1:])
        )
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        is_active = np.ones(end, bool)
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if not is_active[pos] or rank != ranks[pos]:
                continue
            symbols[pos], is_active[next_pos[pos]] = merged[pos], False
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            pair_starts = [prev_pos[pos], pos] if pos else [pos]
            updates = self._look_up(
                symbols[pair_starts], symbols[[next_pos[left] for left in pair_starts]]
            )
            for left, new_rank, piece_id in zip(
                pair_starts, *(column.tolist() for column in updates), strict=True
            ):
                ranks[left], merged[left] = new_rank, piece_id
                if new_rank != _NO_RANK:
                    heapq.heappush(heap, (new_rank, left))
        return symbols[:-1][is_active]

    def _spell_out_unknown(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        code_points = ~symbols[symbols < 0]
        widths = np.ones(len(symbols), np.int64)
        widths[symbols < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths)
        encoded = code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(encoded, np.uint8)]
        return ids, np.repeat(word_ids, widths)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file. Raise ``ValueError`` unless encoding would exactly match the sentencepiece library."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces, byte_ids, surfaces = {}, [0] * 256, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == _Piece.NORMAL:
            pieces[text := entry.piece.replace(WORD_BOUNDARY_MARKER, " ")] = piece_id
            surfaces.append(text.encode())
        elif entry.type == _Piece.BYTE:
            byte_ids[value := int(entry.piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([value]))
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == _Piece.UNKNOWN else b""
            )
    requirements = {
        "BPE with byte fallback": trainer.model_type == TrainerSpec.BPE
        and trainer.byte_fallback,
        "no normalisation rules": not (
            normalizer.precompiled_charsmap
            or model.denormalizer_spec.precompiled_charsmap
        ),
        "a word mark before the text": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "all spaces kept as word marks": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "no user-defined or unused pieces": not {_Piece.USER_DEFINED, _Piece.UNUSED}
        & {p.type for p in model.pieces},
        "no piece that spans words": not any(
            " " in piece.lstrip(" ") for piece in pieces
        ),
        "a piece for every character of a piece": set("".join(pieces)) <= pieces.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"{path} is not supported; the model must have {', '.join(unmet)}"
        )
    return PieceModel(
        pieces, [entry.score for entry in model.pieces], byte_ids, surfaces
    )


def encode(docs: DataFrame, model: PieceModel, decode_again: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without BOS or EOS tokens.

    ``decode_again`` adds the round-tripped text as ``decoded`` in the same pass. It matches the original, except that
    a literal word boundary marker (U+2581) decodes to a space.

    Null or empty text produces no ids, and text is never truncated. Rows are encoded independently, so duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", size=_CHUNK_SIZE):
            encoded = pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": model.encode(chunk["text"])}
            )
            yield (
                encoded.append_column("decoded", model.decode(encoded["ids"]))
                if decode_again
                else encoded
            )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if decode_again else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` of each row and return ``doc_id`` and ``text``.

    A null array is treated as empty, null and control ids are skipped, and each invalid UTF-8 byte is replaced with
    U+FFFD. An out-of-range id raises an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
            )

    ids = coalesce(array_compact(col("ids").cast("ARRAY<INT>")), array())
    sequences = encoded.select(
        col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return sequences.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of ``texts``, including leading spaces, and the index of each text's first word.

    A dummy prefix space is prepended to each non-empty text.
    """
    raw, offsets = flatten_bytes(pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(np.frombuffer(raw, np.uint8), offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return strings_from_offsets(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )
