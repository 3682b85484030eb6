"""Vectorized text processing on flat arrays, which avoids allocating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Polynomial hashes modulo 2**64 collide on certain long, regular strings, so longer words fall back to xxHash.
_MAX_POLYNOMIAL_LENGTH = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes or list elements in ``columns``.

    This bounds task memory regardless of the session's batch size. Text is cleaned with :func:`sanitize_utf8`.
    """
    for batch in batches:
        lengths = np.ones(len(batch), np.int64)
        for name in columns:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch[name].type)
                else pc.binary_length
            )
            lengths += length_fn(batch[name]).to_numpy()
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, sanitize_utf8(batch[name])
            )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(lengths.cumsum() // size, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte in ``texts`` with U+FFFD. Spark allows such bytes in strings."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped], texts.type
        )
    return texts


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and each text's start offset followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the length of each text."""
    utf32_bytes = flatten_bytes(texts)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def strings_from_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` split at ``offsets``, without copying the data."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def pack_rows(rows: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive groups of ``rows`` into binary values, which Spark transfers much faster than arrays or rows."""
    offsets = (lengths_to_offsets(counts) * rows[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    """Deduplicate a sorted array."""
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def sorted_unique_by_segment(
    values: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct values of each consecutive segment, sorted ascending as signed 64-bit integers."""
    return [
        distinct(np.sort(values[start:end].view(np.int64)))
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_normalization_table(separators: str, lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII ``separators`` to spaces and, if ``lower``, A-Z to a-z."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if lower else table


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        return strings_from_offsets(
            self.data[self.data != _SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def room(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at the end of its text."""
        hashes, n_remaining = self._hashes(), self.room()
        shingles = hashes.copy()
        for step in range(1, width):
            extended = shingles[:-step] * np.uint64(_HASH_BASE) + hashes[step:]
            np.copyto(shingles[:-step], extended, where=n_remaining[:-step] > step)
        return mix64(shingles)

    def _hashes(self) -> np.ndarray:
        powers, inverses = (
            np.full(len(self.data), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(np.multiply(powers, self.data, out=powers), out=prefix_sums[1:])
        lengths = (self.ends - self.starts).astype(np.uint64)
        hashes = mix64(
            (prefix_sums[self.ends] - prefix_sums[self.starts]) * inverses[self.starts]
            + (lengths << 32)
        )
        for word_index in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Normalize ``texts`` with a table from :func:`build_normalization_table`, then tokenize on spaces."""
    raw_bytes, offsets = flatten_bytes(texts)
    data = np.frombuffer(raw_bytes.translate(table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
