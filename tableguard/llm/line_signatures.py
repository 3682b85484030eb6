"""Character shingling, MinHash signatures and LSH band keys for lines.

Signatures use one-permutation hashing: each shingle is hashed once, with one bin per signature value. Empty bins are
filled from other bins, following Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableguard.llm.flat_text import (
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_EMPTY_BIN = np.uint32(2**32 - 1)


class LshBanding(NamedTuple):
    """LSH parameters. Lines with similarity s become candidates with probability about ``1 - (1 - s**rows)**bands``.

    The defaults give 99.8% recall at similarity 0.8 and 99.99% at 0.85.
    """

    bands: int = 16
    rows: int = 5


def character_shingles(width: int, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit fingerprint for each shingle of the trimmed ``lines``, and the shingle count per line."""
    code_points, lengths = flatten_code_points(pc.ascii_trim_whitespace(lines))
    counts = np.maximum(lengths - width + 1, 0)
    hashes = _compute_window_hashes(code_points, width, np.uint64)
    return (
        mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        counts,
    )


def compute_band_keys(lines: pa.Array, width: int, banding: LshBanding) -> np.ndarray:
    """Return one row per line with a 64-bit key per band. Lines shorter than one shingle get all zeros."""
    minima = _compute_bin_minima(lines, width, banding.bands * banding.rows)
    minima[(minima == _EMPTY_BIN).all(axis=1)] = 0
    signatures = _densify(minima).reshape(-1, *banding)
    weights = (
        mix64(np.arange(1, minima.shape[1] + 1, dtype=np.uint64)).reshape(banding) | 1
    )
    return sum(
        signatures[..., row] * weights[:, row] for row in range(banding.rows)
    ).view(np.int64)


def _compute_window_hashes(
    code_points: np.ndarray, width: int, dtype: type
) -> np.ndarray:
    """Compute a linear hash of the ``width`` characters starting at each position, doubling the window at each step."""
    hashes, window_size = code_points.astype(dtype), 1
    for factor in (
        mix64(np.arange(1, (width - 1).bit_length() + 1, dtype=np.uint64)) | 1
    ).astype(dtype):
        step = min(window_size, width - window_size)
        prev_hashes = hashes
        hashes = prev_hashes * factor
        window_size = window_size + step
        hashes[:-step] += prev_hashes[step:]
    return hashes


def _compute_bin_minima(lines: pa.Array, width: int, n_bins: int) -> np.ndarray:
    code_points, lengths = flatten_code_points(lines)
    hashes = _compute_window_hashes(code_points, width, np.uint32)
    for factor in (0x85EBCA6B, 0xC2B2AE35):
        hashes *= np.uint32(factor)
        hashes ^= hashes >> 15

    bin_indices = np.repeat(np.arange(len(lines)) * n_bins, lengths)
    bin_indices += (hashes & 0xFFFF) * n_bins >> 16
    n_partial_windows = np.minimum(lengths, width - 1)
    hashes[concat_ranges(np.cumsum(lengths) - n_partial_windows, n_partial_windows)] = (
        _EMPTY_BIN
    )
    minima = np.full(len(lines) * n_bins, _EMPTY_BIN)
    np.minimum.at(minima, bin_indices, hashes)
    return minima.reshape(len(lines), n_bins)


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe order, which is the same for every line."""
    n_bins = minima.shape[1]
    flat_minima = minima.ravel()
    densified = flat_minima.copy()
    empty_indices = np.flatnonzero(flat_minima == _EMPTY_BIN)
    probe_orders = (
        mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort()
    )
    bins = empty_indices - empty_indices // n_bins * n_bins
    for probe_offsets in probe_orders.T - np.arange(n_bins):
        densified[empty_indices] = probed = flat_minima[
            empty_indices + probe_offsets[bins]
        ]
        if not len(still_empty := np.flatnonzero(probed == _EMPTY_BIN)):
            break
        empty_indices = empty_indices[still_empty]
        bins = bins[still_empty]
    return densified.reshape(minima.shape)
