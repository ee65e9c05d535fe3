"""NumPy and Arrow helpers for code that runs on executors.

Variable-length rows are stored as one flat array plus ``offsets``, where row ``i`` spans the values
from ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each integer. The hash is collision-free for a given seed."""
    hashes = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of 64-bit values. Hashing a window of any length is O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = (
            np.cumprod(
                np.full(len(values), pow(GOLDEN_GAMMA, exponent, 2**64), np.uint64)
            )
            for exponent in (1, -1)
        )
        self._sums = prefix_sums(values * powers)

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hash of the window of ``length`` values beginning at each index in ``starts``."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero. Applied to row lengths, this gives the row offsets."""
    sums = np.zeros(
        len(values) + 1, values.dtype if values.dtype.itemsize == 8 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values independently of the other rows. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's first occurrence in a sorted array, and a mask of the keys that were found."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
