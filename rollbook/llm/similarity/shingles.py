"""Represent shingle sets as sorted arrays of 64-bit hashes and compute their exact intersections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's ``width``-word shingles. A shorter text is a single shingle.

    Words are split on ASCII whitespace, and only A to Z are compared case-insensitively.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    num_shingles = len(words) - width + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[find_run_starts(shingles)]


def find_run_starts(
    sorted_values: np.ndarray, *parallel_arrays: np.ndarray
) -> np.ndarray:
    """Return the indices at which a new run of equal values starts in a sorted array or any parallel array."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    for values in parallel_arrays:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    """Return a 16-byte digest that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def to_numpy_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy array for each value of an Arrow list column."""
    return [value.values.to_numpy() for value in column]


class SetIndex:
    """An inverted index for computing the intersection sizes of one set with all indexed sets.

    Each set is stored as its symmetric difference from the shingles found in most sets. This preserves pairwise
    differences and makes near-duplicates as cheap to compare as unrelated sets.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        majority = shingles[2 * frequencies > len(sets)]
        self._deviations = [
            np.setxor1d(shingle_set, majority, assume_unique=True)
            for shingle_set in sets
        ]
        self._deviation_sizes = np.array(
            [len(deviation) for deviation in self._deviations]
        )
        all_deviations = np.concatenate(self._deviations)
        order = np.argsort(all_deviations)
        self._shingles, self._owners = (
            all_deviations[order],
            np.repeat(np.arange(len(sets)), self._deviation_sizes)[order],
        )

    def compare(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at ``position`` with every indexed set."""
        query = self._deviations[position]
        starts = np.searchsorted(self._shingles, query)
        ends = np.searchsorted(self._shingles, query, "right")
        lengths = ends - starts
        postings = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        symmetric_diff = (
            len(query)
            + self._deviation_sizes
            - 2 * np.bincount(self._owners[postings], minlength=len(self.sizes))
        )
        intersection = (self.sizes[position] + self.sizes - symmetric_diff) // 2
        return intersection, intersection + symmetric_diff

    def distances(self, position: int) -> np.ndarray:
        """Return the Jaccard distance from the set at ``position`` to every indexed set."""
        intersection, union = self.compare(position)
        return 1 - intersection / union
