"""NumPy helpers for ragged arrays and hashing, shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the last run's end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of runs, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into maximal intervals."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is True inside the spans, which must be ascending and disjoint."""
    bounds = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least ``min_size`` elements. The last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class HashSet:
    """Sorted hashes with a bitmap prefilter on their low bits that rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._present = np.zeros(1 << min(len(hashes).bit_length() + 4, 25), bool)
        self._present[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``queries`` and each one's first index in the set."""
        candidates = np.flatnonzero(self._present[self._slots(queries)])
        positions = np.searchsorted(self.hashes, queries[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


class HashArray:
    """A hash-to-value lookup table, stored as two arrays sorted by hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._keys = HashSet(hashes[order])
        self._values = values[order]

    def get(self, queries: np.ndarray, default: float) -> np.ndarray:
        values = np.full(len(queries), default, self._values.dtype)
        query_indices, key_indices = self._keys.find(queries)
        values[query_indices] = self._values[key_indices]
        return values
