"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the suffixes assigned to one task.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort down to a
shallow depth. Groups that are still tied have long common prefixes, on which quicksort is
slow, so they are sorted with blind tries. Each step is vectorized across all tied groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coursehouse.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_runs,
)

SHALLOW_DEPTH = 18

_BUCKET_DEPTH = 2


class SuffixArray:
    """The suffixes of ``data`` at ``starts``, sorted by their first ``depth`` bytes.

    Each suffix must be at least that long. ``order`` holds indices into ``starts``. ``opens`` marks
    group starts: it is false wherever a suffix shares all ``depth`` bytes with its predecessor.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        depth: int,
        shallow_depth: int = SHALLOW_DEPTH,
    ):
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self._starts = starts
        self._random = np.random.default_rng(0)
        shallow_depth = min(shallow_depth, depth)
        bucket_depth = min(_BUCKET_DEPTH, shallow_depth)
        buckets = self._keys(starts, bucket_depth).astype(np.uint16)
        self.order = np.argsort(buckets, kind="stable")
        self.opens = run_start_mask(buckets[self.order])
        for offset in range(bucket_depth, shallow_depth, 8):
            self._quicksort(offset, min(8, shallow_depth - offset))
        if shallow_depth < depth:
            self._blind_tries(shallow_depth, depth - shallow_depth)

    def _keys(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Read ``size`` bytes (at most eight) at each position as an order-preserving integer key."""
        uint64_view = np.ndarray(len(self._data) - 7, ">u8", self._data, strides=(1,))
        return uint64_view[positions].astype(np.uint64) >> np.uint64(64 - 8 * size)

    def _tied(self) -> np.ndarray:
        """Return a mask of the slots in ``order`` whose group has more than one suffix."""
        return ~(self.opens & np.roll(self.opens, -1))

    def _any_member(self, group_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return group_starts + (self._random.random(len(sizes)) * sizes).astype(np.int64)

    def _quicksort(self, offset: int, size: int) -> None:
        """Run one level of multikey quicksort, partitioning three ways on the key at ``offset``.

        Suffixes below and above the pivot are partitioned again on the same key. Those equal to
        the pivot remain one group, which the next level partitions on the next key.
        """
        slots = np.flatnonzero(self._tied())
        group_starts, sizes = find_runs(self.opens[slots])
        start_slots = slots[group_starts]
        suffix_ids = self.order[slots]
        keys = self._keys(self._starts[suffix_ids] + offset, size)
        while len(suffix_ids):
            group_starts = sizes_to_offsets(sizes)[:-1]
            pivots = np.repeat(keys[self._any_member(group_starts, sizes)], sizes)
            is_smaller = keys < pivots
            is_larger = keys > pivots
            num_smaller = np.add.reduceat(is_smaller, group_starts, dtype=np.int64)
            num_larger = np.add.reduceat(is_larger, group_starts, dtype=np.int64)
            self.order[
                concat_ranges(
                    start_slots + num_smaller, sizes - num_smaller - num_larger
                )
            ] = suffix_ids[keys == pivots]
            self.opens[start_slots + num_smaller] = True
            pending = np.concatenate(
                [np.flatnonzero(is_smaller), np.flatnonzero(is_larger)]
            )
            suffix_ids = suffix_ids[pending]
            keys = keys[pending]
            start_slots = np.concatenate(
                [start_slots, start_slots + sizes - num_larger]
            )
            sizes = np.concatenate([num_smaller, num_larger])
            start_slots = start_slots[sizes > 0]
            sizes = sizes[sizes > 0]

    def _blind_tries(self, offset: int, size: int) -> None:
        """Sort each tied group in blind trie leaf order, comparing ``size`` bytes from ``offset``.

        A blind trie stores no edge labels, only the depth of each node and the branching byte of
        each edge. Each iteration picks one leaf per subtrie and compares every other suffix with
        it once. That gives the node and edge where the suffix diverges from the leaf's path;
        suffixes that diverge on the same edge form a subtrie for the next iteration.
        """
        slots = np.flatnonzero(self._tied())
        while len(slots):
            suffix_ids = self.order[slots]
            row_indices = np.arange(len(slots))
            tails = sliding_window_view(self._data, size)[
                self._starts[suffix_ids] + offset
            ]
            group_starts, sizes = find_runs(self.opens[slots])
            leaves = np.repeat(self._any_member(group_starts, sizes), sizes)
            branch_depths = (tails != tails.take(leaves, axis=0)).argmax(axis=1)
            branch_bytes = tails[row_indices, branch_depths].astype(np.int64)
            signs = np.sign(branch_bytes - tails[leaves, branch_depths])
            # In-order traversal: left branches top-down, the leaf, then right branches bottom-up.
            path_ranks = size + signs * (size - branch_depths)
            edge_keys = (
                sizes_to_run_ids(sizes) * (2 * size + 1) + path_ranks
            ) * 256 + branch_bytes
            sort_order = np.argsort(edge_keys, kind="stable")
            self.order[slots] = suffix_ids[sort_order]
            self.opens[slots] = run_start_mask(edge_keys[sort_order])
            slots = slots[(signs[sort_order] != 0) & self._tied()[slots]]
