"""Compute one tile of the product of a sparse binary matrix and its transpose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from coursehouse.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_runs,
)

_CELLS_PER_BATCH = 1 << 20
# Approximate per-operation speedup of dense over sparse matrix multiplication.
_DENSE_SPEEDUP = 256


def iter_overlap_counts(
    offsets: np.ndarray, keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` rows and the number of keys each shares with each ``right`` row.

    The matrix is in CSR format: row ``i`` has ones in columns ``keys[offsets[i]:offsets[i + 1]]``.
    """
    unique_keys, columns = np.unique(keys, return_inverse=True)

    def get_entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[rows + 1] - offsets[rows]
        return sizes_to_run_ids(sizes), columns[concat_ranges(offsets[rows], sizes)]

    postings = _Postings(*get_entries(right), len(right), len(unique_keys))
    batch_size = max(1, _CELLS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        yield batch, postings.multiply(*get_entries(batch), len(batch))


class _Postings:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, height: int, width: int):
        self._height = height
        self._rows = rows[np.argsort(columns)]
        self._sizes = np.bincount(columns, minlength=width)
        self._offsets = sizes_to_offsets(self._sizes)

    def _of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._offsets[columns], self._sizes[columns])]

    def multiply(
        self, rows: np.ndarray, columns: np.ndarray, height: int
    ) -> np.ndarray:
        """Multiply the matrix with the given nonzero entries by the transpose of this matrix.

        Each column adds one to the count of every row pair that shares it. Most columns are counted
        pair by pair. High-frequency columns, typical of near duplicates, use dense multiplication.
        """
        num_cells = height * self._height
        pair_counts = np.bincount(columns, minlength=len(self._sizes)) * self._sizes
        is_dense = (pair_counts * _DENSE_SPEEDUP > num_cells)[columns]
        counts = self._dense(rows[is_dense], columns[is_dense], height).ravel()
        rows = rows[~is_dense]
        columns = columns[~is_dense]
        batch_ids = sizes_to_offsets(self._sizes[columns])[:-1] // _CELLS_PER_BATCH
        for start, size in zip(*find_runs(run_start_mask(batch_ids)), strict=True):
            batch = slice(start, start + size)
            row_offsets = np.repeat(
                rows[batch] * self._height, self._sizes[columns[batch]]
            )
            counts += np.bincount(
                row_offsets + self._of(columns[batch]), minlength=num_cells
            )
        return counts.reshape(height, self._height)

    def _dense(self, rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
        counts = np.zeros((height, self._height), np.int64)
        unique_columns, positions = np.unique(columns, return_inverse=True)
        width = max(1, _CELLS_PER_BATCH // max(height, self._height))
        for start in range(0, len(unique_columns), width):
            batch_columns = unique_columns[start : start + width]
            in_batch = positions // width == start // width
            left = np.zeros((height, len(batch_columns)), np.float32)
            left[rows[in_batch], positions[in_batch] - start] = 1
            right = np.zeros((len(batch_columns), self._height), np.float32)
            right[
                sizes_to_run_ids(self._sizes[batch_columns]), self._of(batch_columns)
            ] = 1
            counts += (left @ right).astype(np.int64)
        return counts
