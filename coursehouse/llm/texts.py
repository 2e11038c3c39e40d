"""Batches of texts stored as contiguous byte arrays, with vectorized word and span operations."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from coursehouse.llm.arrays import (
    merge_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    span_mask,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The 64-bit golden ratio. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte value that matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def matching(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def words(self, word_class: bytes) -> Words:
        """Split each text into words, defined as maximal runs of the given ``byte_class``."""
        in_word = self.matching(word_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given byte spans removed.

        Spans must be sorted and disjoint, and must not cross text boundaries.
        """
        if not len(starts):
            return self
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[~span_mask(starts, ends, len(self.data))],
            self.offsets - removed_before,
        )

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(
        self, starts: np.ndarray, sizes: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Different seeds give independent hashes."""
        sizes = np.broadcast_to(sizes, len(starts))
        salt_indices = np.arange(sizes.max(initial=0) // 8 + 1, dtype=np.uint64)
        salts = mix64(salt_indices + np.uint64((seed << 32) + 1))

        def hash_blocks(
            positions: np.ndarray, remaining: np.ndarray, salt: np.ndarray
        ) -> np.ndarray:
            return mix64(
                (
                    self._eight_bytes[positions]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
                ^ salt
            )

        sums = hash_blocks(starts, sizes, salts[0]) + sizes.astype(np.uint64)
        if len(long_spans := np.flatnonzero(sizes > 8)):
            counts = (sizes[long_spans] - 1) // 8
            span_idx = np.repeat(long_spans, counts)
            block_idx = concat_ranges(1, counts)
            block_hashes = hash_blocks(
                starts[span_idx] + 8 * block_idx,
                sizes[span_idx] - 8 * block_idx,
                salts[block_idx],
            )
            sums[long_spans] += np.add.reduceat(
                block_hashes, sizes_to_offsets(counts)[:-1]
            )
        return mix64(sums)


@dataclass(frozen=True)
class Words:
    """The byte spans of all words. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = self.texts.data[concat_ranges(self.starts[indices], sizes)]
        return Texts(word_bytes, sizes_to_offsets(sizes)).to_arrow()

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> Spans:
        """Return the spans of all ``size``-word shingles. A shorter, non-empty text is one shingle."""
        sizes = np.minimum(self.counts, size)
        counts = np.where(sizes > 0, self.counts - sizes + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return Spans(
            starts, starts + np.repeat(sizes, counts), sizes_to_offsets(counts)
        )


class RollingHash:
    """Rabin-Karp hashes of word sequences: a polynomial in the word hashes, modulo 2**64.

    Prefix sums are precomputed, so any sequence can be hashed in constant time.
    """

    def __init__(self, words: Words, seed: int = 0):
        word_hashes = words.texts.hashes(words.starts, words.ends - words.starts, seed)
        self._powers = np.cumprod(np.full(len(word_hashes) + 1, _HASH_BASE, np.uint64))
        word_hashes *= np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._powers[ends])


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each byte or word position, given the text offsets."""
    return np.searchsorted(offsets, positions, side="right") - 1


@dataclass(frozen=True)
class Spans:
    """Half-open byte or word spans. Text ``i`` has spans ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(
        cls, starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
    ) -> Spans:
        """Merge overlapping and adjacent spans within each text."""
        # Insert a gap of one between texts so that spans don't merge across text boundaries.
        shifts = find_text_indices(text_offsets, starts)
        starts, ends = merge_spans(starts + shifts, ends + shifts)
        shifted_offsets = text_offsets + np.arange(len(text_offsets))
        shifts = find_text_indices(shifted_offsets, starts)
        return cls(
            starts - shifts, ends - shifts, np.searchsorted(starts, shifted_offsets)
        )

    @property
    def covered(self) -> np.ndarray:
        """The total span length per text."""
        return np.diff(sizes_to_offsets(self.ends - self.starts)[self.offsets])

    def to_arrow(self, text_offsets: np.ndarray) -> pa.Array:
        """Return a ``SPANS_TYPE`` column with positions relative to the start of each text."""
        text_starts = np.repeat(text_offsets[:-1], np.diff(self.offsets))
        return records(
            self.offsets, start=self.starts - text_starts, end=self.ends - text_starts
        )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a list-of-structs column from ``fields``, with ``offsets`` as in ``to_list_array``."""
    return to_list_array(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def propagate_nulls(original: pa.Array | pa.ChunkedArray, values: pa.Array) -> pa.Array:
    """Return ``values`` with nulls in the rows where ``original`` is null."""
    if not original.null_count:
        return values
    null_mask = original.is_null().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.arange(len(values)), mask=null_mask))
