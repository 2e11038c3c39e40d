"""Detect benchmark contamination in training text using a broadcast hash set of test n-grams.

Each task hashes every word window of its documents and probes the set. Hits are verified word by
word against the benchmark window to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import (
    HashSet,
    run_start_mask,
    sizes_to_run_ids,
    concat_ranges,
)
from coursehouse.llm.columns import WorkingTable, annotate
from coursehouse.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    RollingHash,
    Spans,
    Texts,
    Words,
    find_text_indices,
    propagate_nulls,
)
from coursehouse.workspace import materialize

WINDOW_WORDS = 10
INDEX_BYTES = 8 << 20
OUTPUT_COLUMNS = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, "
    "contaminated boolean, kept_text string"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Flag n-grams of ``window_words`` words that occur in a benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than the window must match in full. Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged, in word
    offsets), the sorted distinct ``item_ids``, ``contaminated``, and ``kept_text`` (the text with
    those spans removed).

    Every row is returned and evaluated independently, regardless of id. A null text has no words
    and a null ``kept_text``; long texts are never truncated. Items without words match nothing,
    duplicate items count once, and items with a null id match but are omitted from ``item_ids``.
    Other columns pass through unless replaced by an output column.

    Each broadcast indexes about ``index_bytes`` of benchmark text and is roughly ten times that
    size. A larger benchmark is split into shards, with one scan of the documents per shard.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    items = WorkingTable(benchmark, item_id="string", text="string").rows
    items = items.select("item_id", "text").filter("text <> ''").distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / index_bytes)
    working_table = WorkingTable(docs, text="string")
    df = working_table.rows.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard_items, window_words)
        )
        df = _scan(df, index)
        if shard + 1 < num_shards:
            df = materialize(df.drop("kept_text"), "scanned")
            index.destroy()
    return working_table.finish(
        df, [name for name in df.columns if name not in working_table.rows.columns]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_benchmark_passages``, returning only the input columns."""
    working_table = WorkingTable(docs, text="string")
    annotated = find_benchmark_passages(working_table.rows, benchmark, window_words)
    return working_table.finish(annotated.filter("NOT contaminated"), [])


def _scan(df: DataFrame, index: Broadcast) -> DataFrame:
    prior_columns = {"earlier_spans": SPANS_TYPE, "earlier_ids": "array<string>"}
    df = df.withColumnsRenamed(
        {"hit_spans": "earlier_spans", "item_ids": "earlier_ids"}
    )
    scanned = annotate(
        df,
        lambda batch: _compute_contamination_columns(batch, index.value),
        OUTPUT_COLUMNS,
        **prior_columns,
    )
    return scanned.drop(*prior_columns)


def _normalize_words(column: pa.Array | pa.ChunkedArray) -> Words:
    return Texts.of(column).lowered().words(ALPHANUMERIC)


def _windows_equal(
    words: Words,
    starts: np.ndarray,
    other_words: Words,
    other_starts: np.ndarray,
    size: int,
) -> np.ndarray:
    all_equal = np.ones(len(starts), bool)
    for offset in range(size):
        word_equal = pc.equal(
            words.spelled(starts + offset), other_words.spelled(other_starts + offset)
        )
        all_equal &= word_equal.to_numpy(zero_copy_only=False)
    return all_equal


@dataclass(frozen=True)
class _WindowIndex:
    """An inverted index from distinct benchmark windows of one size to items, sorted by hash."""

    hashes: HashSet
    starts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


class BenchmarkIndex:
    """A hash index of a benchmark's windows that retains the words for verifying hits."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].to_pylist()
        words = _normalize_words(items["text"])
        # Copy first: hashing caches a view of the texts that would be broadcast at 8x their size.
        self._words = replace(words, texts=replace(words.texts))
        windows = words.shingles(window_words)
        hashes = RollingHash(words).of(windows.starts, windows.ends)
        sizes = windows.ends - windows.starts
        item_indices = sizes_to_run_ids(np.diff(windows.offsets))
        self._by_size: dict[int, _WindowIndex] = {}
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            indices = indices[np.argsort(hashes[indices])]
            starts = windows.starts[indices]
            is_first = run_start_mask(hashes[indices])
            repeats = np.flatnonzero(~is_first)
            is_first[repeats] = ~_windows_equal(
                words, starts[repeats], words, starts[repeats - 1], size
            )
            offsets = np.append(np.flatnonzero(is_first), len(is_first))
            hash_set = HashSet(hashes[indices[is_first]])
            self._by_size[size] = _WindowIndex(
                hash_set, starts[is_first], offsets, item_indices[indices]
            )

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each window size, yield verified hit start offsets, the size and (text, item) pairs."""
        rolling_hash = RollingHash(words)
        for size, index in self._by_size.items():
            starts = words.windows(size)
            hashes = rolling_hash.of(starts, starts + size)
            hits, first_matches = index.hashes.find(hashes)
            match_counts = (
                np.searchsorted(index.hashes.hashes, hashes[hits], side="right")
                - first_matches
            )
            starts = np.repeat(starts[hits], match_counts)
            windows = concat_ranges(first_matches, match_counts)
            is_verified = _windows_equal(
                words, starts, self._words, index.starts[windows], size
            )
            starts = starts[is_verified]
            windows = windows[is_verified]
            text_indices, windows = np.unique(
                [find_text_indices(words.offsets, starts), windows], axis=1
            )
            item_counts = np.diff(index.item_offsets)[windows]
            item_indices = index.items[
                concat_ranges(index.item_offsets[windows], item_counts)
            ]
            yield starts, size, np.unique(
                [np.repeat(text_indices, item_counts), item_indices], axis=1
            ).T


def _compute_contamination_columns(
    batch: pa.RecordBatch, index: BenchmarkIndex
) -> dict:
    """Compute ``OUTPUT_COLUMNS``, merging this index's hits with those from prior scans."""
    words = _normalize_words(batch["text"])
    prior_spans = batch["earlier_spans"]
    text_offsets = np.repeat(words.offsets[:-1], prior_spans.value_lengths().to_numpy())
    starts, ends = (
        [text_offsets + bounds.to_numpy()] for bounds in prior_spans.flatten().flatten()
    )
    item_ids = [set(ids) for ids in batch["earlier_ids"].to_pylist()]
    for hits, size, pairs in index.search(words):
        starts.append(hits)
        ends.append(hits + size)
        for row, item in pairs.tolist():
            item_ids[row].add(index.item_ids[item])
    spans = Spans.merged(np.concatenate(starts), np.concatenate(ends), words.offsets)
    clean_texts = Texts.of(batch["text"]).without(
        words.starts[spans.starts], words.ends[spans.ends - 1]
    )
    return {
        "n_words": words.counts,
        "n_hit": spans.covered,
        "hit_spans": spans.to_arrow(words.offsets),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "contaminated": spans.covered > 0,
        "kept_text": propagate_nulls(batch["text"], clean_texts.to_arrow()),
    }
