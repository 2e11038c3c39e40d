"""Exact substring deduplication across documents, using a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is a shorter substring
chosen by content alone (a minimizer), so equal windows have equal anchors. Adjacent windows
usually share an anchor and are shuffled together as one *segment* of text.

1. Count the anchors approximately. A window whose anchor occurs once can't be a duplicate.
2. Partition the remaining segments by anchor, so equal windows land in the same task. Each
   task builds a suffix array with deep-shallow sorting and uses it to find the windows that
   appear in no earlier document.
3. Send these first-occurrence flags back to each shard, which removes the duplicate windows.

Segments overlap, so their total size can exceed that of the corpus. For a large corpus, step 2
runs in several passes, one per anchor partition, and only the results of completed passes are kept.

Hashes only determine where a suffix is sorted. Every removal is based on a byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import (
    HashArray,
    run_start_mask,
    coalesce_arrays,
    sizes_to_run_ids,
    concat_ranges,
    find_runs,
)
from coursehouse.llm.columns import WorkingTable, arrow_schema, append_columns
from coursehouse.llm.shards import (
    DEFAULT_SHARDING,
    PACKET_SCHEMA,
    ShardingConfig,
    Shards,
    apply_per_address,
    shuffles_freed,
)
from coursehouse.llm.sieve import CountLookup, ApproximateHashCounter
from coursehouse.llm.suffix_sort import SuffixArray
from coursehouse.llm.texts import (
    SPANS_TYPE,
    Spans,
    Texts,
    find_text_indices,
    propagate_nulls,
)
from coursehouse.operators.frames import union_by_name
from coursehouse.workspace import materialize

MIN_BYTES = 50
HOT_ANCHOR_THRESHOLD = 4096
OUTPUT_COLUMNS = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"

_SEGMENT_DTYPE = np.dtype([("start", "i8"), ("windows", "i8"), ("anchor", "u8")])
_MAX_SEGMENT_WINDOWS = 32
_WINDOWS_PER_BATCH = (1 << 16) - _MAX_SEGMENT_WINDOWS
_SEGMENTS_PER_BATCH = 1 << 17
_SUFFIXES_PER_BATCH = 1 << 18
_MAX_SINGLE_PASS_SHARDS = 16
_NUM_PASSES = 3


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs of UTF-8 bytes), the exact
    ``kept_bytes``, and ``kept_text``, which also drops any partially removed character.
    Substrings never cross document boundaries and are matched against the original input.

    All rows are returned. A null text has no bytes and a null ``kept_text``; long texts are never
    truncated. Rows with equal ids, such as duplicate rows, are not deduplicated against each other.
    Null ids sort last. Other columns pass through unless replaced.

    ``hot_anchor`` only mitigates skew: windows whose anchor count exceeds it are partitioned by
    their full content instead. ``docs`` is read once per pass and must not change between reads.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    working = WorkingTable(docs, doc_id="bigint", text="string")
    added_schema = arrow_schema(OUTPUT_COLUMNS)
    shards = Shards(working.rows, sharding)
    counter = ApproximateHashCounter(shards)
    segmenter = _Segmenter(min_bytes, hot_anchor)
    outbound = shards.route(
        sender="u4",
        start="u4",
        doc_id="i8",
        anchor="u2",
        content=("u1", segmenter.row_bytes),
    )
    num_passes = _pass_count(shards, sharding)
    outbound = replace(outbound, targets=math.ceil(shards.count / num_passes))
    inbound = shards.route(start="u4", first_windows="u4")

    def extract_anchors(rows: pa.Table) -> Iterator[np.ndarray]:
        return (
            segments["anchor"]
            for segments in segmenter.segments(Texts.of(rows["text"]))
        )

    def find_first_occurrences(address: int, packets: pa.Table) -> pa.Table:
        candidates = np.zeros(0, outbound.record)
        for batch in outbound.batches(packets):
            candidates = _deduplicate_segments(np.concatenate([candidates, batch]))
        results = np.zeros(len(candidates), inbound.record)
        results["target"], results["start"] = candidates["sender"], candidates["start"]
        results["first_windows"] = _flag_first_occurrences(candidates, min_bytes)
        return inbound.pack([results[np.argsort(results["start"])]], address)

    def remove_duplicates(_: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        is_result = packets["is_answer"].to_numpy().astype(bool)
        shard = _Shard(rows, segmenter, counter.read(packets.filter(~is_result)))
        removed = shard.repeats(inbound.unpack(packets.filter(is_result)))
        return append_columns(
            shard.rows, added_schema, _compute_dedup_columns(shard, removed)
        )

    def run_pass(counts_df: DataFrame, partition: _AnchorPartition) -> DataFrame:
        def emit_candidates(
            shard_id: int, rows: pa.Table, packets: pa.Table
        ) -> pa.Table:
            shard = _Shard(rows, segmenter, counter.read(packets))
            candidates = shard.claims(
                shard_id, outbound.record, outbound.targets, partition
            )
            return outbound.pack(candidates, shard_id)

        candidates_df = outbound.deliver(
            shards.apply_with(counts_df, emit_candidates, PACKET_SCHEMA),
            _deduplicate_segments,
        )
        return inbound.deliver(
            apply_per_address(candidates_df, find_first_occurrences, PACKET_SCHEMA)
        )

    counts_df, completed_dfs = counter.count(shards, extract_anchors), []
    *earlier_partitions, last_partition = (
        _AnchorPartition(i, num_passes) for i in range(num_passes)
    )
    if earlier_partitions:
        with shuffles_freed(docs.sparkSession):
            counts_df = materialize(counts_df, "anchor-counts")
            completed_dfs = [
                materialize(run_pass(counts_df, partition), "answers")
                for partition in earlier_partitions
            ]
    results_df = union_by_name([*completed_dfs, run_pass(counts_df, last_partition)])
    packets_df = counts_df.withColumn("is_answer", F.lit(False)).unionByName(
        results_df.withColumn("is_answer", F.lit(True))
    )
    return working.finish(
        shards.apply_with(
            packets_df, remove_duplicates, working.schema_with(OUTPUT_COLUMNS)
        ),
        added_schema.names,
    )


def _pass_count(shards: Shards, sharding: ShardingConfig) -> int:
    """Return the number of passes, doubled when a relay shuffle writes segments to disk twice."""
    if shards.text_bytes <= _MAX_SINGLE_PASS_SHARDS * sharding.shard_bytes:
        return 1
    return (
        _NUM_PASSES
        if shards.count <= _NUM_PASSES * sharding.fan_out
        else 2 * _NUM_PASSES
    )


@dataclass(frozen=True)
class _AnchorPartition:
    """The anchors processed in one pass: those where ``anchor % passes == number``."""

    number: int
    passes: int

    def holds(self, anchors: np.ndarray) -> np.ndarray:
        return anchors % np.uint64(self.passes) == self.number

    def deal(self, anchors: np.ndarray, num_targets: int) -> np.ndarray:
        return anchors // np.uint64(self.passes) % np.uint64(num_targets)


_ALL_ANCHORS = _AnchorPartition(0, 1)


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments of consecutive windows that share an anchor."""

    window_bytes: int
    hot_anchor: int

    @property
    def choices(self) -> int:
        """The number of possible anchor positions per window, and the maximum windows per segment."""
        return min(_MAX_SEGMENT_WINDOWS, max(1, self.window_bytes * 2 // 3))

    @property
    def row_bytes(self) -> int:
        """The maximum segment length, plus one byte for the window count."""
        return self.window_bytes + self.choices

    def segments(self, texts: Texts) -> Iterator[np.ndarray]:
        """Group all windows into runs that share an anchor and yield them in bounded batches."""
        anchor_bytes = self.window_bytes - self.choices + 1
        total_windows = len(texts.data) - self.window_bytes + 1
        for batch_start in range(0, total_windows, _WINDOWS_PER_BATCH):
            batch_size = min(_WINDOWS_PER_BATCH, total_windows - batch_start)
            data = texts.data[
                batch_start : batch_start + batch_size + self.window_bytes - 1
            ]
            positions = self._anchor_places(data, batch_size, min(anchor_bytes, 8))
            is_run_start = run_start_mask(positions)
            low, high = np.searchsorted(
                texts.offsets, [batch_start, batch_start + batch_size]
            )
            is_run_start[texts.offsets[low:high] - batch_start] = True
            run_starts, window_counts = find_runs(is_run_start)
            starts = batch_start + run_starts
            remaining_bytes = (
                texts.offsets[find_text_indices(texts.offsets, starts) + 1] - starts
            )
            window_counts = np.minimum(
                window_counts, remaining_bytes - self.window_bytes + 1
            )
            is_valid = window_counts > 0
            anchors = texts.hashes(
                batch_start + positions[run_starts[is_valid]].astype(np.int64),
                anchor_bytes,
            )
            yield _build_segments(starts[is_valid], window_counts[is_valid], anchors)

    def _anchor_places(
        self, data: np.ndarray, num_windows: int, hashed_bytes: int
    ) -> np.ndarray:
        """Return each window's anchor position: the leftmost candidate with the lowest hash."""
        size = num_windows + self.choices - 1
        hashes = np.zeros(size, np.uint32)
        for shift in range(hashed_bytes):
            hashes += data[shift : shift + size]
            hashes *= np.uint32(0x9E3779B1)
        min_keys = (hashes & np.uint32(0xFFFF0000)) | np.arange(size, dtype=np.uint32)
        width = 1
        while step := min(width, self.choices - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width += step
        return min_keys.astype(np.uint16)

    def contested(self, texts: Texts, counts: CountLookup) -> Iterator[np.ndarray]:
        """Yield segments with a repeated anchor, split into single windows if the anchor is hot."""
        for segments in self.segments(texts):
            anchor_counts = counts(segments["anchor"])
            yield segments[(anchor_counts > 1) & (anchor_counts <= self.hot_anchor)]
            if len(hot_segments := segments[anchor_counts > max(1, self.hot_anchor)]):
                starts = concat_ranges(hot_segments["start"], hot_segments["windows"])
                yield _build_segments(
                    starts, 1, texts.hashes(starts, self.window_bytes)
                )


def _build_segments(
    starts: np.ndarray, window_counts: np.ndarray | int, anchors: np.ndarray
) -> np.ndarray:
    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["start"], segments["windows"], segments["anchor"] = (
        starts,
        window_counts,
        anchors,
    )
    return segments


class _Shard:
    """A shard's rows, sorted deterministically so that byte offsets are stable across passes."""

    def __init__(self, rows: pa.Table, segmenter: _Segmenter, counts: CountLookup):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Texts.of(self.rows["text"])
        self._ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self._cutter, self._counts = segmenter, counts

    def _contested(
        self, partition: _AnchorPartition
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate segments with their bytes, document ids and in-batch first-copy indices.

        Batching happens before the partition filter, so the filter doesn't affect which copy is first.
        """
        width = self._cutter.row_bytes
        padded = np.concatenate([self.texts.data, np.zeros(width, np.uint8)])
        prefix_masks = np.tri(width, width, -1, np.uint8)
        candidates = self._cutter.contested(self.texts, self._counts)
        for batch in coalesce_arrays(candidates, _SEGMENTS_PER_BATCH):
            if not len(segments := batch[partition.holds(batch["anchor"])]):
                continue
            contents = sliding_window_view(padded, width)[segments["start"]]
            contents *= prefix_masks.take(
                segments["windows"] + self._cutter.window_bytes - 1, axis=0
            )
            contents[:, -1] = segments["windows"]
            doc_ids = self._ids[
                find_text_indices(self.texts.offsets, segments["start"])
            ]
            # Rows are sorted by id, so the first copy has the smallest id.
            first_indices = _min_per_equal_run(
                _build_segment_suffix_array(contents), np.arange(len(segments))
            )
            yield segments, contents, doc_ids, first_indices

    def claims(
        self,
        shard_id: int,
        record_dtype: np.dtype,
        num_targets: int,
        partition: _AnchorPartition,
    ) -> Iterator[np.ndarray]:
        """Yield one record per distinct candidate segment, routed to a sort task by its anchor."""
        for segments, contents, doc_ids, first_indices in self._contested(partition):
            unique_indices = np.flatnonzero(
                first_indices == np.arange(len(first_indices))
            )
            anchors = segments["anchor"][unique_indices]
            candidates = np.zeros(len(unique_indices), record_dtype)
            candidates["target"], candidates["anchor"] = (
                partition.deal(anchors, num_targets),
                anchors >> 48,
            )
            candidates["sender"], candidates["start"] = (
                shard_id,
                segments["start"][unique_indices],
            )
            candidates["doc_id"], candidates["content"] = (
                doc_ids[unique_indices],
                contents[unique_indices],
            )
            yield candidates

    def repeats(self, results: np.ndarray) -> Spans:
        """Return the byte spans of candidate windows not flagged as first occurrences in ``results``."""
        first_windows = HashArray(
            results["start"].astype(np.uint64), results["first_windows"]
        )
        starts = [np.zeros(0, np.int64)]
        ends = [np.zeros(0, np.int64)]
        for segments, _, doc_ids, first_indices in self._contested(_ALL_ANCHORS):
            first_masks = first_windows.get(
                segments["start"][first_indices].astype(np.uint64), 0
            )
            first_masks[doc_ids > doc_ids[first_indices]] = 0
            dup_masks = ((1 << segments["windows"]) - 1) & ~first_masks.astype(np.int64)
            segment_starts = segments["start"][dup_masks > 0]
            dup_masks = dup_masks[dup_masks > 0]
            # All windows in a segment overlap, so the first and last duplicates cover the rest.
            first_dup = np.frexp(dup_masks & -dup_masks)[1] - 1
            last_dup = np.frexp(dup_masks)[1] - 1
            spans = Spans.merged(
                segment_starts + first_dup,
                segment_starts + last_dup + self._cutter.window_bytes,
                self.texts.offsets,
            )
            starts.append(spans.starts)
            ends.append(spans.ends)
        return Spans.merged(
            np.concatenate(starts), np.concatenate(ends), self.texts.offsets
        )


def _build_segment_suffix_array(contents: np.ndarray) -> SuffixArray:
    """Build a suffix array over whole segments, using only the first suffix of each."""
    count, width = contents.shape
    return SuffixArray(contents.ravel(), np.arange(count) * width, width)


def _min_per_equal_run(suffixes: SuffixArray, values: np.ndarray) -> np.ndarray:
    """For each suffix, return the minimum value within its run of equal suffixes."""
    run_starts, sizes = find_runs(suffixes.opens)
    min_values = np.empty_like(values)
    min_values[suffixes.order] = np.repeat(
        np.minimum.reduceat(values[suffixes.order], run_starts), sizes
    )
    return min_values


def _deduplicate_segments(candidates: np.ndarray) -> np.ndarray:
    """Drop segments that have an exact copy in an earlier document.

    Dropped segments get no result record, so their shard removes them entirely.
    """
    doc_ids = candidates["doc_id"]
    return candidates[
        doc_ids
        == _min_per_equal_run(
            _build_segment_suffix_array(candidates["content"]), doc_ids
        )
    ]


def _flag_first_occurrences(candidates: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return a bitmask per segment that flags the windows not found under a smaller ``doc_id``."""
    window_counts = candidates["content"][:, -1].astype(np.int64)
    anchors = candidates["anchor"]
    masks = (1 << window_counts) - 1
    shares_anchor = np.bincount(anchors)[anchors] > 1
    num_batches = int(window_counts[shares_anchor].sum()) // _SUFFIXES_PER_BATCH + 1
    for batch_idx in range(num_batches):
        selected = np.flatnonzero(shares_anchor & (anchors % num_batches == batch_idx))
        contents = candidates["content"][selected]
        segment_idx = sizes_to_run_ids(window_counts[selected])
        window_idx = concat_ranges(0, window_counts[selected])
        starts = segment_idx * contents.shape[1] + window_idx
        doc_ids = candidates["doc_id"][selected][segment_idx]
        is_dup = doc_ids > _min_per_equal_run(
            SuffixArray(contents.ravel(), starts, window_bytes), doc_ids
        )
        masks[selected] -= np.bincount(
            segment_idx[is_dup], 1 << window_idx[is_dup], len(selected)
        ).astype(np.int64)
    return masks


def _compute_dedup_columns(shard: _Shard, removed: Spans) -> dict:
    texts = shard.texts
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    starts = removed.starts.copy()
    ends = removed.ends.copy()
    # A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        starts -= is_continuation[starts]
        ends += is_continuation[ends]
    aligned_spans = Spans.merged(starts, ends, texts.offsets)
    kept_text = texts.without(aligned_spans.starts, aligned_spans.ends).to_arrow()
    return {
        "n_bytes": texts.sizes,
        "n_removed": removed.covered,
        "removed_spans": removed.to_arrow(texts.offsets),
        "kept_bytes": texts.without(removed.starts, removed.ends).to_arrow(),
        "kept_text": propagate_nulls(shard.rows["text"], kept_text),
    }
