"""Remove every passage that occurs more than once, using Rabin-Karp hashes of word windows.

All windows are hashed and counted by ``ApproximateHashCounter``. Candidate duplicates are then
recounted with two independent 64-bit hashes to eliminate false positives. Finally, each shard
merges its duplicate windows into maximal intervals and removes them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursehouse.llm.arrays import HashSet
from coursehouse.llm.columns import WorkingTable, arrow_schema, append_columns
from coursehouse.llm.shards import DEFAULT_SHARDING, ShardingConfig, Shards
from coursehouse.llm.sieve import ApproximateHashCounter
from coursehouse.llm.texts import (
    NON_WHITESPACE,
    SPANS_TYPE,
    RollingHash,
    Spans,
    Texts,
    Words,
    propagate_nulls,
)

WINDOW_WORDS = 35
OUTPUT_COLUMNS = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)

_HASH_COUNTS_SCHEMA = (
    "address bigint, hash bigint, second_hash bigint, occurrences bigint"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences of a
    repeated passage are removed, and windows are matched on the original input. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal intervals, in words) and ``kept_text``, which
    preserves the original layout.

    Every input row is returned. A null text has no words and a null ``kept_text``; long texts are
    never truncated. Ids do not affect the result, so they may be null or non-unique, and a
    duplicate row counts as another occurrence of its text. Other columns pass through unless
    overwritten.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    working_table = WorkingTable(docs, doc_id="bigint", text="string")
    added_schema = arrow_schema(OUTPUT_COLUMNS)
    shards = Shards(working_table.rows, sharding)
    counter = ApproximateHashCounter(shards)

    def hash_windows(rows: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Texts.of(rows["text"]).words(NON_WHITESPACE)
        starts = words.windows(window_words)
        return words, starts, RollingHash(words).of(starts, starts + window_words)

    def count_candidates(
        shard: int, rows: pa.Table, approx_counts: pa.Table
    ) -> pa.Table:
        words, starts, hashes = hash_windows(rows)
        is_candidate = counter.read(approx_counts)(hashes) > 1
        second_hashes = RollingHash(words, seed=1).of(
            starts[is_candidate], starts[is_candidate] + window_words
        )
        hash_pairs = {
            "hash": hashes[is_candidate].view(np.int64),
            "second_hash": second_hashes.view(np.int64),
        }
        grouped = pa.table(hash_pairs).group_by(list(hash_pairs), use_threads=False)
        local_counts = grouped.aggregate([([], "count_all")]).rename_columns(
            [*hash_pairs, "occurrences"]
        )
        return local_counts.add_column(
            0, "address", pa.array(np.full(len(local_counts), shard))
        )

    def remove_duplicates(_: int, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        words, starts, hashes = hash_windows(rows)
        duplicate_hashes = HashSet(
            np.sort(duplicates["hash"].to_numpy().view(np.uint64))
        )
        starts = starts[duplicate_hashes.find(hashes)[0]]
        removed_spans = Spans.merged(starts, starts + window_words, words.offsets)
        deduped_texts = words.texts.without(
            words.starts[removed_spans.starts], words.ends[removed_spans.ends - 1]
        )
        columns = {
            "n_words": words.counts,
            "n_removed": removed_spans.covered,
            "removed_spans": removed_spans.to_arrow(words.offsets),
            "kept_text": propagate_nulls(rows["text"], deduped_texts.to_arrow()),
        }
        return append_columns(rows, added_schema, columns)

    approx_counts = counter.count(shards, lambda rows: [hash_windows(rows)[2]])
    # Counts are pre-aggregated, so each hash pair has at most one row per shard.
    total_sql = "sum(occurrences) OVER (PARTITION BY hash, second_hash)"
    duplicates = (
        shards.apply_with(approx_counts, count_candidates, _HASH_COUNTS_SCHEMA)
        .selectExpr("address", "hash", f"{total_sql} AS total")
        .filter("total > 1")
        .drop("total")
    )
    return working_table.finish(
        shards.apply_with(
            duplicates, remove_duplicates, working_table.schema_with(OUTPUT_COLUMNS)
        ),
        added_schema.names,
    )
