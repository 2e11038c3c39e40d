"""Tests for deep-shallow suffix sorting and byte-level deduplication against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursehouse.llm.shards import DEFAULT_SHARDING, ShardingConfig
from coursehouse.llm.suffix_dedup import remove_repeated_bytes
from coursehouse.llm.suffix_sort import SuffixArray
from tests.helpers import final_plan
from tests.llm.corpus import (
    TINY_SHARDS,
    documents,
    random_text,
    generate_rows_with_duplicates,
    flags_to_spans,
    to_row_multiset,
)


@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 21])),
    st.integers(1, 60),
)
@settings(max_examples=150, deadline=None, database=None)
def test_suffix_array_sorts_in_byte_order_and_marks_group_starts(fragments, depth):
    data = b"".join(fragments)
    starts = np.arange(max(0, len(data) - depth + 1))
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(starts)
    assert prefixes == sorted(prefixes)
    assert list(suffix_array.opens) == [
        a != b for a, b in zip([None, *prefixes], prefixes, strict=False)
    ]


def brute_force(rows, size):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - size + 1):
            first_rank.setdefault(data[start : start + size], rank)
    for row, (rank, data) in zip(rows, ranked_docs, strict=True):
        removed = [False] * len(data)
        for start in range(len(data) - size + 1):
            if first_rank[data[start : start + size]] < rank:
                removed[start : start + size] = [True] * size
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        yield *row, len(data), sum(removed), flags_to_spans(removed), kept_bytes


@pytest.mark.parametrize(
    ("size", "sharding", "hot_anchor"),
    [(50, DEFAULT_SHARDING, 4096), (50, TINY_SHARDS, 4), (7, DEFAULT_SHARDING, 9)],
)
def test_deduplication_matches_brute_force(spark, size, sharding, hot_anchor):
    rows = generate_rows_with_duplicates(seed=hot_anchor)
    result = remove_repeated_bytes(documents(spark, rows), size, sharding, hot_anchor)
    assert to_row_multiset(result.drop("kept_text")) == to_row_multiset(
        brute_force(rows, size)
    )


def test_removes_min_length_duplicate_without_crossing_document_boundaries(spark):
    rows = [(1, "abcde"), (2, "fghij"), (3, "_defg_"), (4, "_bcde_"), (5, "+cde+")]
    result = remove_repeated_bytes(documents(spark, rows), min_bytes=4)
    text_by_id = dict(result.select("doc_id", "kept_text").collect())
    assert text_by_id == {1: "abcde", 2: "fghij", 3: "_defg_", 4: "__", 5: "+cde+"}


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    result = remove_repeated_bytes(
        documents(spark, [(1, "abcé"), (2, "-abcè-"), (3, None)]), 4
    )
    assert to_row_multiset(
        result.filter("doc_id > 1").select("kept_bytes", "kept_text")
    ) == to_row_multiset([(b"-\xa8-", "--"), (b"", None)])


def test_long_and_periodic_texts_are_fully_scanned(spark):
    rng = random.Random(1)
    text_a, text_b = (rng.randbytes(600_000).hex() for _ in range(2))
    rows = [
        (1, text_a),
        (2, f"{text_b}#{text_a[-50:]}"),
        (3, "x" * 300_000),
        (4, "x" * 200_000),
    ]
    result = remove_repeated_bytes(documents(spark, [*rows, (5, text_a[1:])]))
    removed_counts = dict(result.select("doc_id", "n_removed").collect())
    assert removed_counts == {1: 0, 2: 50, 3: 0, 4: 200_000, 5: len(text_a) - 1}


def test_input_is_scanned_once(spark, tmp_path):
    rows = [
        (doc_id, random_text(random.Random(doc_id % 7), 30)) for doc_id in range(20)
    ]
    documents(spark, rows).write.parquet(path := str(tmp_path / "documents"))
    plan = final_plan(remove_repeated_bytes(spark.read.parquet(path)))
    assert plan.count("FileScan") == 1


def test_shuffle_disk_usage_is_bounded_for_large_corpus(spark):
    rng = random.Random(2)
    texts = [rng.randbytes(5_000).hex() for _ in range(200)]
    rows = list(enumerate(texts * 2))
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for local_dir in block_manager.localDirs()
            for f in Path(local_dir.getPath()).rglob("*.data")
        }

    files_before = list_shuffle_files()
    result = remove_repeated_bytes(
        documents(spark, rows), sharding=ShardingConfig(170_000, fan_out=8)
    )
    removed_counts = result.select("doc_id", "n_removed")
    assert dict(removed_counts.collect()) == {
        n: 10_000 * (n >= 200) for n in range(400)
    }
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - files_before
    )
    assert shuffle_bytes < 3 * sum(len(text) for _, text in rows)
