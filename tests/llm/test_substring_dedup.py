"""Tests for word n-gram deduplication against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import pytest

from coursehouse.llm.shards import DEFAULT_SHARDING
from coursehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    TINY_SHARDS,
    split_on_whitespace,
    documents,
    generate_rows_with_duplicates,
    flags_to_spans,
    to_row_multiset,
)


def brute_force(rows, size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_on_whitespace(text))
    )
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        removed = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                removed[start : start + size] = [True] * size
        kept_words = [
            word
            for word, is_removed in zip(words, removed, strict=True)
            if not is_removed
        ]
        yield doc_id, text, len(words), sum(removed), flags_to_spans(
            removed
        ), kept_words


@pytest.mark.parametrize(
    ("size", "sharding"), [(35, DEFAULT_SHARDING), (4, TINY_SHARDS)]
)
def test_deduplication_matches_brute_force(spark, size, sharding):
    rows = generate_rows_with_duplicates(seed=size)
    result = remove_repeated_passages(documents(spark, rows), size, sharding).collect()
    actual = [(*row[:-1], split_on_whitespace(row.kept_text)) for row in result]
    assert to_row_multiset(actual) == to_row_multiset(brute_force(rows, size))


def test_removes_all_occurrences_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "Head\n\na b  c\ttail"), (2, "a b c"), (3, "A b c"), (4, None)]
    result = remove_repeated_passages(documents(spark, rows), window_words=3)
    text_by_id = dict(result.select("doc_id", "kept_text").collect())
    assert text_by_id == {1: "Head\n\n\ttail", 2: "", 3: "A b c", 4: None}


def test_finds_duplicate_at_end_of_long_text(spark):
    words = [f"w{i}" for i in range(1_200_000)]
    result = remove_repeated_passages(
        documents(spark, [(1, " ".join(words + words[:35]))])
    )
    assert to_row_multiset(result.select("removed_spans")) == to_row_multiset(
        [[[(0, 35), (1_200_000, 1_200_035)]]]
    )
