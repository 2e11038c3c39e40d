"""Tests for benchmark decontamination against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from coursehouse.llm.decontamination import (
    INDEX_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_passages,
)
from coursehouse.llm.texts import ALPHANUMERIC, RollingHash, Texts
from tests.helpers import final_plan, make_df
from tests.llm.corpus import (
    tokenize_alphanumeric,
    documents,
    generate_rows_with_duplicates,
    flags_to_spans,
    to_row_multiset,
)


def benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matched_ids = set()
        hit_mask = [False] * len(words)
        for size in range(1, 11):
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_mask[start : start + size] = [True] * size
                    matched_ids |= ids
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, text, len(words), sum(hit_mask), flags_to_spans(
            hit_mask
        ), item_ids, any(hit_mask)


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 900])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(spark, index_bytes):
    rng = random.Random(0)
    rows = generate_rows_with_duplicates(seed=5)
    excerpts = [
        text.split()[2 : rng.randint(4, 30)] for _, text in rng.sample(rows[:80], 16)
    ]
    items = [
        (item_id, ", ".join(words).title()) for item_id, words in enumerate(excerpts)
    ]
    items += [(100, "ONE two"), (9, "one-two!"), (9, "one-two!")]
    items += [(None, "so so"), (7, None), (8, "?")]
    docs = documents(spark, rows)
    result = find_benchmark_passages(docs, benchmark(spark, items), 10, index_bytes)
    assert to_row_multiset(result.drop("kept_text")) == to_row_multiset(
        brute_force(rows, items)
    )


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    rows = [(1, "Q: What is the Answer? None."), (2, "what is the question"), (3, None)]
    docs = documents(spark, [*rows, (4, "filler " * 500_000 + "what is the answer")])
    benchmark_df = benchmark(spark, [(1, "What is the answer?")])
    result = find_benchmark_passages(docs, benchmark_df)
    assert result.filter("doc_id = 1").first().kept_text == "Q: ? None."
    assert to_row_multiset(drop_contaminated(docs, benchmark_df)) == to_row_multiset(
        rows[1:]
    )
    assert "Exchange" not in final_plan(result)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        RollingHash, "of", lambda _, starts, ends: np.zeros(len(starts), np.uint64)
    )
    index = BenchmarkIndex(pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2)
    [(starts, _, pairs)] = index.search(
        Texts.of(pa.array(["a c", "x c d"])).words(ALPHANUMERIC)
    )
    assert (starts.tolist(), pairs.tolist()) == ([3], [[1, 1]])
