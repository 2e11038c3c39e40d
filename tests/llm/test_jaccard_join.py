"""Tests for block matrix multiplication and near-duplicate grouping against brute force."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from coursehouse.llm import jaccard_join
from coursehouse.llm.arrays import sizes_to_offsets
from coursehouse.llm.incidence import iter_overlap_counts
from coursehouse.llm.jaccard_join import (
    BLOCK_ENTRIES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from coursehouse.llm.shards import DEFAULT_SHARDING
from tests.llm.corpus import (
    TINY_SHARDS,
    split_on_whitespace,
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    generate_rows_with_duplicates,
    to_row_multiset,
)


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((1_500, 1_800)) < np.repeat([0.005, 0.6], 900)
    offsets = sizes_to_offsets(matrix.sum(axis=1))
    keys = np.nonzero(matrix)[1] * 7919
    left = np.arange(0, 1_400)
    right = np.arange(300, 1_500)
    batches = list(iter_overlap_counts(offsets, keys, left, right))
    expected = matrix[left].astype(np.float32) @ matrix[right].T.astype(np.float32)
    assert (
        len(batches) > 1
        and (np.vstack([counts for _, counts in batches]) == expected).all()
    )


def pad_with_unique_words(template, doc_index, num_words):
    """Append words unique to this document to the template."""
    return " ".join([template, *(f"field{doc_index}x{i}" for i in range(num_words))])


def brute_force(rows, size, threshold):
    def get_shingles(words):
        return {
            tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
        } - {()}

    def is_similar(left, right):
        return bool(left) and len(left & right) >= len(left | right) * Fraction(
            str(threshold)
        )

    shingle_sets = [
        get_shingles(split_on_whitespace(lower_ascii(text))) for _, text in rows
    ]
    neighbours = [
        {j for j, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbours[member] for member in component))
            - component
        ):
            component |= frontier
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingle_sets[index]), component_id, len(
            neighbours[index] - {index}
        )


@pytest.mark.parametrize(
    ("size", "threshold", "sharding", "block_entries"),
    [
        (3, 0.9, DEFAULT_SHARDING, 900),
        (5, 0.8, TINY_SHARDS, BLOCK_ENTRIES),
        (1, 0.3, DEFAULT_SHARDING, 2_000),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, sharding, block_entries
):
    rng = random.Random(size)
    original = random_text(rng, 120)
    edit_chain = [random_text(rng, 90)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(70)
    ]
    templates = [random_text(rng, 100) for _ in range(6)]
    padded = [
        pad_with_unique_words(templates[n % 6], n, (1, 8, 18)[n % 3]) for n in range(18)
    ]
    texts = [*near_duplicates, *reversed(edit_chain), *padded, *templates[:3]]
    rows = [*generate_rows_with_duplicates(seed=size), *enumerate(texts, 3_000)]
    result = find_near_duplicate_groups(
        documents(spark, rows), size, threshold, sharding, block_entries
    )
    actual = result.select("doc_id", "n_shingles", "component_id", "n_links")
    assert to_row_multiset(actual) == to_row_multiset(
        brute_force(rows, size, threshold)
    )


def test_similarity_threshold_is_inclusive_for_long_texts(spark):
    words = [f"w{i}" for i in range(300_000)]
    texts = [words, words[:270_000], words[30_001:]]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts, 1)]
    result = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=1, threshold=0.9
    )
    assert dict(result.select("doc_id", "component_id").collect()) == {1: 1, 2: 1, 3: 3}


def test_frequent_template_collapses_to_few_matrix_rows(spark, monkeypatch):
    def blocks_spy(matrix, *sizes):
        row_counts.append(matrix.count())
        return original_blocks(matrix, *sizes)

    row_counts = []
    original_blocks = jaccard_join._blocks
    template = random_text(random.Random(0), 60)
    monkeypatch.setattr(jaccard_join, "_blocks", blocks_spy)
    docs = documents(
        spark, [(n, pad_with_unique_words(template, n, 1)) for n in range(20_000)]
    )
    result = find_near_duplicate_groups(docs).select("component_id", "n_links")
    assert to_row_multiset(result) == {(0, 19_999): 20_000} and row_counts[0] < 10


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each join sends to its matrix tiles."""

    def multiply_spy(matrix, tiles, ratio):
        row_counts.append(tiles.count())
        return original_multiply(matrix, tiles, ratio)

    row_counts = []
    original_multiply = jaccard_join._multiply
    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    return row_counts


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, tile_rows):
    rng = random.Random(0)
    original = random_text(rng, 300)
    docs = documents(
        spark, [(n, apply_random_edits(rng, original, 2)) for n in range(6_000)]
    )
    result = find_near_duplicate_groups(docs).select("component_id", "n_links")
    assert to_row_multiset(result) == {(0, 5_999): 6_000} and tile_rows == [0]


def test_duplicates_linked_only_via_original_are_grouped_without_tiles(
    spark, tile_rows
):
    rng = random.Random(0)
    original = random_text(rng, 300)
    near_duplicates = [apply_random_edits(rng, original, 5) for _ in range(3_000)]
    result = find_near_duplicate_groups(
        documents(spark, enumerate([*near_duplicates, original])), count_links=False
    )
    assert to_row_multiset(result.select("component_id")) == {
        (0,): 3_001
    } and tile_rows == [0]
    assert "n_links" not in result.columns


@pytest.mark.parametrize("count_links", [True, False])
def test_links_between_core_and_non_core_documents_match_brute_force(
    spark, monkeypatch, count_links
):
    def find_cores_spy(*args, **kwargs):
        cores.append(original_find_cores(*args, **kwargs))
        return cores[-1]

    cores = []
    original_find_cores = jaccard_join.find_cores
    rng = random.Random(4)
    monkeypatch.setattr(jaccard_join, "find_cores", find_cores_spy)
    words = random_text(rng, 400).split()
    excerpts = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts = [
        apply_random_edits(rng, text, edits)
        for text in excerpts
        for edits in (0, 0, 1, 1, 1, 2, 3, 6)
    ]
    rows = list(enumerate(texts))
    result = find_near_duplicate_groups(
        documents(spark, rows), 2, 0.8, DEFAULT_SHARDING, 1_500, count_links
    )
    expected = (row[: 3 + count_links] for row in brute_force(rows, 2, 0.8))
    assert to_row_multiset(result.drop("text_hash", "is_first")) == to_row_multiset(
        expected
    )
    assert cores[0].select("core").distinct().count() > 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (
        random_text(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (8, text_b),
        (8, text_b),
        (9, text_b),
    ]
    rows += [
        (6, text_c),
        (6, f"{text_c} more"),
        (10, None),
        (11, None),
        (12, ""),
        (12, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 6, 8, 10, 11, 12]
    assert set(map(tuple, deduplicated)) <= set(rows)
