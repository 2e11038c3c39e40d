"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from coursehouse.operators.changes import diff_rows
from coursehouse.operators.components import find_connected_components
from coursehouse.operators.dedup import keep_first
from coursehouse.operators.frames import create_inline_df, sort_by
from coursehouse.operators.joins import semi_join, anti_join, join_dimension
from coursehouse.operators.overlaps import count_shared_members, find_similar_sets
from coursehouse.operators.pagerank import pagerank
from coursehouse.operators.sequences import expand_ranges, with_position, with_previous
from tests.awkward import BIGINT_MAX, BIGINT_MIN, TEXTS
from tests.helpers import make_df, collect_sorted_rows, settings

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_keep_first_preserves_entire_row_including_nulls(spark):
    rows = [
        (1, "later", 5, 2),
        (1, None, 7, 1),
        (2, "unplaced", 1, None),
        (None, "no key", 3, 9),
    ]
    df = make_df(spark, rows, id="bigint", text="string", n="int", seq="bigint")
    assert collect_sorted_rows(keep_first(df, "id", ["seq"])) == [
        rows[3],
        rows[1],
        rows[2],
    ]


def test_keep_first_does_not_mix_columns_from_tied_rows(spark):
    df = spark.range(5000).selectExpr(
        "id % 7 AS key", "id AS a", "string(id) AS b", "1 AS seq"
    )
    assert all(str(row.a) == row.b for row in keep_first(df, "key", ["seq"]).collect())


def test_keep_first_descending_handles_bigint_bounds(spark):
    rows = [
        (1, BIGINT_MIN),
        (1, BIGINT_MAX),
        (1, 0),
        (2, None),
        (2, -4),
        (3, BIGINT_MIN),
    ]
    latest = keep_first(
        make_df(spark, rows, id="bigint", seq="bigint"), "id", ["seq DESC"]
    )
    assert collect_sorted_rows(latest) == [(1, BIGINT_MAX), (2, -4), (3, BIGINT_MIN)]


def test_join_dimension_does_not_match_null_key_to_zero(spark):
    facts = make_df(spark, [[None], [0], [1]], id="bigint")
    dimension = make_df(spark, [(0, "zero")], id="bigint", name="string")
    assert collect_sorted_rows(join_dimension(facts, dimension, "id", "left")) == [
        (None, None),
        (0, "zero"),
        (1, None),
    ]


@pytest.mark.parametrize(("nulls_match", "found"), [(False, {1}), (True, {1, None})])
def test_semi_and_anti_joins_are_complementary(spark, nulls_match, found):
    left_df = make_df(spark, [[None], [1], [2]], id="bigint")
    right_df = make_df(spark, [[None], [1], [1]], id="bigint")
    matched = Counter(
        row.id for row in semi_join(left_df, right_df, ["id"], nulls_match).collect()
    )
    unmatched = {
        row.id for row in anti_join(left_df, right_df, ["id"], nulls_match).collect()
    }
    assert (matched, unmatched) == (Counter(found), {None, 1, 2} - found)


def test_null_sorts_as_the_largest_value(spark):
    df = make_df(spark, [[1], [None], [2]], n="int")
    assert [row.n for row in sort_by(df, ["n"]).collect()] == [1, 2, None]
    assert [row.n for row in sort_by(df, ["-n"]).collect()] == [None, 2, 1]


def test_inline_df_preserves_arbitrary_strings(spark):
    rows = list(enumerate([*TEXTS, "it's", ":cell0", None]))
    assert (
        collect_sorted_rows(create_inline_df(spark, rows, "n int, text string")) == rows
    )


def test_diff_detects_changed_removed_and_added_rows(spark):
    before = make_df(
        spark, [(1, 10), (2, 20), (3, None), (None, 1)], id="bigint", n="int"
    )
    after = make_df(
        spark, [(1, 10), (2, None), (4, 40), (None, 1)], id="bigint", n="int"
    )
    changes = diff_rows(before, after, "id").select(
        "id", "change", "before.n", "after.n"
    )
    assert collect_sorted_rows(changes) == [
        (2, "changed", 20, None),
        (3, "removed", None, None),
        (4, "added", None, 40),
    ]


@pytest.fixture
def skewed_pairs():
    rng = random.Random(1)
    return [(rng.choice([0, 0, 0, n % 11]), n) for n in rng.sample(range(900), 300)]


def test_positions_are_consecutive_across_partitions(spark, skewed_pairs):
    with settings(spark, MANY_PARTITIONS):
        actual = collect_sorted_rows(
            with_position(make_df(spark, skewed_pairs, a="int", b="int"), ["a", "b"])
        )
    assert actual == [
        (*pair, position) for position, pair in enumerate(sorted(skewed_pairs), 1)
    ]


@pytest.mark.parametrize("rows_per_run", [1, 7])
def test_with_previous_lags_across_chunk_boundaries(spark, skewed_pairs, rows_per_run):
    df = make_df(spark, skewed_pairs, a="int", b="int")
    ordered = sorted(skewed_pairs)
    with settings(spark, MANY_PARTITIONS):
        actual = collect_sorted_rows(with_previous(df, ["a", "b"], ["b"], rows_per_run))
    assert actual == [
        (*row, prev[1]) for prev, row in itertools.pairwise([(None, None), *ordered])
    ]


def test_ranges_expand_across_chunk_boundaries(spark):
    ranges = make_df(
        spark, [(1, 3, 12), (2, 5, 5), (3,)], id="int", low="bigint", high="bigint"
    )
    expanded = expand_ranges(ranges, "low", "high", "n", rows_per_run=4)
    assert collect_sorted_rows(expanded) == [*((1, n) for n in range(3, 13)), (2, 5)]


@pytest.mark.parametrize("block_size", [2, 6, 1000])
def test_shared_member_counts_are_exact_with_skewed_members(spark, block_size):
    rng = random.Random(block_size)
    sizes = [30, 25, 25, 12, *(rng.randint(1, 5) for _ in range(60))]
    sets_by_member = [sorted(rng.sample(range(-5, 30), size)) for size in sizes]
    pair_counts = Counter(
        pair for sets in sets_by_member for pair in itertools.combinations(sets, 2)
    )
    memberships = [
        (set_id, member)
        for member, sets in enumerate(sets_by_member)
        for set_id in sets
    ]
    actual = count_shared_members(
        make_df(spark, memberships, set_id="bigint", member="bigint"), block_size
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(-40, 60), 100)
    components = [
        list(itertools.pairwise(chain)),
        [(BIGINT_MAX, leaf) for leaf in range(200, 230)],
        [(300, 301), (301, 302), (302, 300)],
    ]
    edges = [sorted(edge) for component in components for edge in component]
    nodes = [
        sorted({node for edge in component for node in edge})
        for component in components
    ]
    roots = find_connected_components(
        make_df(spark, edges, low="bigint", high="bigint")
    )
    assert collect_sorted_rows(roots) == sorted(
        (node, root) for root, *others in nodes for node in others
    )


def solve_pagerank(num_nodes: int, edges: list[tuple[int, int, int]]) -> np.ndarray:
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[target, source] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_matrix = 0.85 * weights / weights.sum(axis=0)
    return np.linalg.solve(
        np.eye(num_nodes) - damped_matrix, np.full(num_nodes, 0.15 / num_nodes)
    )


CYCLIC_EDGES = [
    (0, 1, 1),
    (1, 0, 1),
    (2, 0, 3),
    (2, 3, 1),
    (4, 5, 1),
    (5, 6, 2),
    (6, 4, 1),
    (7, 4, 9),
]


@pytest.mark.parametrize(
    "edges", [[], CYCLIC_EDGES], ids=["no edges", "closed loops and dead ends"]
)
def test_pagerank_converges_to_exact_solution(spark, edges):
    nodes = spark.range(9).toDF("node")
    scores = pagerank(
        nodes, make_df(spark, edges, source="bigint", target="bigint", weight="bigint")
    )
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        solve_pagerank(9, edges), 1e-7
    )


@pytest.mark.parametrize(("one_in", "block_size"), [(5, 4), (2, 128)])
def test_similar_sets_match_brute_force(spark, one_in, block_size):
    rng = random.Random(one_in)
    weights = [1 / (1 + member) for member in range(80)]
    sets = [
        set(rng.choices(range(80), weights, k=rng.randint(1, 45))) for _ in range(70)
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(2, len(set_a | set_b) / one_in)
    ]
    actual = find_similar_sets(
        make_df(spark, rows, set_id="bigint", member="bigint"), one_in, block_size
    )
    assert collect_sorted_rows(actual) == expected != []
