"""Exact set overlaps that avoid quadratic pair generation for high-frequency members."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.sequences import with_position
from coursehouse.workspace import materialize, materialize_with_metrics

# A member of more sets than this is a hot key. The value affects the plan, never the result.
BLOCK_SIZE = 128


def count_shared_members(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``set_a < set_b`` with at least two common members, counted in ``shared``.

    ``memberships`` must hold distinct, non-null ``(set_id, member)`` rows and is read repeatedly.

    A member of k sets alone would generate k * k / 2 candidate pairs, nearly all false positives.
    But a pair with two common members is still found when each set excludes its most frequent
    member, its anchor (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). So pairs are counted
    without the anchors, and one lookup per pair adds the anchor back. A member that is in
    every set is the anchor of them all, and generates no candidates.
    """
    hot_members, metrics = materialize_with_metrics(
        summarize(memberships, "member", sets="count(*)").filter(
            f"sets > {block_size}"
        ),
        "busy-members",
        members="count(*)",
    )
    if not metrics["members"]:
        return _count_pairs(memberships.selectExpr("*", "1 AS blocks")).filter(
            "shared >= 2"
        )

    hot_memberships = join_dimension(memberships, hot_members, "member")
    anchors = materialize(
        summarize(hot_memberships, "set_id", anchor="max(struct(sets, member))"),
        "anchors",
    )
    without_anchors = (
        join_dimension(
            join_dimension(memberships, hot_members, "member", "left"),
            anchors,
            "set_id",
            "left",
        )
        .filter("NOT member <=> anchor.member")
        .selectExpr(
            "set_id", "member", f"coalesce(int(ceil(sets / {block_size})), 1) AS blocks"
        )
    )
    return _add_anchors(_count_pairs(without_anchors), anchors, hot_memberships).filter(
        "shared >= 2"
    )


def find_similar_sets(
    memberships: DataFrame, one_in: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``set_a < set_b`` with overlap >= 2 and Jaccard similarity >= ``1 / one_in``.

    ``memberships`` is as for ``count_shared_members``. A set of n members needs an overlap of
    ``t = max(2, ceil(n / one_in))``, so its suffix, the ``t - 1`` most frequent members, can be
    excluded without missing a match. Overlaps are counted on the remaining prefixes. Suffixes are
    looked up only for pairs that could still reach the threshold (positional filtering: Xiao,
    Wang, Lin and Yu, 2008).
    """
    ranked = _rank_members(memberships, one_in)
    blocks_sql = f"int(ceil(rank.sets / {block_size})) AS blocks"
    pairs = _count_pairs(
        ranked.filter("NOT held_back").selectExpr("set_id", "member", blocks_sql)
    )
    set_stats = summarize(
        ranked,
        "set_id",
        side="""(max(rank) FILTER (WHERE NOT held_back) AS last_offered, set_id,
            count(*) AS size, count_if(held_back) AS unseen)""",
    )
    for side in "ab":
        pairs = join_dimension(
            pairs, set_stats.toDF(f"set_{side}", side), f"set_{side}"
        )
    # All uncounted common members are in the suffix of the set whose prefix ends first.
    min_overlap_sql = f"greatest(2, (a.size + b.size + {one_in}) DIV {one_in + 1})"
    candidates = materialize(
        pairs.selectExpr("*", "least(a, b) AS early", f"{min_overlap_sql} AS needed")
        .filter("least(a.size, b.size, shared + early.unseen) >= needed")
        .selectExpr("set_a", "set_b", "early.set_id", "needed - shared AS missing"),
        "hopeful-pairs",
    )
    suffix_members = ranked.filter("held_back").select("set_id", "member")
    probes = join_dimension(
        candidates.filter("missing > 0"), suffix_members, "set_id"
    ).selectExpr(
        "set_a",
        "set_b",
        "missing",
        "member",
        "IF(set_id = set_a, set_b, set_a) AS set_id",
    )
    suffix_overlaps = summarize(
        join_dimension(probes, memberships, ["set_id", "member"]),
        *("set_a", "set_b", "missing"),
        found="count(*)",
    )
    verified_dfs = [
        candidates.filter("missing <= 0"),
        suffix_overlaps.filter("found >= missing"),
    ]
    return union_by_name(df.select("set_a", "set_b") for df in verified_dfs)


def _rank_members(memberships: DataFrame, one_in: int) -> DataFrame:
    """Add each member's ``rank`` by ascending frequency; flag suffix members as ``held_back``."""
    ranks = summarize(memberships, "member", rank="(count(*) AS sets, member)")
    ranked = with_position(
        join_dimension(memberships, ranks, "member"), ["set_id", "rank"]
    )
    min_overlap_sql = f"greatest(2, (count(*) + {one_in - 1}) DIV {one_in})"
    prefix_ends = summarize(
        ranked, "set_id", last_offered=f"max(position) - {min_overlap_sql} + 1"
    )
    flagged = join_dimension(ranked, prefix_ends, "set_id").selectExpr(
        "set_id", "member", "rank", "position > last_offered AS held_back"
    )
    return materialize(flagged, "ranked-members")


def _count_pairs(memberships: DataFrame) -> DataFrame:
    """Count the common members of each pair of sets.

    Each member's sets are hash-partitioned into ``blocks`` blocks, and pairs are generated per
    tile (a pair of blocks). This limits each group to the size of two blocks.
    """
    tiled = (
        memberships.selectExpr("*", "pmod(hash(set_id), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    tiles = summarize(
        tiled,
        "member",
        "low",
        "high",
        in_low="collect_list(set_id) FILTER (WHERE block = low)",
        in_high="collect_list(set_id) FILTER (WHERE block > low)",
    )
    other_sets_sql = "IF(low = high, slice(in_low, place + 2, size(in_low)), in_high)"
    pairs = (
        tiles.selectExpr("*", "posexplode(in_low) AS (place, one)")
        .selectExpr("one", f"explode({other_sets_sql}) AS other")
        .selectExpr("least(one, other) AS set_a", "greatest(one, other) AS set_b")
    )
    return summarize(pairs, "set_a", "set_b", shared="count(*)")


def _add_anchors(
    pairs: DataFrame, anchors: DataFrame, hot_memberships: DataFrame
) -> DataFrame:
    """Increment ``shared`` if the less frequent of a pair's anchors is in both sets.

    The more frequent one can't be in both sets, or it would be the anchor of both.
    """
    for side in "ab":
        side_anchors = anchors.selectExpr(
            f"set_id AS set_{side}", f"anchor AS anchor_{side}"
        )
        pairs = join_dimension(pairs, side_anchors, f"set_{side}", "left")
    has_both_anchors = "anchor_a IS NOT NULL AND anchor_b IS NOT NULL"
    probes = pairs.filter(f"shared >= 2 OR {has_both_anchors}").selectExpr(
        "set_a",
        "set_b",
        "shared",
        f"IF({has_both_anchors}, least(anchor_a, anchor_b).member, NULL) AS member",
        "IF(anchor_a <= anchor_b, set_b, set_a) AS set_id",
    )
    membership_lookup = hot_memberships.selectExpr("member", "set_id", "1 AS held")
    return join_dimension(
        probes, membership_lookup, ["member", "set_id"], "left"
    ).selectExpr("set_a", "set_b", "shared + coalesce(held, 0) AS shared")
