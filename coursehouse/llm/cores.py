"""Find the cores of large near-duplicate families: rows that need no pairwise comparison.

A family's *centroid* is the set of shingles present in a majority of its rows. Jaccard distance
satisfies the triangle inequality, so two rows are linked if their distances to a centroid sum to
less than the maximum link distance. A core therefore costs one comparison per row, not per pair.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from coursehouse.operators.frames import create_inline_df, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.workspace import materialize, materialize_with_metrics

CORES_SCHEMA = "set_id bigint, copies bigint, core bigint"

# Exclude rows this close to the distance limit, so rounding error cannot create a false link.
_EPSILON = 1e-9


def find_cores(
    matrix: DataFrame, threshold: Fraction, min_entries: int, all_linked: bool
) -> DataFrame:
    """Return core rows (``CORES_SCHEMA``) for families with over ``min_entries`` matrix entries.

    With ``all_linked``, every pair of rows in a core is linked. Otherwise, each row is linked to
    the row nearest the centroid, which allows up to twice the distance.
    """
    shingle_sets = matrix.selectExpr("*", "concat(prefix, rest) AS shingles")
    families = summarize(
        shingle_sets, "family", members="count(*)", total="sum(entries)"
    )
    large_families, metrics = materialize_with_metrics(
        families.filter(f"members > 1 AND total > {min_entries}"),
        "families",
        n="count(*)",
    )
    if not metrics["n"]:
        return create_inline_df(matrix.sparkSession, [], CORES_SCHEMA)
    distances = materialize(
        _compute_family_distances(shingle_sets, large_families), "distances"
    )
    distance_bound = f"distance + {'distance' if all_linked else 'nearest'}"
    core_rows = join_dimension(
        distances, summarize(distances, "core", nearest="min(distance)"), "core"
    ).filter(f"{distance_bound} < {1 - threshold - _EPSILON}D")
    return materialize(core_rows.select("set_id", "copies", "core"), "cores")


def build_core_links(cores: DataFrame) -> DataFrame:
    """Return each row's ``root`` and ``links``.

    ``root`` is the core's lowest ``set_id``; ``links`` counts the documents in its other rows.
    """
    totals = summarize(cores, "core", root="min(set_id)", total="sum(copies)")
    return join_dimension(cores, totals, "core").selectExpr(
        "set_id", "root", "total - copies AS links"
    )


def _compute_family_distances(
    shingle_sets: DataFrame, families: DataFrame
) -> DataFrame:
    """Assign rows to centroids and compute each row's Jaccard ``distance`` to its centroid.

    A row goes to the largest family whose centroid contains its ``family`` key, which is a shingle.
    This recovers near duplicates that lost the original key shingle in an edit and are keyed by
    another shingle of the same centroid.
    """
    exploded = join_dimension(shingle_sets, families, "family").selectExpr(
        "family AS core", "members", "explode(shingles) AS shingle"
    )
    shingle_counts = summarize(exploded, "core", "members", "shingle", votes="count(*)")
    majority_shingles = materialize(
        shingle_counts.filter("2 * votes > members"), "centres"
    )
    # A centroid is at most twice as long as its family's average row.
    centroids = summarize(majority_shingles, "core", centre="collect_list(shingle)")
    core_by_shingle = summarize(
        majority_shingles, "shingle", core="max(struct(members, core)).core"
    )
    assigned = join_dimension(
        shingle_sets, core_by_shingle.withColumnRenamed("shingle", "family"), "family"
    )
    overlaps = join_dimension(assigned, centroids, "core").selectExpr(
        "*", "size(array_intersect(shingles, centre)) AS common"
    )
    distance_expr = "1 - common / (n_shingles + size(centre) - common)"
    return overlaps.selectExpr(
        "set_id", "copies", "core", f"{distance_expr} AS distance"
    )
