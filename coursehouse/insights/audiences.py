"""Analyze audience overlap between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.components import find_connected_components
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.overlaps import count_shared_members, find_similar_sets
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver
from coursehouse.workspace import materialize

# Two courses are linked if their student sets have a Jaccard similarity of at least 1 / this value.
LINK_JACCARD_DENOMINATOR = 5


@report(control="shared_students")
def course_co_enrollment(silver: Silver) -> DataFrame:
    """Return course pairs that share at least two students, with their Jaccard similarity."""
    return _count_audience_overlap(silver.enrollments).selectExpr(
        "set_a AS course_a",
        "set_b AS course_b",
        "shared AS shared_students",
        "shared / in_either AS overlap",
    )


@report(control="bundle_size")
def course_bundles(silver: Silver) -> DataFrame:
    """Assign each course to a bundle: its connected component in the audience similarity graph.

    The bundle id is the lowest course id in the component.
    """
    courses = silver.courses.select("course_id")
    edges = find_similar_sets(
        _get_course_memberships(
            join_dimension(silver.enrollments, courses, "course_id")
        ),
        LINK_JACCARD_DENOMINATOR,
    )
    components = find_connected_components(
        edges.selectExpr("set_a AS low", "set_b AS high")
    )
    course_roots = components.selectExpr("node AS course_id", "root")
    non_root_counts = summarize(
        components.selectExpr("root AS bundle_id"), "bundle_id", followers="count(*)"
    )
    bundled_courses = courses.join(course_roots, "course_id", "left").selectExpr(
        "course_id", "coalesce(root, course_id) AS bundle_id"
    )
    return join_dimension(
        bundled_courses, non_root_counts, "bundle_id", "left"
    ).selectExpr("course_id", "bundle_id", "1 + coalesce(followers, 0) AS bundle_size")


def _get_course_memberships(enrollments: DataFrame) -> DataFrame:
    valid_df = enrollments.filter("student_id IS NOT NULL AND course_id IS NOT NULL")
    memberships = valid_df.selectExpr(
        "course_id AS set_id", "student_id AS member"
    ).distinct()
    return materialize(memberships, "seats")


def _count_audience_overlap(enrollments: DataFrame) -> DataFrame:
    """Count students in each course pair's intersection (``shared``) and union (``in_either``)."""
    memberships = _get_course_memberships(enrollments)
    audience_sizes = summarize(memberships, "set_id", audience="count(*)")
    pairs = count_shared_members(memberships)
    for side in "ab":
        pairs = join_dimension(
            pairs, audience_sizes.toDF(f"set_{side}", f"audience_{side}"), f"set_{side}"
        )
    return pairs.selectExpr("*", "audience_a + audience_b - shared AS in_either")
