"""Analyze student transitions between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.pagerank import pagerank
from coursehouse.operators.sequences import with_previous
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver
from coursehouse.workspace import materialize

_PATH_ORDER = ("student_id", "enrollment_date", "enrollment_id")


def build_path_steps(silver: Silver) -> DataFrame:
    """Return enrollments with a non-null student id and date that reference an existing course."""
    valid_df = silver.enrollments.filter(
        "student_id IS NOT NULL AND enrollment_date IS NOT NULL"
    )
    matched_df = join_dimension(
        valid_df, silver.courses.select("course_id"), "course_id"
    )
    return matched_df.select(*_PATH_ORDER, "course_id")


def count_course_transitions(steps: DataFrame) -> DataFrame:
    """Count direct transitions between different courses as ``(source, target, weight)`` edges."""
    transitions = (
        with_previous(steps, _PATH_ORDER, ["student_id", "course_id"])
        .filter("previous_student_id = student_id AND previous_course_id != course_id")
        .selectExpr("previous_course_id AS source", "course_id AS target")
    )
    return materialize(
        summarize(transitions, "source", "target", weight="count(*)"), "moves"
    )


@report(control="moves_in")
def course_path_rank(silver: Silver) -> DataFrame:
    """Return each course's weighted in-degree, out-degree and PageRank in the transition graph."""
    transitions = count_course_transitions(build_path_steps(silver))
    scores = pagerank(silver.courses.selectExpr("course_id AS node"), transitions)
    endpoints = transitions.selectExpr("""stack(2,
            target, weight, 0L,
            source, 0L, weight
        ) AS (node, came, went)""")
    degrees = summarize(endpoints, "node", came="sum(came)", went="sum(went)")
    return scores.join(degrees, "node", "left").selectExpr(
        "node AS course_id",
        "coalesce(came, 0) AS moves_in",
        "coalesce(went, 0) AS moves_out",
        "score",
    )
