"""Recommend each student's next courses.

Courses are taken in sequence, so the strongest signal is a student's most recent course. A
candidate's score is the transition probability from that course, smoothed towards overall
popularity. Popularity dominates when a course has few outgoing transitions.

The model is a set of ranked lists: all courses by popularity, and each course's successors.
For a student with k enrollments, the top five new courses are within the first k + 5 entries
of two lists, so the result is exact without cross joining students with the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from coursehouse.concurrency import run_concurrently
from coursehouse.functions.literals import labels
from coursehouse.insights.paths import count_course_transitions, build_path_steps
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import semi_join, join_dimension
from coursehouse.operators.sequences import expand_ranges, with_position
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse
from coursehouse.workspace import (
    materialize,
    materialize_with_metrics,
    temporary_workspace,
)

RECOMMENDATIONS = "course_recommendations"
RECOMMENDATION_QUALITY = "course_recommendation_quality"

RECOMMENDATIONS_PER_STUDENT = 5
# Weight of the popularity prior, as an equivalent number of observed transitions.
SMOOTHING = 20

_STUDENT_COURSE_KEY = ["student_id", "course_id"]


def build_recommendations(lake: Lakehouse, silver: Silver, cutoff: date) -> DataFrame:
    """Train on enrollments before ``cutoff``, then write and return the recommendations.

    The remaining enrollments are held out for evaluation. Hit counts are written for both the
    model and the baseline.
    """
    table = lake.table(GOLD, RECOMMENDATIONS)
    quality_table = lake.table(GOLD, RECOMMENDATION_QUALITY)
    is_history = f"enrollment_date < DATE '{cutoff}'"
    valid_steps = join_dimension(
        build_path_steps(silver), silver.students.select("student_id"), "student_id"
    )
    with temporary_workspace(lake.spark):
        steps = materialize(valid_steps, "steps")
        ranked = materialize(rank_new_courses(steps.filter(is_history)), "ranked")
        recommendations = ranked.filter("ranking = 'model'").drop("ranking")
        run_concurrently(
            lake.spark,
            lambda: table.replace(recommendations),
            lambda: quality_table.replace(
                count_hits(ranked, steps.filter(f"NOT {is_history}"))
            ),
        )
    return table.read()


def rank_new_courses(history: DataFrame) -> DataFrame:
    """Return each student's top new courses for the ``model`` and the ``popularity`` baseline.

    ``history`` holds materialized rows from ``build_path_steps``. Ties go to the lower course id.
    """
    entries, catalog_size = _build_ranked_lists(history)
    candidates = join_dimension(
        _get_candidate_positions(history, entries, catalog_size), entries, "position"
    )
    scored = candidates.selectExpr(
        *_STUDENT_COURSE_KEY,
        f"(moves + {SMOOTHING} * popularity) / (departures + {SMOOTHING}) AS model",
        "popularity",
    )
    course_scores = summarize(
        union_by_name(
            [scored, history.selectExpr(*_STUDENT_COURSE_KEY, "true AS taken")],
            fill_gaps=True,
        ),
        *_STUDENT_COURSE_KEY,
        taken="max(taken)",
        model="max(model)",
        popularity="max(popularity)",
    )
    rank_expr = "row_number() OVER (PARTITION BY student_id, ranking ORDER BY score DESC, course_id)"
    return (
        course_scores.filter("taken IS NULL")
        .unpivot(_STUDENT_COURSE_KEY, ["model", "popularity"], "ranking", "score")
        .selectExpr(
            "ranking", "student_id", f"{rank_expr} AS rank", "course_id", "score"
        )
        .filter(f"rank <= {RECOMMENDATIONS_PER_STUDENT}")
    )


def count_hits(ranked: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count the students with at least one hit, for each ranking.

    Only students with both recommendations and ``holdout`` enrollments are evaluated.
    """
    enrollments = holdout.select(*_STUDENT_COURSE_KEY).distinct()
    evaluated = semi_join(
        ranked, enrollments.select("student_id").distinct(), ["student_id"]
    )
    students = union_by_name(
        [
            evaluated.selectExpr("student_id", *labels(ranking="any")),
            semi_join(ranked, enrollments, _STUDENT_COURSE_KEY).select(
                "student_id", "ranking"
            ),
        ]
    )
    return summarize(
        students.distinct(),
        evaluated_students="count_if(ranking = 'any')",
        hits="count_if(ranking = 'model')",
        baseline_hits="count_if(ranking = 'popularity')",
    )


def _build_ranked_lists(history: DataFrame) -> tuple[DataFrame, int]:
    """Return the concatenated ranked lists with a global ``position``, and the first list's length.

    The first list has a null ``source`` and ranks all courses by popularity.
    """
    counts = summarize(history, "course_id", students="count(DISTINCT student_id)")
    transitions, (student_counts, metrics) = run_concurrently(
        history.sparkSession,
        lambda: count_course_transitions(history),
        lambda: materialize_with_metrics(
            counts, "audiences", courses="count(*)", seats="sum(students)"
        ),
    )
    popularity = student_counts.selectExpr(
        "course_id", f"students / {metrics['seats'] or 1} AS popularity"
    )
    successors = transitions.selectExpr(
        "source", "target AS course_id", "weight AS moves"
    )
    entries = union_by_name(
        [
            popularity.selectExpr("*", "bigint(NULL) AS source", "0L AS moves"),
            join_dimension(successors, popularity, "course_id"),
        ]
    ).selectExpr("*", f"-(moves + {SMOOTHING} * popularity) AS falling")
    numbered = with_position(entries, ["source", "falling", "course_id"])
    return numbered.drop("falling"), metrics["courses"]


def _get_candidate_positions(
    history: DataFrame, entries: DataFrame, catalog_size: int
) -> DataFrame:
    """Return each student's top positions in the popularity list and their last course's list."""
    students = summarize(
        history,
        "student_id",
        depth=f"count(*) + {RECOMMENDATIONS_PER_STUDENT}",
        source="max_by(course_id, struct(enrollment_date, enrollment_id))",
    )
    list_stats = summarize(
        entries,
        "source",
        head="min(position)",
        length="count(*)",
        departures="sum(moves)",
    )
    position_ranges = join_dimension(students, list_stats, "source", "left").selectExpr(
        "student_id",
        "coalesce(departures, 0) AS departures",
        f"""stack(2,
            1L, least(depth, {catalog_size}),
            head, head + least(depth, length) - 1
        ) AS (first, last)""",
    )
    return expand_ranges(position_ranges, "first", "last", "position")
