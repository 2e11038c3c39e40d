"""Course reports. Courses that share a title stay separate by id and are merged by title."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.functions.money import IS_COMPLETED, money_sum
from coursehouse.operators.frames import sort_by, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.report import TOP_PLACES, report
from coursehouse.sources.silver import Silver

_BY_REVENUE = ("-total_revenue", "course_id")
_BY_ENROLLMENTS = ("-total_enrollments", "course_id")


@report(control="total_revenue", order=_BY_REVENUE)
def payments_per_course(silver: Silver) -> DataFrame:
    """Return revenue and distinct payers per course, across all payment statuses."""
    return _aggregate_per_course(
        silver,
        silver.payments,
        total_revenue=money_sum(),
        total_students="count(DISTINCT student_id)",
    )


@report(control="total_revenue", order=_BY_REVENUE)
def top5_courses_by_revenue(silver: Silver) -> DataFrame:
    """Return the top five courses by revenue of any status, breaking ties by lowest id."""
    revenue = _aggregate_per_course(silver, silver.payments, total_revenue=money_sum())
    return sort_by(revenue, _BY_REVENUE).limit(TOP_PLACES)


@report(control="total_revenue", order=("-total_revenue", "course_title"))
def revenue_per_course(silver: Silver) -> DataFrame:
    """Return completed revenue per course title."""
    revenue = _aggregate_per_course(
        silver, silver.payments.filter(IS_COMPLETED), revenue=money_sum()
    )
    return summarize(revenue, "course_title", total_revenue="sum(revenue)")


@report(control="total_enrollments", order=_BY_ENROLLMENTS)
def enrollments_per_course_id(silver: Silver) -> DataFrame:
    """Return the enrollment count and mean progress of each course that has enrollments."""
    return _aggregate_per_course(
        silver,
        silver.enrollments,
        total_enrollments="count(*)",
        avg_progress="avg(progress_percent)",
    )


@report(control="total_enrollments", order=_BY_ENROLLMENTS)
def top_courses(silver: Silver) -> DataFrame:
    """Return the top five courses by enrollment count, breaking ties by lowest id."""
    counts = _aggregate_per_course(
        silver, silver.enrollments, total_enrollments="count(*)"
    )
    return sort_by(counts, _BY_ENROLLMENTS).limit(TOP_PLACES)


@report(control="total_enrollments", order=("-total_enrollments", "course_title"))
def enrollments_per_title(silver: Silver) -> DataFrame:
    """Count enrollments per course title, with 0 for titles that have none."""
    counts = summarize(silver.enrollments, "course_id", enrollments="count(*)")
    courses = silver.courses.join(counts, "course_id", "left")
    return summarize(
        courses, "course_title", total_enrollments="coalesce(sum(enrollments), 0)"
    )


@report(control="total_courses", order=("-total_courses", "difficulty_level"))
def course_difficulty_distribution(silver: Silver) -> DataFrame:
    """Count courses per difficulty level."""
    return summarize(silver.courses, "difficulty_level", total_courses="count(*)")


@report(control="completed_revenue")
def course_scorecard(silver: Silver) -> DataFrame:
    """Return every course with its instructor, enrollments, completed revenue and activity."""
    enrollment_metrics = summarize(
        silver.enrollments,
        "course_id",
        enrollments="count(*)",
        completion_rate=f"count_if({IS_COMPLETED}) / count(*)",
    )
    revenue = summarize(
        silver.payments.filter(IS_COMPLETED), "course_id", revenue=money_sum()
    )
    activity_metrics = summarize(
        silver.activity,
        "course_id",
        students="count(DISTINCT student_id)",
        minutes="sum(video_watched_min)",
        avg_quiz_score="avg(quiz_score)",
    )
    course_metrics = (
        silver.courses.join(enrollment_metrics, "course_id", "left")
        .join(revenue, "course_id", "left")
        .join(activity_metrics, "course_id", "left")
    )
    return join_dimension(
        course_metrics, silver.instructors, "instructor_id", "left"
    ).selectExpr(
        "course_id",
        "course_title",
        "name AS instructor_name",
        "coalesce(enrollments, 0) AS total_enrollments",
        "completion_rate",
        "coalesce(revenue, 0) AS completed_revenue",
        "coalesce(students, 0) AS active_students",
        "coalesce(minutes, 0) AS total_video_minutes",
        "avg_quiz_score",
    )


def _aggregate_per_course(
    silver: Silver, facts: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate ``facts`` by course id and add the title, dropping unmatched courses."""
    titles = silver.courses.select("course_id", "course_title")
    return titles.join(summarize(facts, "course_id", **measures), "course_id")
