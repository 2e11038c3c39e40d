"""Instructor reports. Each course's metrics are attributed to its instructor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.functions.money import IS_COMPLETED, money_sum
from coursehouse.operators.frames import sort_by, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.report import TOP_PLACES, report
from coursehouse.sources.silver import Silver

_BY_REVENUE = ("-total_revenue", "instructor_id")
_BY_ENROLLMENTS = ("-total_enrollments", "instructor_name", "expertise_area")


@report(control="total_revenue", order=_BY_REVENUE)
def instructor_performance(silver: Silver) -> DataFrame:
    """Return the legacy report of students and inflated revenue per instructor.

    A payment counts once per enrollment in its course, and once if there is none. Multiplying
    course revenue by the enrollment count reproduces this fan-out without a row-level join.
    """
    # Equivalent to count(*), but reads the same columns as the student count so both share a scan.
    row_count_expr = "count(student_id) + count_if(student_id IS NULL)"
    counts = summarize(silver.enrollments, "course_id", enrollments=row_count_expr)
    revenue = summarize(silver.payments, "course_id", paid=money_sum())
    inflated_revenue = revenue.join(counts, "course_id", "left").selectExpr(
        "course_id", "paid * coalesce(enrollments, 1) AS revenue"
    )
    return _performance(silver, inflated_revenue)


@report(control="total_revenue")
def instructor_performance_exact(silver: Silver) -> DataFrame:
    """Return distinct students and exact revenue for each instructor who has a course."""
    return _performance(
        silver, summarize(silver.payments, "course_id", revenue=money_sum())
    )


@report(control="total_enrollments", order=_BY_ENROLLMENTS)
def enrollments_per_instructor(silver: Silver) -> DataFrame:
    """Count enrollments per instructor name and expertise area, with 0 where there are none."""
    per_course = summarize(silver.enrollments, "course_id", enrollments="count(*)")
    per_instructor = summarize(
        per_course.join(_course_instructors(silver), "course_id"),
        "instructor_id",
        enrollments="sum(enrollments)",
    )
    return summarize(
        _instructor_profiles(silver).join(per_instructor, "instructor_id", "left"),
        "instructor_name",
        "expertise_area",
        total_enrollments="coalesce(sum(enrollments), 0)",
    )


@report(control="total_revenue", order=_BY_REVENUE)
def top_instructors(silver: Silver) -> DataFrame:
    """Return the top five instructors by completed revenue, breaking ties by lowest id."""
    per_course = summarize(
        silver.payments.filter(IS_COMPLETED), "course_id", revenue=money_sum()
    )
    per_instructor = summarize(
        per_course.join(_course_instructors(silver), "course_id"),
        "instructor_id",
        total_revenue="sum(revenue)",
    )
    with_names = (
        _instructor_profiles(silver)
        .drop("expertise_area")
        .join(per_instructor, "instructor_id")
    )
    return sort_by(with_names, _BY_REVENUE).limit(TOP_PLACES)


def _course_instructors(silver: Silver) -> DataFrame:
    return silver.courses.select("course_id", "instructor_id")


def _instructor_profiles(silver: Silver) -> DataFrame:
    return silver.instructors.selectExpr(
        "instructor_id", "name AS instructor_name", "expertise_area"
    )


def _performance(silver: Silver, course_revenue: DataFrame) -> DataFrame:
    course_instructors = _course_instructors(silver)
    instructor_revenue = summarize(
        course_instructors.join(course_revenue, "course_id", "left"),
        "instructor_id",
        total_revenue="sum(revenue)",
    )
    student_counts = summarize(
        join_dimension(silver.enrollments, course_instructors, "course_id"),
        "instructor_id",
        students="count(DISTINCT student_id)",
    )
    return (
        _instructor_profiles(silver)
        .join(instructor_revenue, "instructor_id")
        .join(student_counts, "instructor_id", "left")
        .selectExpr(
            "instructor_id",
            "instructor_name",
            "coalesce(students, 0) AS total_students",
            "total_revenue",
        )
    )
