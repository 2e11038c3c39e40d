"""Enrollment trend reports. Enrollments without a date are grouped under a null year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.dedup import keep_first
from coursehouse.operators.frames import summarize
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver


def with_year(enrollments: DataFrame) -> DataFrame:
    return enrollments.selectExpr("*", "year(enrollment_date) AS year")


@report(control="total_enrollments", order=("year",))
def yearly_enrollments(silver: Silver) -> DataFrame:
    """Count enrollments per calendar year."""
    return summarize(
        with_year(silver.enrollments), "year", total_enrollments="count(*)"
    )


@report(control="total_enrollments")
def yearly_student_enrollments(silver: Silver) -> DataFrame:
    """Count distinct enrolling students and enrollments per calendar year."""
    return summarize(
        with_year(silver.enrollments),
        "year",
        total_students="count(DISTINCT student_id)",
        total_enrollments="count(*)",
    )


@report(control="total_enrollments")
def top_course_per_year(silver: Silver) -> DataFrame:
    """Return the known course with the most enrollments per year, breaking ties by lowest id."""
    counts = summarize(
        with_year(silver.enrollments), "year", "course_id", total_enrollments="count(*)"
    )
    with_titles = counts.join(silver.courses, "course_id").select(
        "year", "course_id", "course_title", "total_enrollments"
    )
    return keep_first(with_titles, "year", ["total_enrollments DESC", "course_id"])


@report(control="active_students")
def cohort_retention(silver: Silver) -> DataFrame:
    """Return the count and share of each cohort that enrolls again in each later month.

    Cohorts are defined by first enrollment month. Each student's set of months and each cohort's
    window partition are bounded by the number of months, regardless of enrollment volume.
    """
    valid_enrollments = silver.enrollments.filter(
        "student_id IS NOT NULL AND enrollment_date IS NOT NULL"
    )
    active_months = (
        summarize(
            valid_enrollments,
            "student_id",
            months="collect_set(trunc(enrollment_date, 'month'))",
        )
        .selectExpr("array_min(months) AS cohort_month", "months")
        .selectExpr("cohort_month", "explode(months) AS month")
        .selectExpr(
            "cohort_month", "int(months_between(month, cohort_month)) AS month_offset"
        )
    )
    return (
        summarize(
            active_months, "cohort_month", "month_offset", active_students="count(*)"
        )
        .selectExpr(
            "*", "max(active_students) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_students / cohort_size AS retention")
    )
