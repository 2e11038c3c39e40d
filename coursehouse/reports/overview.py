"""Single-row overviews of business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.functions.money import IS_COMPLETED, money_sum
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver


@report(control="total_revenue")
def dashboard_table(silver: Silver) -> DataFrame:
    """Return the legacy overview, based on enrollments that match a known student.

    Courses and instructors count only if they join to such an enrollment. A course's payments
    count once per such enrollment, even if the course is missing from the courses table.
    """
    matched_enrollments = join_dimension(
        silver.enrollments, silver.students.select("student_id"), "student_id"
    )
    courses = silver.courses.selectExpr("course_id", "instructor_id", "true AS listed")
    instructors = silver.instructors.selectExpr(
        "instructor_id", "instructor_id AS known_instructor"
    )
    per_course = (
        summarize(matched_enrollments, "course_id", enrollments="count(*)")
        .join(
            summarize(silver.payments, "course_id", paid=money_sum()),
            "course_id",
            "left",
        )
        .join(courses, "course_id", "left")
    )
    enrollment_totals = summarize(
        join_dimension(per_course, instructors, "instructor_id", "left"),
        total_instructors="count(DISTINCT known_instructor)",
        total_courses="count(listed)",
        total_enrollments="coalesce(sum(enrollments), 0)",
        total_revenue="sum(paid * enrollments)",
    )
    return _combine_totals(
        summarize(silver.students, total_students="count(*)"), enrollment_totals
    )


@report(control="total_revenue")
def dashboard_table_exact(silver: Silver) -> DataFrame:
    """Return exact totals over the whole silver layer, counting each row once."""
    return _combine_totals(
        summarize(silver.students, total_students="count(*)"),
        summarize(silver.instructors, total_instructors="count(*)"),
        summarize(silver.courses, total_courses="count(*)"),
        summarize(silver.enrollments, total_enrollments="count(*)"),
        summarize(
            silver.payments,
            total_revenue=money_sum(),
            completed_revenue=f"{money_sum()} FILTER (WHERE {IS_COMPLETED})",
        ),
    )


def _combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    unioned = union_by_name(totals, fill_gaps=True)
    return summarize(unioned, **{name: f"max({name})" for name in unioned.columns})
