"""Run each report directly on a directory of raw history tables, with no lakehouse setup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursehouse.entities import ACTIVITY
from coursehouse.operators.cleaning import deduplicate_by_id
from coursehouse.reports import (
    courses,
    estimates,
    instructors,
    overview,
    students,
    trends,
)
from coursehouse.sources.history import read_history
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse


def student_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid and number of course payments per student."""
    return students.student_payment_summary.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scores and total video minutes per student."""
    return students.student_activity_totals.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_dashboard_preagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every student with their payment summary and activity totals."""
    return students.student_dashboard_preagg.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_activity_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known students with activity, sorted by video minutes descending."""
    return students.student_activity_named.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_activity_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes watched and mean scores per student and course title."""
    return students.student_activity_by_course.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_dashboard_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy student dashboard, with totals inflated by join fan-out."""
    return students.student_dashboard_fanout.in_order(
        Silver.from_history(spark, data_dir)
    )


def student_dashboard_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student dashboard with exact totals."""
    return students.student_dashboard_exact.in_order(
        Silver.from_history(spark, data_dir)
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per age group."""
    return students.age_distribution.in_order(Silver.from_history(spark, data_dir))


def students_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per country."""
    return students.students_per_country.in_order(Silver.from_history(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue per country, highest first."""
    return students.revenue_by_country.in_order(Silver.from_history(spark, data_dir))


def payments_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue of any status and distinct payers per course, highest revenue first."""
    return courses.payments_per_course.in_order(Silver.from_history(spark, data_dir))


def top5_courses_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses by revenue of any status."""
    return courses.top5_courses_by_revenue.in_order(
        Silver.from_history(spark, data_dir)
    )


def revenue_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue per course title, highest first."""
    return courses.revenue_per_course.in_order(Silver.from_history(spark, data_dir))


def enrollments_per_course_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment count and mean progress per course, highest count first."""
    return courses.enrollments_per_course_id.in_order(
        Silver.from_history(spark, data_dir)
    )


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses by enrollment count."""
    return courses.top_courses.in_order(Silver.from_history(spark, data_dir))


def enrollments_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per course title, highest first, including titles that have none."""
    return courses.enrollments_per_title.in_order(Silver.from_history(spark, data_dir))


def course_difficulty_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per difficulty level, highest count first."""
    return courses.course_difficulty_distribution.in_order(
        Silver.from_history(spark, data_dir)
    )


def course_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every course with its instructor, enrollments, completed revenue and activity."""
    return courses.course_scorecard.in_order(Silver.from_history(spark, data_dir))


def instructor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy report of students and inflated revenue per instructor."""
    return instructors.instructor_performance.in_order(
        Silver.from_history(spark, data_dir)
    )


def instructor_performance_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct students and exact revenue per instructor."""
    return instructors.instructor_performance_exact.in_order(
        Silver.from_history(spark, data_dir)
    )


def enrollments_per_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per instructor name and expertise area, highest first."""
    return instructors.enrollments_per_instructor.in_order(
        Silver.from_history(spark, data_dir)
    )


def top_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five instructors by completed revenue."""
    return instructors.top_instructors.in_order(Silver.from_history(spark, data_dir))


def yearly_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per calendar year."""
    return trends.yearly_enrollments.in_order(Silver.from_history(spark, data_dir))


def yearly_student_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students and enrollments per calendar year."""
    return trends.yearly_student_enrollments.in_order(
        Silver.from_history(spark, data_dir)
    )


def top_course_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course with the most enrollments in each year."""
    return trends.top_course_per_year.in_order(Silver.from_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort that enrolls again in each later month."""
    return trends.cohort_retention.in_order(Silver.from_history(spark, data_dir))


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy single-row overview, with revenue inflated by join fan-out."""
    return overview.dashboard_table.in_order(Silver.from_history(spark, data_dir))


def dashboard_table_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row overview with exact totals."""
    return overview.dashboard_table_exact.in_order(Silver.from_history(spark, data_dir))


def approx_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity rows and estimate distinct active students per course."""
    return estimates.approx_students_per_course.in_order(
        Silver.from_history(spark, data_dir)
    )


def approx_yearly_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per month, and estimate students per month, year and overall from them."""
    sketch_table = Lakehouse.scratch(spark).table(GOLD, "monthly_student_sketches")
    sketch_table.replace(
        estimates.monthly_student_sketches(Silver.from_history(spark, data_dir))
    )
    return estimates.students_per_period(sketch_table.read())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of minutes and scores per course category, without zero-filling nulls."""
    activity = deduplicate_by_id(read_history(spark, data_dir, ACTIVITY), ACTIVITY)
    return estimates.activity_quantiles(
        activity, Silver.from_history(spark, data_dir).courses
    )
