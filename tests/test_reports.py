"""Test report business rules on small synthetic datasets."""

from __future__ import annotations

from datetime import date

import pytest

from coursehouse.reports import (
    courses,
    instructors,
    overview,
    queries,
    students,
    trends,
)
from tests.helpers import collect_sorted_rows, make_silver

# Sort column for each ordered report. Totals sort descending; null sorts as the largest value.
SORTED_BY = {
    "age_distribution": "age_group",
    "course_difficulty_distribution": "total_courses",
    "enrollments_per_course_id": "total_enrollments",
    "enrollments_per_instructor": "total_enrollments",
    "enrollments_per_title": "total_enrollments",
    "instructor_performance": "total_revenue",
    "payments_per_course": "total_revenue",
    "revenue_by_country": "total_revenue",
    "revenue_per_course": "total_revenue",
    "student_activity_named": "total_video_minutes",
    "top5_courses_by_revenue": "total_revenue",
    "top_courses": "total_enrollments",
    "top_instructors": "total_revenue",
    "yearly_enrollments": "year",
}


@pytest.mark.parametrize(("name", "column"), SORTED_BY.items())
def test_report_is_sorted_by_expected_column(spark, awkward_folder, name, column):
    rows = getattr(queries, name)(spark, awkward_folder).collect()
    keys = [(row[column] is None, row[column]) for row in rows]
    assert len(set(keys)) > 1 and keys == sorted(
        keys, reverse=column.startswith("total_")
    )


def test_age_group_boundaries(spark):
    ages = [0, 18, 19, 25, 26, 40, 41, -1, None]
    silver = make_silver(spark, students=[(n, "x", age) for n, age in enumerate(ages)])
    groups = students.age_distribution.in_order(silver).collect()
    assert groups == [("0-18", 3), ("19-25", 2), ("26-40", 2), ("40+", 2)]


def test_null_score_counts_as_zero_in_average(spark):
    silver = make_silver(
        spark, activity=[(1, 7, 1, 5, 80, 60), (2, 7, 1, None, None, 60)]
    )
    assert collect_sorted_rows(students.student_activity_totals(silver)) == [
        (7, 40.0, 60.0, 5)
    ]


def test_student_dashboard_fanout_exact_and_preagg_variants(spark):
    silver = make_silver(
        spark,
        students=[(1, "Busy"), (2, "Idle")],
        payments=[(1, 1, 5, 10), (2, 1, None, 20)],
        enrollments=[(1, 1, 5), (2, 1, 5), (3, 1, 6)],
        activity=[(1, 1, 5, 5, 50, 70), (2, 1, 5, 5, 70, 90)],
    )
    inactive = (2, "Idle", None, 0, None, None, None)
    inflated = (1, "Busy", 180, 2, 60, 80, 60)
    exact = (1, "Busy", 30, 2, 60, 80, 10)
    assert collect_sorted_rows(students.student_dashboard_fanout(silver)) == [
        inflated,
        inactive,
    ]
    assert collect_sorted_rows(students.student_dashboard_exact(silver)) == [
        exact,
        inactive,
    ]
    assert collect_sorted_rows(students.student_dashboard_preagg(silver)) == [
        (1, 30, 1, 60, 80, 10),
        (2, None, None, None, None, None),
    ]


def test_instructor_revenue_fans_out_per_enrollment_and_sorts_nulls_first(spark):
    silver = make_silver(
        spark,
        instructors=[(1, "Paid"), (2, "Unpaid"), (3, "No course")],
        courses=[(10, "a", 1), (11, "b", 1), (12, "c", 2)],
        enrollments=[(1, 7, 10), (2, 7, 10), (3, None, 10)],
        payments=[(1, 7, 10, 100), (2, 8, 11, 5)],
    )
    assert instructors.instructor_performance.in_order(silver).collect() == [
        (2, "Unpaid", 0, None),
        (1, "Paid", 1, 305),
    ]


def test_overview_counts_only_rows_joined_to_known_students(spark):
    silver = make_silver(
        spark,
        students=[(1,), (2,)],
        instructors=[(1,), (2,)],
        courses=[(10, "reached", 1), (11, "unreached", 2)],
        enrollments=[(1, 1, 10), (2, 1, 10), (3, 1, 99), (4, 1, None), (5, 404, 11)],
        payments=[(1, 2, 10, 1), (2, 2, 99, 10), (3, 1, 11, 100), (4, 1, None, 1000)],
    )
    assert collect_sorted_rows(overview.dashboard_table(silver)) == [(2, 1, 1, 4, 12)]
    assert collect_sorted_rows(overview.dashboard_table_exact(silver)) == [
        (2, 2, 2, 5, 1111, None)
    ]


def test_revenue_per_course_sums_only_completed_payments_by_title(spark):
    statuses = ["completed", "Completed", "completed ", "pending", None]
    payments = [(n, 7, 1, 10, "USD", status) for n, status in enumerate(statuses)]
    silver = make_silver(
        spark,
        courses=[(1, "Same"), (2, "Same")],
        payments=[*payments, (9, 7, 2, 1, "EUR", "completed")],
    )
    assert collect_sorted_rows(courses.revenue_per_course(silver)) == [("Same", 11)]
    assert collect_sorted_rows(courses.payments_per_course(silver)) == [
        (1, "Same", 50, 1),
        (2, "Same", 1, 1),
    ]


def test_ties_are_broken_by_lowest_id(spark):
    ids = range(7, 0, -1)
    silver = make_silver(
        spark,
        courses=[(n, "x") for n in ids],
        payments=[(n, 1, n, 20 if n == 7 else 10) for n in ids],
        enrollments=[(n, 1, n) for n in ids],
    )
    top_courses = courses.top5_courses_by_revenue.in_order(silver).collect()
    assert [row.course_id for row in top_courses] == [7, 1, 2, 3, 4]
    assert collect_sorted_rows(trends.top_course_per_year(silver)) == [
        (None, 1, "x", 1)
    ]


def test_retention_counts_calendar_months(spark):
    events = [(1, date(2023, 12, 31)), (1, date(2024, 1, 1)), (1, date(2024, 1, 31))]
    events += [(2, date(2023, 12, 1)), (2, None), (None, date(2023, 12, 5))]
    silver = make_silver(
        spark,
        enrollments=[
            (n, student_id, 1, day) for n, (student_id, day) in enumerate(events)
        ],
    )
    assert collect_sorted_rows(trends.cohort_retention(silver)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 1, 1, 2, 0.5),
    ]
