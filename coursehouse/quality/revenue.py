"""Reconcile payments with revenue and enrollments, and legacy reports with their exact versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.entities import PAYMENTS
from coursehouse.functions.literals import labels
from coursehouse.functions.money import IS_COMPLETED, TOTAL_TYPE, money_sum
from coursehouse.operators.cleaning import clean, with_defaults
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.instructors import (
    instructor_performance,
    instructor_performance_exact,
)
from coursehouse.reports.overview import dashboard_table, dashboard_table_exact
from coursehouse.reports.students import (
    student_dashboard_exact,
    student_dashboard_fanout,
)
from coursehouse.sources.silver import Silver

# Each entry is (legacy report with join fan-out, exact counterpart, inflated measures).
INFLATED_REPORTS = (
    (
        student_dashboard_fanout,
        student_dashboard_exact,
        ["total_paid", "total_video_minutes"],
    ),
    (instructor_performance, instructor_performance_exact, ["total_revenue"]),
    (dashboard_table, dashboard_table_exact, ["total_revenue"]),
)


def revenue_bridge(raw_payments_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Reconcile raw payments with reported revenue, by currency and bucket.

    The buckets are ``null_id``, ``duplicate``, ``not_completed``, ``unknown_course`` and
    ``reported``. Duplicates are computed with offsetting entries: every row with an id starts
    in ``duplicate``, then each retained row is subtracted and added to its final bucket.
    This avoids shuffling all duplicates of an id to a single task.
    """
    aggregations = {"payments": "count(*)", "amount": money_sum()}
    initial_df = with_defaults(raw_payments_df, PAYMENTS).selectExpr(
        "*", "IF(payment_id IS NULL, 'null_id', 'duplicate') AS bucket"
    )
    retained_df = summarize(
        clean(raw_payments_df, PAYMENTS),
        "currency",
        "course_id",
        "status",
        **aggregations,
    )
    known_courses_df = courses_df.selectExpr("course_id", "true AS listed")
    bucket_expr = f"""CASE
        WHEN {IS_COMPLETED} AND listed THEN 'reported'
        WHEN {IS_COMPLETED} THEN 'unknown_course'
        ELSE 'not_completed'
    END"""
    adjustments_df = join_dimension(
        retained_df, known_courses_df, "course_id", "left"
    ).selectExpr(
        "currency",
        f"""stack(2,
            'duplicate', -payments, -amount,
            {bucket_expr}, payments, amount
        ) AS (bucket, payments, amount)""",
    )
    return summarize(
        union_by_name(
            [
                summarize(initial_df, "currency", "bucket", **aggregations),
                adjustments_df,
            ]
        ),
        "currency",
        "bucket",
        payment_rows="sum(payments)",
        total_amount="sum(amount)",
    ).filter("payment_rows > 0")


def seat_mismatches(silver: Silver) -> DataFrame:
    """Find student-course pairs that are ``unpaid``, ``not_enrolled`` or ``overcharged``."""
    events_df = union_by_name(
        [
            silver.enrollments.select("student_id", "course_id", "enrollment_id"),
            silver.payments.filter(IS_COMPLETED).drop("currency", "status"),
        ],
        fill_gaps=True,
    )
    totals_df = summarize(
        events_df.filter("student_id IS NOT NULL AND course_id IS NOT NULL"),
        "student_id",
        "course_id",
        enrollments="count(enrollment_id)",
        completed_payments="count(payment_id)",
        total_paid=f"coalesce({money_sum()}, 0)",
    )
    candidates_df = totals_df.filter(
        "completed_payments = 0 OR completed_payments > enrollments"
    )
    return (
        join_dimension(
            candidates_df,
            silver.courses.select("course_id", "price"),
            "course_id",
            "left",
        )
        .filter("completed_payments > 0 OR price > 0")
        .selectExpr(
            "student_id",
            "course_id",
            """CASE
                WHEN completed_payments = 0 THEN 'unpaid'
                WHEN enrollments = 0 THEN 'not_enrolled'
                ELSE 'overcharged'
            END AS issue""",
            "enrollments",
            "completed_payments",
            "total_paid",
        )
    )


def inflation_factors(silver: Silver) -> DataFrame:
    """Return the ratio (``factor``) of each inflated total to its exact total.

    This shows report users what to expect when they migrate to the exact version.
    """
    total_dfs = [
        summarize(
            report(silver),
            **{name: f"CAST(sum({name}) AS {TOTAL_TYPE})" for name in measures},
        )
        .unpivot([], measures, "measure", variant)
        .selectExpr(*labels(report=legacy_report.name), "*")
        for legacy_report, exact_report, measures in INFLATED_REPORTS
        for variant, report in {
            "established": legacy_report,
            "exact": exact_report,
        }.items()
    ]
    return summarize(
        union_by_name(total_dfs, fill_gaps=True),
        "report",
        "measure",
        established_total="max(established)",
        exact_total="max(exact)",
    ).selectExpr(
        "*", "try_divide(double(established_total), double(exact_total)) AS factor"
    )
