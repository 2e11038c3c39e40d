"""Test each data quality check on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest

from coursehouse.entities import (
    ACTIVITY,
    COURSES,
    ENROLLMENTS,
    ENTITIES,
    INSTRUCTORS,
    PAYMENTS,
    STUDENTS,
)
from coursehouse.plans import queries as plans
from coursehouse.quality import queries as quality
from coursehouse.reports import queries as reports
from tests.helpers import assert_same_rows, line_table, raw_table, write_parquet

FIRST_DAY = {
    STUDENTS: [
        (1, "Ada", 30, "F", "DE"),
        (2, "NA", None, "F", "DE"),
        (3, "Cy", 150, "F", " de"),
    ],
    INSTRUCTORS: [(1, "Ines", "Knots", 4.0)],
    COURSES: [(1, "Knots", 1, "Craft", "Beginner", 2.0, 10)],
    ENROLLMENTS: [
        (1, 1, 1, None, "completed"),
        (2, 2, 1, None, "active"),
        (3, None, 2),
    ],
    ACTIVITY: [(1, 1, 1, 30, 80, 50), (2, 1, 1, 10, None, 50)],
    PAYMENTS: [
        (1, 1, 1, 10, "USD", "completed"),
        (2, 1, 1, 10, "USD", "completed"),
        (3, 2, 1, 7, "USD", "pending"),
        (4, 3, 9, 5, "USD", "completed"),
        (None, 1, 1, 3, "EUR", "completed"),
    ],
}
TEN_DAYS_LATER = {
    COURSES: [(2, "Late", 1, "Craft", "Beginner", 1.0, 0)],
    PAYMENTS: [(3, 2, 1, 7, "USD", "completed")],
}
FILES = {
    "a/payments_raw.csv": [
        "payment_id,student_id,course_id,amount,note",
        *("5,2,1,2.50,x", "6,NA,2,,x", "1,NA,1,99,7", "7,1,1,1,x,surplus"),
    ],
    "a/instructors_raw.csv": [",".join(INSTRUCTORS.columns)],
}

# Test cases: (query, filter applied to its result, expected rows).
FINDINGS = [
    (
        quality.csv_null_tokens,
        "true",
        [("payments", "student_id", "NA", 2), ("payments", "amount", "", 1)],
    ),
    (
        quality.csv_delivery_check,
        "entity IN ('payments', 'instructors', 'courses')",
        [
            ("a", "payments", "drifted", 4, "currency,status", "note"),
            ("a", "instructors", "empty", 0, "", ""),
            ("a", "courses", "missing", None, None, None),
        ],
    ),
    (
        quality.csv_infer_schema,
        "column_name IN ('payment_id', 'student_id', 'note')",
        [
            ("a/payments_raw.csv", "payment_id", 1, "bigint", 3, 0),
            ("a/payments_raw.csv", "student_id", 2, "double", 1, 2),
            ("a/payments_raw.csv", "note", 5, "string", 3, 0),
        ],
    ),
    (
        quality.silver_fill_report,
        "entity IN ('students', 'activity') AND column_name IN ('name', 'age', 'quiz_score')",
        [
            ("students", "name", 3, 1, None, None),
            ("students", "age", 3, 1, 90.0, 60.0),
            ("activity", "quiz_score", 2, 1, 80.0, 40.0),
        ],
    ),
    (
        quality.orphan_references,
        "true",
        [
            ("enrollments", 3, "student_id", None, "null", None),
            ("enrollments", 3, "course_id", 2, "late", 10),
            ("payments", 4, "course_id", 9, "unknown", None),
        ],
    ),
    (
        quality.revenue_reconciliation,
        "true",
        [
            ("EUR", "null_id", 1, 3),
            ("USD", "duplicate", 1, 7),
            ("USD", "not_completed", 1, 7),
            ("USD", "unknown_course", 1, 5),
            ("USD", "reported", 2, 20),
        ],
    ),
    (
        quality.enrollment_payment_mismatches,
        "true",
        [
            (1, 1, "overcharged", 1, 2, 20),
            (2, 1, "unpaid", 1, 0, 0),
            (3, 9, "not_enrolled", 0, 1, 5),
        ],
    ),
    (
        quality.report_inflation,
        "true",
        [
            ("student_dashboard_fanout", "total_paid", 52, 32, 52 / 32),
            ("student_dashboard_fanout", "total_video_minutes", 80, 40, 2.0),
            ("instructor_performance", "total_revenue", 54, 27, 2.0),
            ("dashboard_table", "total_revenue", 54, 32, 54 / 32),
        ],
    ),
    (quality.stale_statuses, "true", [("payments", "pending", "completed", 1, 10.0)]),
    (
        quality.implausible_values,
        "too_low + too_high > 0",
        [("students", "age", 2, 0, 1, 90.0, 30.0)],
    ),
    (quality.spelling_variants, "true", [("students", "country", " de", "DE", 1)]),
    (
        reports.course_scorecard,
        "true",
        [
            (1, "Knots", "Ines", 2, 0.5, 20, 1, 40, 40.0),
            (2, "Late", "Ines", 1, 0.0, 0, 0, 0, None),
        ],
    ),
    (
        plans.delivery_impact,
        "true",
        [
            (1, "Knots", "changed", 27, 29.5, 2, 2),
            (2, "Late", "added", None, 0, None, 0),
        ],
    ),
    (
        plans.delivery_schema_drift,
        "true",
        [
            ("a/payments_raw.csv", "note", "extra", 3, 3, 2),
            ("a/payments_raw.csv", "currency", "absent", 3, 0, 2),
            ("a/payments_raw.csv", "status", "absent", 3, 0, 2),
        ],
    ),
    (
        plans.run_status,
        "table_name RLIKE 'payment|activity'",
        [
            ("bronze", "payments_raw", "loaded", 3),
            ("bronze", "activity_raw", "skipped", None),
            ("silver", "payments", "loaded", 3),
            ("silver", "activity", "skipped", None),
            ("gold", "student_payment_summary", "created", 2),
            ("gold", "student_activity_summary", "failed", None),
        ],
    ),
    (
        plans.export_status,
        "table_name IN ('age_distribution', 'enrollments_per_course', 'payments_per_course')",
        [
            ("export", "age_distribution", "exported", 3),
            ("export", "enrollments_per_course", "exported", 2),
            ("export", "payments_per_course", "exported", 1),
        ],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by-hand")
    for entity in ENTITIES:
        first = raw_table(entity, FIRST_DAY[entity], day=date(2024, 1, 1))
        later = raw_table(
            entity, TEN_DAYS_LATER.get(entity, []), 100, date(2024, 1, 11)
        )
        write_parquet(
            pa.concat_tables([first, later]), folder / f"{entity.raw_name}.parquet"
        )
    write_parquet(line_table(FILES), folder / "extract_lines.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "part", "expected"),
    FINDINGS,
    ids=[query.__name__ for query, *_ in FINDINGS],
)
def test_query_returns_expected_findings(spark, folder, query, part, expected):
    assert_same_rows(query(spark, folder).filter(part), expected)
