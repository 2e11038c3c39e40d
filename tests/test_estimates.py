"""Tests for sketch estimates vs. exact counts, on inputs large enough to force approximation."""

from __future__ import annotations

import numpy as np
import pytest

from coursehouse.entities import ACTIVITY, COURSES
from coursehouse.reports import estimates, queries
from coursehouse.sources.silver import Silver
from tests.helpers import (
    make_df,
    raw_table,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)


def test_approx_students_per_course_is_within_tolerance_and_ignores_duplicates(spark):
    sizes = {1: 60_000, 2: 9_000, 3: 40, 4: 0}
    courses_df = make_df(spark, sizes.items(), course_id="bigint", size="int")
    activity_df = courses_df.selectExpr(
        "course_id",
        "explode_outer(IF(size > 0, sequence(1L, size), NULL)) AS student_id",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimates.approx_students_per_course(Silver(lambda _, df=df: df))
        )
        for df in (activity_df, activity_df.union(activity_df).repartition(5))
    )
    assert {course: students for course, _, students in baseline} == pytest.approx(
        sizes, rel=0.05
    )
    assert with_duplicates == [
        (course, 2 * row_count, students) for course, row_count, students in baseline
    ]


def test_counts_distinct_students_per_period(spark):
    enrollments_df = spark.range(120_000).selectExpr(
        "IF(id % 3 = 2, NULL, id % 20000) AS student_id",
        "add_months(DATE '2023-11-30', int(id % 3)) AS enrollment_date",
    )
    null_date_df = make_df(
        spark, [(-1, None)], student_id="bigint", enrollment_date="date"
    )
    sketches_df = estimates.monthly_student_sketches(
        Silver(lambda _: enrollments_df.union(null_date_df))
    )
    approx_total = pytest.approx(20_000, rel=0.05)
    assert collect_sorted_rows(estimates.students_per_period(sketches_df)) == [
        ("all", "all", 120_000, approx_total),
        ("month", "2023-11", 40_000, approx_total),
        ("month", "2023-12", 40_000, approx_total),
        ("month", "2024-01", 40_000, 0),
        ("year", "2023", 80_000, approx_total),
        ("year", "2024", 40_000, 0),
    ]


def test_monthly_sketch_estimates_approximate_exact_counts(spark, awkward_folder):
    exact_sql = """
        SELECT strftime(enrollment_date, '%Y-%m'), count(*), count(DISTINCT student_id)
        FROM (
            FROM enrollments_raw WHERE enrollment_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY src_seq) = 1
        )
        WHERE enrollment_date IS NOT NULL GROUP BY ALL"""
    monthly_df = queries.approx_yearly_students(spark, awkward_folder).filter(
        "level = 'month'"
    )
    assert collect_sorted_rows(monthly_df.drop("level")) == [
        (month, row_count, pytest.approx(students, rel=0.05, abs=2))
        for month, row_count, students in sorted(
            run_sql(awkward_folder, exact_sql).fetchall()
        )
    ]


def test_returns_grand_total_row_for_empty_enrollments(spark, empty_folder):
    assert collect_sorted_rows(queries.approx_yearly_students(spark, empty_folder)) == [
        ("all", "all", 0, 0)
    ]


def test_activity_estimates_exclude_duplicate_and_null_keys(spark, tmp_path):
    rows = {
        COURSES: [(1, "Knots", None, "NA")],
        ACTIVITY: [
            (1, 7, 1, 10),
            (1, 8, 1, 99),
            (2, 7, 1, None),
            (3, None, 404, 5),
            (None, 9, 1),
        ],
    }
    for entity in rows:
        write_parquet(
            raw_table(entity, rows[entity]), tmp_path / f"{entity.raw_name}.parquet"
        )
    student_counts_df = queries.approx_students_per_course(spark, str(tmp_path))
    quantiles_df = queries.approx_activity_quantiles(spark, str(tmp_path))
    assert collect_sorted_rows(student_counts_df) == [(1, 2, 1), (404, 1, 0)]
    assert collect_sorted_rows(quantiles_df) == [
        ("General", "video_watched_min", 1, 10, 10, 10, 10)
    ]


def test_quantiles_are_input_values_within_rank_error(spark):
    activity_df = spark.range(50_000).selectExpr(
        "id % 3 AS course_id",
        "int(pow(pmod(hash(id), 300), 2)) - 5 AS video_watched_min",
        "IF(id % 5 = 0, NULL, pmod(hash(id), 101)) AS quiz_score",
        "int(NULL) AS assignment_score",
    )
    courses_df = make_df(
        spark, [(0, "Art"), (1, "Art")], course_id="bigint", category="string"
    )
    matched_activity = activity_df.filter("course_id < 2").toArrow()
    actual = collect_sorted_rows(estimates.activity_quantiles(activity_df, courses_df))
    assert [row[:2] for row in actual] == [
        ("Art", "quiz_score"),
        ("Art", "video_watched_min"),
    ]
    for _, measure, count, *quantiles in actual:
        values = matched_activity[measure].drop_null().to_numpy()
        assert count == len(values)
        for probability, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            assert value in values
            assert (
                np.mean(values < value) - 0.01
                <= probability
                <= np.mean(values <= value) + 0.01
            )
