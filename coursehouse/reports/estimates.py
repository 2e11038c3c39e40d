"""Sketch-based reports, for when exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver

# A theta sketch of 2^13 entries is exact up to that many students, then has about 1.1% error.
COURSE_SKETCH_BITS = 13
# A HyperLogLog sketch of 2^15 registers takes at most 32 KiB and has about 0.6% error.
MONTH_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
ACTIVITY_MEASURES = ("video_watched_min", "quiz_score", "assignment_score")


@report(control="activity_rows")
def approx_students_per_course(silver: Silver) -> DataFrame:
    """Count activity rows and estimate distinct active students per course.

    The sketch keeps the smallest hashes of the student ids, so the estimate depends only on
    the set of students, not on duplicates or row order.
    """
    sketch_expr = f"theta_sketch_agg(student_id, {COURSE_SKETCH_BITS})"
    return summarize(
        silver.activity.filter("course_id IS NOT NULL"),
        "course_id",
        activity_rows="count(*)",
        approx_students=f"theta_sketch_estimate({sketch_expr})",
    )


@report(control="enrollments")
def monthly_student_sketches(silver: Silver) -> DataFrame:
    """Return the enrollment count and a fixed-size HyperLogLog sketch of student ids per month."""
    dated_enrollments = silver.enrollments.filter("enrollment_date IS NOT NULL")
    return summarize(
        dated_enrollments.selectExpr(
            "trunc(enrollment_date, 'month') AS month", "student_id"
        ),
        "month",
        enrollments="count(*)",
        students=f"hll_sketch_agg(student_id, {MONTH_SKETCH_BITS})",
    )


def students_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up enrollments and estimated distinct students per month, per year and overall.

    Reads only ``monthly_student_sketches``. Merging sketches counts each student once, even
    if they enrolled in several months. The overall row is returned even for empty input.
    """
    periods_expr = """stack(3,
        'month', date_format(month, 'yyyy-MM'),
        'year', date_format(month, 'yyyy'),
        'all', 'all'
    ) AS (level, period)"""
    overall_row = create_inline_df(
        sketches.sparkSession,
        [("all", "all", 0)],
        "level string, period string, enrollments long",
    )
    return summarize(
        union_by_name(
            [overall_row, sketches.selectExpr(periods_expr, "enrollments", "students")],
            fill_gaps=True,
        ),
        "level",
        "period",
        total_enrollments="sum(enrollments)",
        approx_students="hll_sketch_estimate(hll_union_agg(students))",
    )


def activity_quantiles(activity: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each activity measure per course category.

    Nulls are ignored, so ``activity`` should be deduplicated but not yet have its nulls filled.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    category_metrics = summarize(
        join_dimension(activity, courses.select("course_id", "category"), "course_id"),
        "category",
        **{measure: f"""named_struct(
                'value_count', count({measure}),
                'quantiles', percentile_approx({measure}, array({probabilities}), {QUANTILE_ACCURACY})
            )""" for measure in ACTIVITY_MEASURES},
    )
    quantile_exprs = [
        f"found.quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        category_metrics.unpivot(
            "category", list(ACTIVITY_MEASURES), "measure", "found"
        )
        .filter("found.value_count > 0")
        .selectExpr("category", "measure", "found.value_count", *quantile_exprs)
    )
