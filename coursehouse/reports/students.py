"""Student reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.functions.money import IS_COMPLETED, TOTAL_TYPE, money_sum
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.reports.report import report
from coursehouse.sources.silver import Silver

# Inclusive age bounds of each group. All other ages, including negative ones, map to OTHER_AGES.
AGE_GROUPS = {"0-18": (0, 18), "19-25": (19, 25), "26-40": (26, 40)}
OTHER_AGES = "40+"


@report(control="total_paid")
def student_payment_summary(silver: Silver) -> DataFrame:
    """Return the total paid and number of course payments per student, including unknown ids."""
    return summarize(
        silver.payments,
        "student_id",
        total_paid=money_sum(),
        courses_enrolled="count(course_id)",
    )


@report(control="total_video_minutes")
def student_activity_totals(silver: Silver) -> DataFrame:
    """Return mean scores and video minutes per student with activity, including unknown ids."""
    return summarize(
        silver.activity,
        "student_id",
        avg_quiz="avg(quiz_score)",
        avg_assignment="avg(assignment_score)",
        total_video_minutes="sum(video_watched_min)",
    )


def dashboard_from_summaries(
    silver: Silver, payments: DataFrame, activity: DataFrame
) -> DataFrame:
    """Left join all students to the payment summary and activity totals."""
    students = silver.students.select("student_id")
    return students.join(payments, "student_id", "left").join(
        activity, "student_id", "left"
    )


@report(control="total_paid")
def student_dashboard_preagg(silver: Silver) -> DataFrame:
    """Return one row per student with payment and activity metrics, null where there are none."""
    return dashboard_from_summaries(
        silver, student_payment_summary(silver), student_activity_totals(silver)
    )


@report(control="total_video_minutes", order=("-total_video_minutes", "student_id"))
def student_activity_named(silver: Silver) -> DataFrame:
    """Return the name, video minutes and mean scores of each known student with activity."""
    with_names = student_activity_totals(silver).join(_names(silver), "student_id")
    return with_names.selectExpr(
        "student_id",
        "student_name",
        "total_video_minutes",
        "avg_quiz AS avg_quiz_score",
        "avg_assignment AS avg_assignment_score",
    )


@report(control="total_minutes_watched")
def student_activity_by_course(silver: Silver) -> DataFrame:
    """Return minutes and mean scores per known student and course title, merging equal titles."""
    per_course = summarize(
        silver.activity,
        "student_id",
        "course_id",
        sittings="count(*)",
        minutes="sum(video_watched_min)",
        quiz_points="sum(quiz_score)",
        assignment_points="sum(assignment_score)",
    )
    per_title = summarize(
        join_dimension(
            per_course, silver.courses.select("course_id", "course_title"), "course_id"
        ),
        "student_id",
        "course_title",
        total_minutes_watched="sum(minutes)",
        avg_quiz_score="sum(quiz_points) / sum(sittings)",
        avg_assignment_score="sum(assignment_points) / sum(sittings)",
    )
    with_names = join_dimension(per_title, _names(silver), "student_id")
    return with_names.select("student_id", "student_name", *per_title.columns[1:])


@report(control="total_paid")
def student_dashboard_exact(silver: Silver) -> DataFrame:
    """Return exact totals per student, counting each payment and activity row once."""
    return _student_dashboard(silver, total_paid="paid", total_video_minutes="minutes")


@report(control="total_paid")
def student_dashboard_fanout(silver: Silver) -> DataFrame:
    """Return the legacy student dashboard, with totals inflated by join fan-out.

    Its consumers expect totals over the Cartesian product of each student's payments,
    enrollments and activity rows. Multiplying each exact sum by the other two row counts
    reproduces those totals without materializing the product.
    """
    payment_count, enrollment_count, activity_count = (
        f"coalesce({column}, 1)" for column in ("payments", "enrollments", "sittings")
    )
    return _student_dashboard(
        silver,
        total_paid=f"CAST(paid * {enrollment_count} * {activity_count} AS {TOTAL_TYPE})",
        total_video_minutes=f"CAST(minutes AS decimal(38,0)) * {payment_count} * {enrollment_count}",
    )


@report(control="total_students", order=("age_group",))
def age_distribution(silver: Silver) -> DataFrame:
    """Count students per age group. Missing ages are 0 in silver and fall in the youngest group."""
    when_clauses = " ".join(
        f"WHEN age BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in AGE_GROUPS.items()
    )
    age_groups = silver.students.selectExpr(
        f"CASE {when_clauses} ELSE '{OTHER_AGES}' END AS age_group"
    )
    return summarize(age_groups, "age_group", total_students="count(*)")


@report(control="total_students")
def students_per_country(silver: Silver) -> DataFrame:
    """Count students per country, including those with no enrollments."""
    return summarize(silver.students, "country", total_students="count(*)")


@report(control="total_revenue", order=("-total_revenue", "country"))
def revenue_by_country(silver: Silver) -> DataFrame:
    """Return completed revenue per country of the paying student."""
    per_student = summarize(
        silver.payments.filter(IS_COMPLETED), "student_id", paid=money_sum()
    )
    with_country = per_student.join(
        silver.students.select("student_id", "country"), "student_id"
    )
    return summarize(with_country, "country", total_revenue="sum(paid)")


def _names(silver: Silver) -> DataFrame:
    return silver.students.selectExpr("student_id", "name AS student_name")


def _student_dashboard(
    silver: Silver, total_paid: str, total_video_minutes: str
) -> DataFrame:
    """Build the dashboard, with both totals given as SQL expressions over per-student metrics."""
    payment_metrics = summarize(
        silver.payments, "student_id", payments="count(*)", paid=money_sum()
    )
    enrollment_metrics = summarize(
        silver.enrollments,
        "student_id",
        enrollments="count(*)",
        courses="count(DISTINCT course_id)",
    )
    activity_metrics = summarize(
        silver.activity,
        "student_id",
        sittings="count(*)",
        minutes="sum(video_watched_min)",
        avg_quiz_score="avg(quiz_score)",
        avg_assignment_score="avg(assignment_score)",
    )
    return (
        _names(silver)
        .join(payment_metrics, "student_id", "left")
        .join(enrollment_metrics, "student_id", "left")
        .join(activity_metrics, "student_id", "left")
        .selectExpr(
            "student_id",
            "student_name",
            f"{total_paid} AS total_paid",
            "coalesce(courses, 0) AS courses_enrolled",
            "avg_quiz_score",
            "avg_assignment_score",
            f"{total_video_minutes} AS total_video_minutes",
        )
    )
