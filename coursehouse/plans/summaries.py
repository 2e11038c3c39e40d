"""Gold summaries that are updated incrementally by batch or streaming loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.entities import ACTIVITY, COURSES, ENROLLMENTS, PAYMENTS, STUDENTS
from coursehouse.functions.money import IS_COMPLETED, TOTAL_TYPE, money_sum
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.plans.incremental import (
    Contribution,
    IncrementalSummary,
    update_distinct_table,
)
from coursehouse.plans.outcomes import Outcome, run_table_task
from coursehouse.plans.silver import insert_rows
from coursehouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from coursehouse.storage.tables import Table

_COUNT = ("sum", "bigint")
_MONEY = ("sum", TOTAL_TYPE)
_FLAG = ("max", "boolean")

# Optional columns, present in silver only if a load included them in ``carry``.
_LOAD_METADATA_TYPES = {"load_no": "int", "extract_date": "date"}

_LAST_LOAD = "load_no AS last_load"
_YEAR = "year(enrollment_date) AS year"


def _make_contribution(*expressions: str, where: str = "true") -> Contribution:
    """Build a filter-and-select transform. Missing load metadata columns default to null."""

    def transform(df: DataFrame) -> DataFrame:
        missing_columns = _LOAD_METADATA_TYPES.keys() - df.columns
        null_exprs = (
            f"CAST(NULL AS {_LOAD_METADATA_TYPES[name]}) AS {name}"
            for name in missing_columns
        )
        return df.selectExpr("*", *null_exprs).filter(where).selectExpr(*expressions)

    return transform


class PaymentsPerCourse(IncrementalSummary):
    """Revenue (all statuses), distinct payers and the latest contributing load for each course."""

    name = "running_payments_per_course"
    key, key_type = "course_id", "bigint"
    measures = {
        "course_title": ("max", "string"),
        "listed": _FLAG,
        "total_revenue": _MONEY,
        "total_students": _COUNT,
        "last_load": ("max", "int"),
    }
    shown = ("course_title", "total_revenue", "total_students", "last_load")
    condition = "listed AND total_revenue IS NOT NULL"

    def feeds(self) -> Mapping[Table, Contribution]:
        courses = self.silver(COURSES)
        payments = self.silver(PAYMENTS)
        select_pairs = _make_contribution(
            "course_id", "student_id", where="student_id IS NOT NULL"
        )
        payers = update_distinct_table(
            self.lake, "course_payers", payments, select_pairs
        )
        return {
            courses: _make_contribution(
                "course_id", "course_title", "true AS listed", _LAST_LOAD
            ),
            payments: _make_contribution(
                "course_id",
                "amount AS total_revenue",
                "0L AS total_students",
                _LAST_LOAD,
            ),
            payers: _make_contribution("course_id", "1L AS total_students"),
        }


class RevenuePerTitle(IncrementalSummary):
    """Revenue and count of completed payments per title in the silver course catalog."""

    name = "running_revenue_per_course"
    key, key_type = "course_title", "string"
    measures = {"total_revenue": _MONEY, "total_payments": _COUNT}

    def feeds(self) -> Mapping[Table, Contribution]:
        return {self.silver(PAYMENTS): self._by_title}

    def catalogs(self) -> Sequence[Table]:
        return [self.silver(COURSES)]

    def _by_title(self, payments_df: DataFrame) -> DataFrame:
        course_totals_df = summarize(
            payments_df.filter(IS_COMPLETED),
            "course_id",
            total_revenue=money_sum(),
            total_payments="count(*)",
        )
        joined_df = course_totals_df.join(self.silver(COURSES).read(), "course_id")
        return joined_df.selectExpr(self.key, *self.measures)


class StudentDashboard(IncrementalSummary):
    """Payment and activity measures for each known student, null where there is no data."""

    name = "running_student_dashboard"
    key, key_type = "student_id", "bigint"
    measures = {
        "known": _FLAG,
        "total_paid": _MONEY,
        "courses_enrolled": _COUNT,
        "sittings": _COUNT,
        "quiz_points": _COUNT,
        "assignment_points": _COUNT,
        "total_video_minutes": _COUNT,
    }
    derived = {
        "avg_quiz": "quiz_points / sittings",
        "avg_assignment": "assignment_points / sittings",
    }
    shown = ("total_paid", "courses_enrolled", *derived, "total_video_minutes")
    condition = "known"

    def feeds(self) -> Mapping[Table, Contribution]:
        return {
            self.silver(STUDENTS): _make_contribution("student_id", "true AS known"),
            self.silver(PAYMENTS): _make_contribution(
                "student_id",
                "amount AS total_paid",
                "bigint(course_id IS NOT NULL) AS courses_enrolled",
            ),
            self.silver(ACTIVITY): _make_contribution(
                "student_id",
                "1L AS sittings",
                "quiz_score AS quiz_points",
                "assignment_score AS assignment_points",
                "video_watched_min AS total_video_minutes",
            ),
        }


class YearlyEnrollments(IncrementalSummary):
    """Enrollment counts by enrollment year, with no cutoff for late-arriving data."""

    name = "running_yearly_enrollments"
    key, key_type = "year", "int"
    measures = {"total_enrollments": _COUNT}

    def feeds(self) -> Mapping[Table, Contribution]:
        return {
            self.silver(ENROLLMENTS): _make_contribution(
                _YEAR, "1L AS total_enrollments"
            )
        }


class YearlyStudents(IncrementalSummary):
    """Counts of enrollments, distinct students and late-arriving rows by enrollment year.

    A row counts as late only if it was stored with an ``extract_date`` in a later year.
    """

    name = "running_yearly_student_enrollments"
    key, key_type = "year", "int"
    measures = {
        "total_enrollments": _COUNT,
        "total_students": _COUNT,
        "late_enrollments": _COUNT,
    }

    def feeds(self) -> Mapping[Table, Contribution]:
        enrollments = self.silver(ENROLLMENTS)
        select_pairs = _make_contribution(
            _YEAR, "student_id", where="student_id IS NOT NULL"
        )
        students = update_distinct_table(
            self.lake, "yearly_students", enrollments, select_pairs
        )
        return {
            enrollments: _make_contribution(
                _YEAR,
                "1L AS total_enrollments",
                "0L AS total_students",
                "IF(year(extract_date) > year(enrollment_date), 1L, 0L) AS late_enrollments",
            ),
            students: _make_contribution("year", "1L AS total_students"),
        }


SUMMARIES = (
    PaymentsPerCourse,
    RevenuePerTitle,
    StudentDashboard,
    YearlyEnrollments,
    YearlyStudents,
)


def update_summaries(
    lake: Lakehouse, summary_classes: Sequence[type[IncrementalSummary]] = SUMMARIES
) -> list[Outcome]:
    """Update the incremental summaries from silver. One failure does not stop the others."""

    def update(summary: IncrementalSummary) -> Outcome:
        rows_written = summary.update()
        return Outcome(
            GOLD, summary.name, "updated", None, f"{rows_written} rows written"
        )

    return map_concurrently(
        lake.spark,
        summary_classes,
        lambda cls: run_table_task(lambda: update(cls(lake)), GOLD, cls.name),
    )


def load_course_payments(
    lake: Lakehouse, courses_df: DataFrame, payments_df: DataFrame, load_no: int
) -> int:
    """Load a batch into silver, tagged with ``load_no``, and update the affected course totals."""
    raw_dfs = {COURSES: courses_df, PAYMENTS: payments_df}
    carry = [f"{load_no} AS load_no"]
    map_concurrently(
        lake.spark,
        raw_dfs,
        lambda entity: insert_rows(lake, entity, raw_dfs[entity], carry=carry),
    )
    return PaymentsPerCourse(lake).update()


def backfill_enrollments(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Backfill enrollments into their year partitions, however late, and update the counts.

    Ids that already exist in any partition are skipped. A table created by another job keeps
    its partitioning. Return load statistics for each year.
    """
    previous_version = lake.table(SILVER, ENROLLMENTS.name).version
    partition_spec = {"enrollment_year": "year(enrollment_date)"}
    insert_rows(
        lake, ENROLLMENTS, raw_df, carry=["extract_date"], partition_by=partition_spec
    )
    summary = YearlyEnrollments(lake)
    summary.update()
    load_stats_df = summarize(
        lake.table(SILVER, ENROLLMENTS.name)
        .read_added(previous_version)
        .selectExpr("*", _YEAR),
        "year",
        added="count(*)",
        max_days_late="max(datediff(extract_date, enrollment_date))",
    )
    return join_dimension(summary.read(), load_stats_df, "year", "left").selectExpr(
        "year",
        "total_enrollments - coalesce(added, 0) AS rows_before",
        "coalesce(added, 0) AS rows_added",
        "total_enrollments",
        "max_days_late",
    )
