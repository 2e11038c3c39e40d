"""Gold layer: materialized reports, either built once or rebuilt on every run.

The three table sets share some table names but define them differently. A build-once set
leaves an existing table unchanged, while a refresh overwrites it. Each table's metadata
records the report definition that produced it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.plans.outcomes import Outcome, run_table_task
from coursehouse.reports import courses, instructors, overview, students, trends
from coursehouse.reports.report import Report
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse
from coursehouse.storage.tables import Table

# Each set maps gold table names to their report definitions.

# Built once; inputs to the student dashboard mart.
STUDENT_SUMMARIES = {
    "student_payment_summary": students.student_payment_summary,
    "student_activity_summary": students.student_activity_totals,
}

# Built once.
REPORTING_TABLES = {
    "enrollments_per_course": courses.enrollments_per_title,
    "revenue_per_course": courses.revenue_per_course,
    "enrollments_per_instructor": instructors.enrollments_per_instructor,
    "dashboard_table": overview.dashboard_table,
    "student_activity_summary": students.student_activity_by_course,
    "top_courses": courses.top_courses,
    "revenue_by_country": students.revenue_by_country,
    "yearly_enrollments": trends.yearly_enrollments,
    "top_instructors": instructors.top_instructors,
    "course_difficulty_distribution": courses.course_difficulty_distribution,
}

# Rebuilt and exported on every run.
REFRESHED_TABLES = {
    "payments_per_course": courses.payments_per_course,
    "enrollments_per_course": courses.enrollments_per_course_id,
    "student_activity_summary": students.student_activity_named,
    "instructor_performance": instructors.instructor_performance,
    "student_dashboard": students.student_dashboard_fanout,
    "top5_courses_by_revenue": courses.top5_courses_by_revenue,
    "age_distribution": students.age_distribution,
}

# Three tables required by the report pack, plus the reports that avoid double counting.
SUPPLEMENTARY_TABLES = {
    "students_per_country": students.students_per_country,
    "yearly_student_enrollments": trends.yearly_student_enrollments,
    "top_course_per_year": trends.top_course_per_year,
    "student_dashboard_exact": students.student_dashboard_exact,
    "instructor_performance_exact": instructors.instructor_performance_exact,
    "dashboard_table_exact": overview.dashboard_table_exact,
    "course_scorecard": courses.course_scorecard,
    "cohort_retention": trends.cohort_retention,
}


def refresh(
    lake: Lakehouse, tables: Mapping[str, Report] = REFRESHED_TABLES
) -> list[Outcome]:
    """Rebuild the tables from silver. A table that fails to build keeps its previous data."""
    return _build_tables(lake, tables, keep_existing=False)


def build_once(
    lake: Lakehouse, tables: Mapping[str, Report] = REPORTING_TABLES
) -> list[Outcome]:
    """Build missing tables from silver. Existing tables are left unchanged, even if stale."""
    return _build_tables(lake, tables, keep_existing=True)


def rebuild_tables(lake: Lakehouse, table_names: Iterable[str]) -> list[Outcome]:
    """Rebuild each table from its recorded report definition, whichever set created it."""
    table_sets = (
        STUDENT_SUMMARIES,
        REPORTING_TABLES,
        REFRESHED_TABLES,
        SUPPLEMENTARY_TABLES,
    )
    reports = {
        report.name: report for tables in table_sets for report in tables.values()
    }
    reports[students.student_dashboard_preagg.name] = students.student_dashboard_preagg
    definitions = {
        name: lake.table(GOLD, name).notes.get("definition") for name in table_names
    }
    return refresh(
        lake,
        {
            name: reports[report]
            for name, report in definitions.items()
            if report in reports
        },
    )


def build_student_marts(lake: Lakehouse) -> list[Outcome]:
    """Build the two student summaries, then the dashboard from them, skipping existing tables."""

    def compute_dashboard(silver: Silver) -> DataFrame:
        payments, activity = (
            lake.table(GOLD, name).read() for name in STUDENT_SUMMARIES
        )
        return students.dashboard_from_summaries(silver, payments, activity)

    dashboard = dataclasses.replace(
        students.student_dashboard_preagg, compute=compute_dashboard
    )
    return build_once(lake, STUDENT_SUMMARIES) + build_once(
        lake, {"student_dashboard": dashboard}
    )


def _build_tables(
    lake: Lakehouse, tables: Mapping[str, Report], keep_existing: bool
) -> list[Outcome]:
    lake.create_namespace(GOLD)
    silver = Silver.stored(lake)

    def build_table(name: str) -> Outcome:
        table = lake.table(GOLD, name)
        if keep_existing and table.exists:
            return Outcome(GOLD, name, "kept", table.row_count())
        return run_table_task(
            lambda: _store(table, tables[name], silver), GOLD, name, table.row_count()
        )

    return map_concurrently(lake.spark, tables, build_table)


def _store(table: Table, report: Report, silver: Silver) -> Outcome:
    status = "replaced" if table.exists else "created"
    metadata = {
        "definition": report.name,
        "control": report.control,
        "order": list(report.order),
    }
    return Outcome(GOLD, table.name, status, table.replace(report(silver), metadata))
