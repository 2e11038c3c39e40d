"""Tests that incremental summaries match a full rebuild for any order of loads and updates."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from coursehouse.entities import ENROLLMENTS, PAYMENTS
from coursehouse.plans import summaries
from coursehouse.plans.silver import load_all, upsert_rows
from coursehouse.reports import courses, students, trends
from coursehouse.sources.history import read_history
from coursehouse.sources.silver import Silver
from coursehouse.storage import tables
from coursehouse.storage.catalog import register_tables
from coursehouse.storage.lakehouse import GOLD, SILVER
from tests.helpers import (
    assert_same_rows,
    load_silver,
    make_raw_df,
    collect_sorted_rows,
    statuses_by_table,
)

REPORT_BY_SUMMARY = {
    summaries.PaymentsPerCourse: courses.payments_per_course,
    summaries.RevenuePerTitle: courses.revenue_per_course,
    summaries.StudentDashboard: students.student_dashboard_preagg,
    summaries.YearlyEnrollments: trends.yearly_enrollments,
    summaries.YearlyStudents: trends.yearly_student_enrollments,
}


def test_summaries_match_full_rebuild_after_incremental_loads(
    spark, lake, awkward_folder
):
    def load_bucket(bucket: int) -> None:
        predicate = f"pmod(hash(src_seq), 3) = {bucket}"
        load_all(
            lake,
            lambda entity: read_history(spark, awkward_folder, entity).filter(
                predicate
            ),
        )

    load_bucket(0)
    summaries.update_summaries(lake)
    load_bucket(1)
    load_bucket(2)
    assert set(statuses_by_table(summaries.update_summaries(lake)).values()) == {
        "updated"
    }
    for summary_cls, report in REPORT_BY_SUMMARY.items():
        expected_df = report(Silver.stored(lake))
        assert_same_rows(
            summary_cls(lake).read().select(expected_df.columns), expected_df
        )
        assert summary_cls(lake).update() == 0


def test_update_writes_only_affected_courses_and_handles_late_arriving_course(
    spark, lake
):
    summary = summaries.PaymentsPerCourse(lake)
    payments = [(1, 7, 1, 10), (2, 7, 2, 20), (3, 7, 3, 30)]
    load_silver(lake, courses=[(1, "a"), (2, "b")], payments=payments)
    summary.update()
    register_tables(lake)
    view_df = spark.table(f"gold.{summary.name}").drop("last_load")
    assert collect_sorted_rows(view_df) == [(1, "a", 10, 1), (2, "b", 20, 1)]
    load_silver(lake, courses=[(3, "c")], payments=[(4, 7, 1, 5)])
    assert summary.update() == 2
    updated_df = summary.read().drop("last_load")
    assert collect_sorted_rows(updated_df) == [
        (1, "a", 15, 1),
        (2, "b", 20, 1),
        (3, "c", 30, 1),
    ]


def test_source_upsert_triggers_rebuild(spark, lake):
    summary = summaries.PaymentsPerCourse(lake)
    load_silver(lake, courses=[(1, "a")], payments=[(1, 7, 1, 10), (2, 8, 1, 10)])
    summary.update()
    upsert_rows(
        lake, PAYMENTS, make_raw_df(spark, PAYMENTS, [(2, 7, 1, 1)], first_seq=3)
    )
    summary.update()
    assert collect_sorted_rows(summary.read().drop("last_load")) == [(1, "a", 11, 1)]


def test_source_and_summary_compaction_does_not_drop_or_duplicate_rows(
    lake, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 2)
    summary = summaries.YearlyEnrollments(lake)
    assert collect_sorted_rows(summary.read()) == []
    for enrollment_id, steps in enumerate(
        ["update", "update compact", "update", "compact update"]
    ):
        load_silver(lake, enrollments=[(enrollment_id,)])
        actions = {
            "update": summary.update,
            "compact": lake.table(SILVER, "enrollments").compact,
        }
        for step in steps.split():
            actions[step]()
        assert collect_sorted_rows(summary.read()) == [(None, enrollment_id + 1)]
        assert lake.table(GOLD, summary.name).load_count() <= 2


def test_backfill_writes_late_rows_only_to_affected_year_partitions(spark, lake):
    def get_partition_mtimes(year: int) -> dict[Path, int]:
        folder = (
            Path(lake.table(SILVER, "enrollments").folder) / f"enrollment_year={year}"
        )
        return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}

    initial_rows = [(1, 1, 1, date(2020, 3, 1)), (2, 1, 1, date(2021, 3, 1))]
    summaries.backfill_enrollments(lake, make_raw_df(spark, ENROLLMENTS, initial_rows))
    mtimes_before = get_partition_mtimes(2020)
    late_rows = [
        (1, 1, 1, date(2022, 3, 1)),
        (3, 1, 1, date(2021, 12, 22)),
        (4, 1, 1, None),
    ]
    late_df = make_raw_df(spark, ENROLLMENTS, late_rows, day=date(2022, 1, 1))
    assert collect_sorted_rows(summaries.backfill_enrollments(lake, late_df)) == [
        (None, 0, 1, 1, None),
        (2020, 1, 0, 1, None),
        (2021, 1, 1, 2, 10),
    ]
    assert get_partition_mtimes(2020) == mtimes_before != {}
    assert (len(get_partition_mtimes(2021)), get_partition_mtimes(2022)) == (2, {})


def test_regular_load_preserves_year_partitioning(spark, lake):
    summaries.backfill_enrollments(
        lake, make_raw_df(spark, ENROLLMENTS, [(1, 1, 1, date(2020, 3, 1))])
    )
    load_silver(lake, enrollments=[(2, 1, 1, date(2023, 3, 1))])
    table = lake.table(SILVER, "enrollments")
    table.compact()
    assert collect_sorted_rows(table.read().select("enrollment_year")) == [
        (2020,),
        (2023,),
    ]
    assert len(table.unused_folders()) == 2
