"""Tests for row versioning, file withdrawal and student erasure. All names are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coursehouse.crosscheck import statement
from coursehouse.entities import COURSES, STUDENTS
from coursehouse.plans import gold, runs, summaries, versions
from coursehouse.plans.erased import ERASED_STUDENTS
from coursehouse.plans.erasure import erase_students
from coursehouse.plans.rollback import withdraw_files
from coursehouse.reports.students import revenue_by_country
from coursehouse.sources.history import read_history
from coursehouse.storage.lakehouse import SILVER, Lakehouse
from tests.helpers import (
    assert_matches_sql,
    make_delivery,
    make_df,
    load_silver,
    make_raw_df,
    collect_sorted_rows,
    make_silver,
    stored,
    write_files,
)

EXTRACTS = {
    "students_raw.csv": ["student_id,country", "1,DE", "2,DE"],
    "activity_raw.csv": ["activity_id,student_id", "1,1", "2,2", "3,"],
    "payments_raw.csv": [
        "payment_id,student_id,amount,status",
        *("1,1,10,completed", "2,2,5,completed", ",1,7,completed"),
    ],
}


def test_versions_match_reference_sql_after_out_of_order_loads(
    spark, lake, awkward_folder
):
    raw_df = read_history(spark, awkward_folder, STUDENTS)
    for bucket in (1, 0, 0):
        versions.merge_versions(
            lake, STUDENTS, raw_df.filter(f"pmod(hash(src_seq), 2) = {bucket}")
        )
    history_df = versions.history_table(lake, STUDENTS).read_shown()
    assert_matches_sql(history_df, awkward_folder, statement("student_versions"))


def test_duplicate_adds_no_version_but_reverted_value_does(spark, lake):
    days = date(2023, 1, 1), date(2024, 1, 1)
    batches = [(1, "a"), (1, "a", 0), (None, "x")], [(1, "b"), (1, "a")]
    for first_seq, day, rows in zip((1, 10), days, batches, strict=True):
        batch_df = make_raw_df(spark, STUDENTS, rows, first_seq=first_seq, day=day)
        versions.merge_versions(lake, STUDENTS, batch_df)
    actual = stored(
        lake, "silver.students_history", "version_no", "name", "valid_from", "valid_to"
    )
    assert actual == [
        (1, "a", *days),
        (2, "b", days[1], days[1]),
        (3, "a", days[1], None),
    ]
    assert stored(lake, "quarantine.students", "name") == [("x",)]


def test_joins_terms_as_of_enrollment_date(spark):
    early, late = date(2020, 1, 1), date(2022, 1, 1)
    students_df = make_raw_df(
        spark, STUDENTS, [(1, *[None] * 4, "basic"), (1,)], day=early
    ).union(
        make_raw_df(
            spark, STUDENTS, [(1, *[None] * 4, "premium")], first_seq=9, day=late
        )
    )
    courses_df = make_raw_df(spark, COURSES, [(5, *[None] * 5, 30), (5,)], day=late)
    silver = make_silver(
        spark, enrollments=[(1, 1, 5, early), (2, 1, 5, late), (3, 1, 6), (4,)]
    )
    result_df = versions.terms_at_enrollment(
        silver.enrollments, students_df, courses_df
    )
    assert [row[4:] for row in collect_sorted_rows(result_df)] == [
        ("as_of", "free", "first", 30),
        ("as_of", "premium", "as_of", 0),
        ("first", "basic", "unknown", None),
        ("unknown", None, "unknown", None),
    ]


def test_withdrawal_falls_back_to_next_file_and_is_permanent(spark, lake):
    load_silver(lake, students=[(1, "stored")])
    files = {
        "a/students_raw.csv": ["student_id,name", "1,a", "2,a", "3,a"],
        "b/students_raw.csv": ["student_id,name", "2,b", "4,b"],
        "c/students_raw.csv": ["student_id,name", "2,"],
    }
    delivery = make_delivery(spark, files)
    runs.ingest(lake, delivery)
    for site, names in [("a", ["b", "b"]), ("b", ["Unknown"]), ("b", ["Unknown"])]:
        paths_df = make_df(spark, [[f"{site}/students_raw.csv"]], file_path="string")
        withdraw_files(lake, paths_df, delivery)
        assert [name for _, name, *_ in stored(lake, "silver.students")] == [
            "stored",
            *names,
        ]
    assert stored(lake, "gold.age_distribution") == [("0-18", 2)]
    assert stored(
        lake, "quarantine.withdrawn_rows", "row_id", "outcome", "new_line_id"
    ) == [
        (2, "replaced", 6),
        (2, "replaced", 9),
        (3, "removed", None),
        (4, "removed", None),
    ]


def students_in_files(lake: Lakehouse) -> set[int | None]:
    parquet_files = Path(lake.root).rglob("*.parquet")
    data_files = [path for path in parquet_files if ERASED_STUDENTS not in path.parts]
    tables = [pq.ParquetFile(path).read().to_pydict() for path in data_files]
    return {
        student_id for table in tables for student_id in table.get("student_id", [])
    }


@pytest.fixture
def requests(spark):
    return make_df(spark, [[1], [1], [None], [99]], student_id="int")


def test_erased_student_is_purged_from_files_and_not_reingested(
    lake, tmp_path, requests
):
    extracts_dir = write_files(tmp_path / "in", EXTRACTS)
    runs.run_all(lake, extracts_dir)
    gold.build_once(lake, {"revenue": revenue_by_country})
    summaries.update_summaries(
        lake, [summaries.StudentDashboard, summaries.PaymentsPerCourse]
    )
    erase_students(lake, requests)
    assert students_in_files(lake) == {2, None}
    runs.run_all(lake, extracts_dir)
    assert "erased" not in {
        outcome.status for outcome in erase_students(lake, requests)
    }
    assert students_in_files(lake) == {2, None}
    assert stored(lake, "gold.revenue") == [("DE", 5)]
    assert stored(lake, "silver.activity", "activity_id") == [(2,), (3,)]
    assert stored(lake, "gold.running_student_dashboard") == [(2, 5, 0, 0, 0, 0)]


def test_files_from_previous_run_are_reported_but_not_deleted(spark, lake, requests):
    load_silver(lake, students=[(1,), (2,)])
    reopened_lake = Lakehouse(spark, lake.root)
    outcome = erase_students(reopened_lake, requests)[0]
    assert (outcome.row_count, outcome.message) == (
        1,
        "1 folders of earlier runs await removal",
    )
    assert len(reopened_lake.table(SILVER, "students").unused_folders()) == 1
