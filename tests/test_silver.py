"""Test the silver load strategies. All names and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from coursehouse.entities import ENROLLMENTS, STUDENTS
from coursehouse.plans import bronze, silver
from tests.helpers import (
    make_delivery,
    load_silver,
    make_raw_df,
    collect_sorted_rows,
    stored,
    write_files,
)


def test_null_markers_in_extract_are_replaced_with_defaults(lake, tmp_path):
    lines = [
        "student_id,name,age,gender,country",
        "1,None,N/A,,NA",
        "2, Ada ,31.0,none,DE",
    ]
    bronze.load_extracts(
        lake, write_files(tmp_path / "in", {STUDENTS.file_name: lines})
    )
    silver.load_from_bronze(lake)
    assert stored(lake, "silver.students") == [
        (1, "Unknown", 0, "Unknown", "Unknown", "free"),
        (2, " Ada ", 31, "none", "DE", "free"),
    ]


def test_insert_keeps_first_loaded_row_per_id(spark, lake):
    silver.insert_rows(
        lake, STUDENTS, make_raw_df(spark, STUDENTS, [(1, "a"), (1, "b")], first_seq=50)
    )
    second_batch = make_raw_df(spark, STUDENTS, [(1, "z"), (2, "c")])
    assert [silver.insert_rows(lake, STUDENTS, second_batch) for _ in range(2)] == [
        1,
        0,
    ]
    assert stored(lake, "silver.students", "student_id", "name") == [(1, "a"), (2, "c")]


def test_null_id_rows_are_quarantined_idempotently(spark, lake):
    df = make_raw_df(spark, STUDENTS, [(None, "ghost"), (None, "ghost"), (None,)])
    for _ in range(2):
        silver.insert_rows(lake, STUDENTS, df.union(df.filter("src_seq = 1")))
    assert stored(lake, "silver.students") == []
    assert stored(lake, "quarantine.students", "src_seq", "name", "copies") == [
        (1, "ghost", 2),
        (2, "ghost", 1),
        (3, None, 1),
    ]


def test_append_does_not_deduplicate_against_existing_rows(spark, lake):
    for rows in ([(1, "a"), (1, "b")], [(1, "c")]):
        silver.append_rows(lake, STUDENTS, make_raw_df(spark, STUDENTS, rows))
    assert stored(lake, "silver.students", "student_id", "name") == [(1, "a"), (1, "c")]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_result_is_independent_of_batch_order(spark, lake, order):
    batches = [
        make_raw_df(spark, ENROLLMENTS, [(1, 7, 3, None, "dropped", 40), (2, 8)]),
        make_raw_df(
            spark, ENROLLMENTS, [(1, 7, 3, None, "completed", 90), (1, 7)], first_seq=10
        ),
    ]
    for index in order:
        silver.upsert_rows(lake, ENROLLMENTS, batches[index], ["src_seq"])
    assert stored(lake, "silver.enrollments") == [
        (1, 7, None, None, "active", 0, 11),
        (2, 8, None, None, "active", 0, 2),
    ]


def test_upsert_updates_table_loaded_by_inserts(spark, lake):
    load_silver(lake, students=[(1, "a"), (2, "b")])
    silver.upsert_rows(
        lake, STUDENTS, make_raw_df(spark, STUDENTS, [(1, "z")], first_seq=3)
    )
    assert stored(lake, "silver.students", "student_id", "name") == [(1, "z"), (2, "b")]


def test_stale_upsert_does_not_overwrite_rows_from_other_load_strategies(spark, lake):
    silver.insert_rows(
        lake, STUDENTS, make_raw_df(spark, STUDENTS, [(1, "inserted")], first_seq=50)
    )
    files = {"a/students_raw.csv": ["student_id,name", "2,delivered"]}
    silver.load_delivery(lake, make_delivery(spark, files))
    stale_df = make_raw_df(spark, STUDENTS, [(1, "old"), (2, "old")], first_seq=40)
    assert silver.upsert_rows(lake, STUDENTS, stale_df) == 0
    assert stored(lake, "silver.students", "name") == [("delivered",), ("inserted",)]


def test_reconciliation_accounts_for_every_row(lake, tmp_path):
    load_silver(lake, students=[(1,), (9,)])
    lines = ["student_id", "1", "1", "2", "2", "2", "3", "NA"]
    bronze.load_extracts(
        lake, write_files(tmp_path / "in", {STUDENTS.file_name: lines})
    )
    assert [
        row.asDict() for row in silver.load_with_reconciliation(lake).collect()
    ] == [
        {
            "table_name": "students",
            "rows_read": 7,
            "null_id_rows": 1,
            "duplicate_rows": 3,
            "already_stored": 1,
            "inserted": 2,
            "row_count": 4,
        }
    ]


def test_single_validation_error_rejects_entire_file(spark, lake):
    load_silver(lake, students=[(1, None, 10)])
    files = {
        "e/students_raw.csv": ["student_id,age,hobby", "2,20,chess"],
        "d/students_raw.csv": ["student_id,age", "2,21", '3,"21'],
        "c/students_raw.csv": ["student_id,age", "2,22", "3,old"],
        "b/students_raw.csv": ["student_id,age", "2,23", ",23"],
        "z/students_raw.csv": ["student_id,age", "1,24", "2,24", "2,25"],
        "a/students_raw.csv": ["student_id,age", "2,26", "3,26"],
    }
    file_status_df = silver.load_valid_files(lake, make_delivery(spark, files))
    assert [row[1:] for row in collect_sorted_rows(file_status_df)] == [
        ("committed", 2, 1),
        ("null_id", 2, 0),
        ("unreadable", 2, 0),
        ("malformed", 2, 0),
        ("unknown_column", 1, 0),
        ("committed", 3, 1),
    ]
    assert stored(lake, "silver.students", "student_id", "age") == [
        (1, 10),
        (2, 24),
        (3, 26),
    ]
