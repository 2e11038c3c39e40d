"""Test which data is rewritten when a file is rolled back. All names are synthetic."""

from __future__ import annotations

from coursehouse.entities import STUDENTS
from coursehouse.plans import rollback, silver
from coursehouse.storage.lakehouse import SILVER
from tests.helpers import make_delivery, make_df, load_silver, collect_sorted_rows


def test_rollback_does_not_rewrite_earlier_loads(spark, lake):
    load_silver(lake, students=[(1, "old")])
    original_files = set(lake.table(SILVER, STUDENTS.name).read().inputFiles())
    files = {
        "a/students_raw.csv": ["student_id,name", "1,wrong", "2,wrong", "3,wrong"],
        "b/students_raw.csv": ["student_id,name", "2,right", "4,right"],
    }
    silver.load_delivery(lake, delivery := make_delivery(spark, files))
    bad_files_df = make_df(spark, [("a/students_raw.csv",)], file_path="string")
    result, *_ = rollback.withdraw_files(lake, bad_files_df, delivery)
    stored_df = lake.table(SILVER, STUDENTS.name).read()
    assert (result.status, result.row_count) == ("restored", 3)
    assert collect_sorted_rows(stored_df.select("student_id", "name")) == [
        (1, "old"),
        (2, "right"),
        (4, "right"),
    ]
    assert original_files < set(stored_df.inputFiles())


def test_amend_after_upsert_does_not_restore_superseded_rows(spark, lake):
    table = lake.table(SILVER, "versions")
    for rows in ([(1, 1), (2, 1)], [(2, 2)]):
        table.upsert(
            make_df(spark, rows, id="bigint", version="bigint"), "id", "version"
        )
    assert table.amend(
        lambda df: df.filter("version = 2"), lambda df: df.filter("version != 2")
    )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
