"""Tests for bronze loads from extracts and deliveries. Names and malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from coursehouse.entities import ENTITIES, PAYMENTS
from coursehouse.plans import bronze
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.lines import read_line_files
from tests.helpers import make_delivery, statuses_by_table, stored, write_files

EXTRACTS = {entity.file_name: [entity.key, "1", "1", "NA"] for entity in ENTITIES}


def test_missing_extract_is_skipped_and_its_table_is_unchanged(lake, tmp_path):
    bronze.load_extracts(lake, write_files(tmp_path / "first", EXTRACTS))
    second_dir = write_files(
        tmp_path / "second", {"students_raw.csv": ["student_id", "2"]}
    )
    statuses = statuses_by_table(bronze.load_extracts(lake, second_dir))
    assert statuses.pop("students_raw") == "loaded"
    assert set(statuses.values()) == {"skipped"}
    assert stored(lake, "bronze.students_raw", "student_id") == [(2,)]
    assert stored(lake, "bronze.payments_raw", "payment_id") == [(None,), (1,), (1,)]


def test_strict_load_writes_nothing_unless_all_extracts_exist(lake, tmp_path):
    partial_extracts = {
        name: lines for name, lines in EXTRACTS.items() if name != PAYMENTS.file_name
    }
    with pytest.raises(FileNotFoundError, match="payments_raw.csv"):
        bronze.load_extracts_strictly(
            lake, write_files(tmp_path / "in", partial_extracts)
        )
    assert not Path(lake.root).exists()
    outcomes = bronze.load_extracts_strictly(
        lake, write_files(tmp_path / "in", EXTRACTS)
    )
    assert [
        (outcome.layer, outcome.table_name, outcome.row_count) for outcome in outcomes
    ] == [("default", entity.name, 3) for entity in ENTITIES]


def test_header_only_delivery_file_truncates_table(spark, lake, tmp_path):
    bronze.load_extracts(lake, write_files(tmp_path / "in", EXTRACTS))
    outcomes = bronze.load_delivery(
        lake, make_delivery(spark, {"a/courses_raw.csv": ["course_id"]})
    )
    results = {
        outcome.table_name: (outcome.status, outcome.row_count) for outcome in outcomes
    }
    assert (results["courses_raw"], results["students_raw"]) == (
        ("loaded", 0),
        ("skipped", 3),
    )


def test_malformed_line_is_quarantined_once_across_deliveries(spark, lake, tmp_path):
    for files in (
        {"b/students_raw.csv": ["student_id", "1", "2,extra"]},
        {"a/students_raw.csv": ["student_id", "3"]},
    ):
        input_dir = write_files(tmp_path / "in", files)
        bronze.load_delivery(lake, Delivery(read_line_files(spark, input_dir)))
    columns = ["right(file_path, 18)", "line_no", "defect", "line_text"]
    assert stored(lake, "quarantine.malformed_lines", *columns) == [
        ("b/students_raw.csv", 3, "too_many_fields", "2,extra")
    ]


def test_malformed_extract_leaves_its_table_and_later_tables_unchanged(lake, tmp_path):
    bronze.load_extracts(lake, write_files(tmp_path / "first", EXTRACTS))
    second_batch = {name: lines[:2] for name, lines in EXTRACTS.items()}
    second_batch["courses_raw.csv"] += ['"cut off', "3"]
    with pytest.raises(
        bronze.MalformedExtractError, match="courses_raw.csv, record 2"
    ) as exc_info:
        bronze.load_extracts(lake, write_files(tmp_path / "second", second_batch))
    actual = [
        (outcome.status, outcome.row_count) for outcome in exc_info.value.outcomes
    ]
    assert actual == [*[("loaded", 1)] * 2, ("failed", 3), *[("not_reached", 3)] * 3]


def test_reports_schema_drift_and_preserves_extra_fields(spark, lake):
    files = {
        "a/instructors_raw.csv": [
            "instructor_id,Name,hobby,rating,hobby",
            '1,"A, B",NA,4,x',
        ]
    }
    outcome = bronze.load_delivery(lake, make_delivery(spark, files))[1]
    assert (
        outcome.message
        == "absent columns: expertise_area, name; extra columns: Name, hobby"
    )
    assert stored(lake, "bronze.instructors_raw", "map_entries(extra_fields)") == [
        ([("Name", "A, B"), ("hobby", None)],)
    ]
