"""Test reading extracts and deliveries. All names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date
from decimal import Decimal

import pytest

from coursehouse.entities import COURSES, ENTITIES, INSTRUCTORS, STUDENTS
from coursehouse.operators.cleaning import missing_as_null
from coursehouse.sources import records
from coursehouse.sources.csv_files import MalformedRecordError, read_csv, write_csv
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.extracts import Extract, extract_path
from coursehouse.sources.lines import read_line_files
from tests.awkward import FILES, ROWS, TEXTS
from tests.helpers import (
    assert_same_rows,
    make_delivery,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    settings,
    write_files,
)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_raw_rows_round_trip_through_extract(spark, tmp_path, entity):
    df = make_raw_df(spark, entity, ROWS[entity])
    write_csv(df, extract_path(str(tmp_path), entity))
    expected = missing_as_null(df, entity, ["src_seq", "extract_date"])
    assert_same_rows(Extract(spark, str(tmp_path), entity).rows(), expected)


def test_text_round_trips_in_first_and_last_field(spark, tmp_path):
    rows = [*((text, text) for text in TEXTS), ("a", "b"), (None, None)]
    write_csv(make_df(spark, rows, a="string", b="string"), str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), rows)


@pytest.fixture(
    params=[(4_000, 7), (2**27, records.LINES_PER_STRETCH)], ids=["split", "whole"]
)
def any_splits(spark, monkeypatch, request):
    split_bytes, lines_per_chunk = request.param
    monkeypatch.setattr(records, "LINES_PER_STRETCH", lines_per_chunk)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        yield


@pytest.mark.parametrize("line_ending", ["\n", "\r\n", "\r"])
def test_handles_input_splits_between_and_within_records(
    spark, tmp_path, any_splits, line_ending
):
    texts = [*TEXTS, 'a ""\n\n"quoted",line\r' * 300]
    rows = list(zip(texts, reversed(texts), strict=True)) + [
        (text, text) for text in texts
    ]
    with (tmp_path / "large.csv").open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_ending, quoting=csv.QUOTE_ALL)
        writer.writerows([("a", "b c"), *rows[:5], (), *rows[5:]])
    actual = read_csv(spark, str(tmp_path / "large.csv"), position="n")
    assert actual.orderBy("n").select("a", "b c").collect() == rows


def test_parses_mixed_literal_quotes_and_quoted_newlines(spark, tmp_path, any_splits):
    def escape_field(text: str) -> str:
        needs_quotes = text.startswith('"') or "," in text or "\n" in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rng = random.Random(0)
    texts = ["".join(rng.choices('a"",\n', k=rng.randint(1, 5))) for _ in range(4_000)]
    rows = [('5" disk', "plain"), *zip(texts[::2], texts[1::2], strict=True)]
    lines = [",".join(map(escape_field, row)) for row in rows]
    folder = write_files(
        tmp_path, {"1.csv": ["a,b", *lines[:900]], "2.csv": ["a,b", *lines[900:]]}
    )
    assert (
        read_csv(spark, folder, position="n").orderBy("n").drop("n").collect() == rows
    )


def test_file_with_literal_quotes_is_read_in_parallel(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": ["a", *(f'{n}" disk' for n in range(3_000))]}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        partition_ids = read_csv(spark, folder).selectExpr(
            "spark_partition_id() AS task"
        )
        sizes = [
            row["count"] for row in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(sizes) == 3_000 and max(sizes) < 1_000


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        ({10: '10,"cut off'}, "a quoted field is not closed"),
        ({10: '10,"cut off', 900: '900,"cut off'}, "a quoted field is not closed"),
        ({10: '10,"Lee, "Al" Jr",30,DE'}, "a quoted field is not closed"),
        ({10: "10,Lee, Al,30,DE", 11: '11,"cut off'}, "5 fields under a header of 4"),
        ({10: "10,Lee\r11,Al"}, "a carriage return"),
    ],
)
def test_error_identifies_first_malformed_record(
    spark, tmp_path, any_splits, broken, reason
):
    lines = (
        {n: f"{n},Lee,30,DE" for n in range(1, 1_001)}
        | {3: '3,"two\nlines"\n'}
        | broken
    )
    folder = write_files(
        tmp_path, {STUDENTS.file_name: ["student_id,name,age,x", *lines.values()]}
    )
    with pytest.raises(
        MalformedRecordError, match=f"students_raw.csv, record 10: {reason}"
    ):
        Extract(spark, folder, STUDENTS)


def test_extracts_parse_numbers_and_dates_as_strictly_as_deliveries(spark, tmp_path):
    lines = [
        "rating,extract_date",
        "12d,2025",
        "Infinity,2025-01-07 junk",
        "1.5E-7, 2025-01-07",
    ]
    extract = Extract(
        spark, write_files(tmp_path, {INSTRUCTORS.file_name: lines}), INSTRUCTORS
    )
    actual = collect_sorted_rows(extract.rows().select("rating", "extract_date"))
    assert actual == [(None, None), (None, None), (1.5e-7, date(2025, 1, 7))]


def test_extract_maps_columns_by_name_and_reports_schema_drift(spark, tmp_path):
    lines = [
        "\ufeffrating,shoe_size,instructor_id\r",
        "4.5,42,7.0\r",
        "NA,,8\r",
        "high,,\r",
    ]
    extract = Extract(
        spark, write_files(tmp_path, {INSTRUCTORS.file_name: lines}), INSTRUCTORS
    )
    assert collect_sorted_rows(
        extract.rows().select("src_seq", "instructor_id", "name", "rating")
    ) == [
        (1, 7, None, 4.5),
        (2, 8, None, None),
        (3, None, None, None),
    ]
    assert (
        extract.drift()
        == "absent columns: name, expertise_area; ignored columns: shoe_size"
    )


def test_part_files_are_ordered_by_name_not_size(spark, tmp_path):
    parts = {
        "students_raw.csv/a.csv": ["student_id", "1"],
        "students_raw.csv/b.csv": ["student_id", *map(str, range(2, 50))],
        "students_raw.csv/c.csv": ["student_id", "50", "51"],
    }
    df = Extract(spark, write_files(tmp_path, parts), STUDENTS).rows()
    assert collect_sorted_rows(df.select("student_id", "src_seq")) == [
        (n, n) for n in range(1, 52)
    ]


def test_part_files_with_different_headers_fail(spark, tmp_path):
    parts = {
        "students_raw.csv/a.csv": ["student_id,age", "1,20"],
        "students_raw.csv/b.csv": ["age,student_id", "30,2"],
    }
    with pytest.raises(MalformedRecordError, match="b.csv, header: it differs"):
        Extract(spark, write_files(tmp_path, parts), STUDENTS)


@pytest.mark.parametrize(
    "lines", [[], ["student_id,name"]], ids=["no bytes", "header only"]
)
def test_empty_extract_has_no_rows(spark, tmp_path, lines):
    df = Extract(
        spark, write_files(tmp_path, {STUDENTS.file_name: lines}), STUDENTS
    ).rows()
    assert (df.count(), df.columns[:6]) == (0, STUDENTS.columns)


def test_delivery_parses_each_file_with_its_own_header(spark):
    delivery = make_delivery(spark, FILES)
    assert collect_sorted_rows(
        delivery.rows(STUDENTS).select("line_id", "student_id", "name", "age")
    ) == [
        (2, 201, 'Quoted, "twice"', 31),
        (3, 202, 'literal "quote"', None),
        (4, 203, None, None),
        (9, 207, " ", None),
        (10, None, "name", None),
        (11, None, "No id", 20),
        (12, 1, "Stored already", 20),
        (13, None, None, None),
    ]
    assert collect_sorted_rows(delivery.rows(COURSES).select("course_id", "price")) == [
        (777, Decimal("0.01")),
        (778, Decimal("-0.01")),
        (779, None),
        (780, None),
    ]
    assert collect_sorted_rows(
        delivery.malformed_lines().select("defect", "line_text")
    ) == [
        ("broken_quoting", '20,"closed"early,206'),
        ("broken_quoting", '20,"never closed,205'),
        ("too_many_fields", "20,too,204,many,fields"),
        ("too_many_fields", "301"),
        ("too_many_fields", "301"),
        ("too_many_fields", "student_id"),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    files = {
        "week 1/students_raw.csv": ["student_id", *map(str, range(2000))],
        "week 2/site=7/students_raw.csv": ["name,student_id", "Last,2000"],
        "week 2/notes.csv": ["ignored"],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_line_files(spark, write_files(tmp_path, files))
    rows = collect_sorted_rows(
        Delivery(lines).rows(STUDENTS).select("line_id", "student_id")
    )
    assert [student_id for _, student_id in rows] == list(range(2001))
