"""Tests for reading CSV files without materializing a copy. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from coursehouse.sources.csv_files import MalformedRecordError, read_csv
from tests.helpers import assert_same_rows, bytes_written, settings, write_files


def test_reading_valid_files_writes_no_bytes(spark, tmp_path):
    lines = [f'{n},"it\'s, ""so"""\r' for n in range(2_000)]
    files = {
        "1.csv": ["\ufeffn,text\r", *lines, ""],
        "2.csv": ["n,text", "2000"],
        "3.csv": [],
    }
    input_dir = write_files(tmp_path / "files", files)
    expected = [*((str(n), 'it\'s, "so"') for n in range(2_000)), ("2000", None)]

    def read_and_verify() -> None:
        assert_same_rows(read_csv(spark, input_dir, position="n"), expected)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert bytes_written(spark, read_and_verify, tmp_path) == 0


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["a,b", "1,2", "a,b"], [("1", "2"), ("a", "b")]),
        (["", "a,b", "1,2"], [("1", "2")]),
        (["a,b", '1,"2', '3"'], [("1", "2\n3")]),
    ],
    ids=["a record like the header", "a blank first line", "a quoted line break"],
)
def test_detects_header_and_record_boundaries(spark, tmp_path, lines, expected):
    assert_same_rows(read_csv(spark, write_files(tmp_path, {"1.csv": lines})), expected)


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        ({"1.csv": ["a,b", "1,2", "1,2,3"]}, "record 2: 3 fields"),
        ({"1.csv": ["a,b", "1,2\r3"]}, "record 1: a carriage return"),
        (
            {"1.csv": ["a,b", "b,a"], "2.csv": ["b,a", "a,b"]},
            "2.csv, header: it differs",
        ),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, files, reason):
    with pytest.raises(MalformedRecordError, match=reason):
        read_csv(spark, write_files(tmp_path, files))
