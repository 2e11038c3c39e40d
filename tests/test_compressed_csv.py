"""Tests for reading and writing gzipped CSV files."""

from __future__ import annotations

import gzip

import pytest

from coursehouse.sources.csv_files import read_csv, write_csv
from tests.awkward import TEXTS
from tests.helpers import assert_same_rows, make_df


def test_compressed_round_trip_preserves_text(spark, tmp_path):
    rows = [*((text, text) for text in TEXTS), ("a", "b"), (None, None)]
    write_csv(
        make_df(spark, rows, a="string", b="string"),
        str(tmp_path / "out"),
        compressed=True,
    )
    assert {file.suffix for file in (tmp_path / "out").glob("part-*")} == {".gz"}
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_detects_line_ending_from_decompressed_text(spark, tmp_path, ending):
    text = ending.join(["a,b", "1,2", "3,4", ""])
    # mtime=13 puts a carriage return byte (0x0D) in the gzip header.
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(text.encode(), mtime=13))
    assert_same_rows(read_csv(spark, str(tmp_path)), [("1", "2"), ("3", "4")])
