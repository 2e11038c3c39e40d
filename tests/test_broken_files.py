"""Tests for the shuffle cost of rejecting a malformed file. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from coursehouse.sources.csv_files import MalformedRecordError, read_csv
from tests.helpers import records_shuffled, settings, write_files


def test_lines_after_unclosed_quote_are_not_shuffled(spark, tmp_path):
    lines = ["a,b", "1,2", '2,"cut off', *(f"{n},{n}" for n in range(20_000))]
    input_dir = write_files(tmp_path / "files", {"1.csv": lines})

    def assert_read_fails() -> None:
        with pytest.raises(
            MalformedRecordError, match="record 2: a quoted field is not closed"
        ):
            read_csv(spark, input_dir)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert records_shuffled(spark, assert_read_fails, tmp_path) < 1_000
