"""Tests for the on-disk size of stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from coursehouse.entities import ACTIVITY
from coursehouse.plans.erasure import erase_students
from coursehouse.storage.lakehouse import BRONZE, SILVER
from tests.helpers import make_df, generate_activity_rows


@pytest.mark.parametrize("name", [(BRONZE, ACTIVITY.raw_name), (SILVER, ACTIVITY.name)])
def test_erasure_rewrites_table_at_under_half_default_parquet_size(
    spark, lake, tmp_path, name
):
    def get_size_bytes(directory: str) -> int:
        return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))

    activity_df = generate_activity_rows(spark, 100_000)
    lake.table(*name).replace(activity_df)
    erase_students(lake, make_df(spark, [(7,)], student_id="bigint"))
    expected_df = activity_df.filter("student_id != 7")
    table = lake.table(*name)
    expected_df.write.parquet(baseline_dir := str(tmp_path / "plain"))
    assert (
        table.row_count() == expected_df.count()
        and table.read().exceptAll(expected_df).isEmpty()
    )
    assert get_size_bytes(table.folder) < get_size_bytes(baseline_dir) / 2
