"""Tests for building, refreshing and exporting gold tables. All names are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

from coursehouse.plans import controls, export, gold, summaries
from coursehouse.reports import courses, students
from coursehouse.storage.lakehouse import GOLD, SILVER
from coursehouse.storage.tables import Table
from tests.awkward import TEXTS
from tests.helpers import (
    load_silver,
    collect_sorted_rows,
    settings,
    statuses_by_table,
    stored,
)

AGES = {"ages": students.age_distribution}
TOTALS = {"totals": students.student_payment_summary}


def read_exported_records(export_dir: Path) -> list[dict]:
    """Read an export's part files in filename order, as a downstream consumer would."""
    records = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as f:
            records += csv.DictReader(f)
    return records


def corrupt_table(table: Table) -> None:
    # Simulate corruption by overwriting each Parquet file with plain text.
    for part_file in Path(table.folder).rglob("*.parquet"):
        part_file.write_text("not Parquet")


def test_build_once_keeps_stale_table_and_refresh_replaces_it(lake):
    load_silver(lake, students=[(1,)])
    assert statuses_by_table(gold.build_once(lake, AGES)) == {"ages": "created"}
    load_silver(lake, students=[(2,)])
    assert statuses_by_table(gold.build_once(lake, AGES)) == {"ages": "kept"}
    assert stored(lake, "gold.ages") == [("0-18", 1)]
    assert statuses_by_table(gold.refresh(lake, AGES)) == {"ages": "replaced"}
    assert stored(lake, "gold.ages") == [("0-18", 2)]


def test_refresh_preserves_table_with_corrupt_source_and_updates_others(lake):
    load_silver(lake, students=[(1,)], payments=[(1, 1, 1, 10)])
    gold.refresh(lake, TOTALS | AGES)
    load_silver(lake, students=[(2,)])
    corrupt_table(lake.table(SILVER, "payments"))
    controls_df = controls.compute_table_controls(
        lake, gold.refresh(lake, TOTALS | AGES)
    )
    columns = [
        "table_name",
        "status",
        "row_count",
        "control_total",
        "message IS NOT NULL",
    ]
    assert collect_sorted_rows(controls_df.selectExpr(*columns)) == [
        ("ages", "replaced", 1, 2, False),
        ("totals", "failed", 1, 10, True),
    ]


def test_dashboard_mart_reads_stored_summaries(lake):
    load_silver(lake, students=[(1,)], payments=[(1, 1, 1, 10)])
    assert list(statuses_by_table(gold.build_student_marts(lake)).values()) == [
        "created",
        *["failed"] * 2,
    ]
    load_silver(lake, payments=[(2, 1, 1, 500)], activity=[(1, 1, 1, 30)])
    assert list(statuses_by_table(gold.build_student_marts(lake)).values()) == [
        "kept",
        *["created"] * 2,
    ]
    assert stored(
        lake, "gold.student_dashboard", "total_paid", "total_video_minutes"
    ) == [(10, 30)]


def test_export_preserves_order_and_text_across_part_files(spark, lake, tmp_path):
    titles = [*TEXTS, None]
    load_silver(
        lake,
        courses=list(enumerate(titles)),
        payments=[(n, 1, n, -n) for n in range(len(titles))],
    )
    gold.refresh(lake, {"revenue": courses.payments_per_course})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export.export_tables(lake, str(tmp_path / "new" / "out"), ["revenue"])
    export_dir = tmp_path / "new" / "out" / "revenue.csv"
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert [record["course_title"] for record in read_exported_records(export_dir)] == [
        *TEXTS,
        "",
    ]


def test_export_continues_after_empty_and_missing_tables(lake, tmp_path):
    load_silver(lake, students=[(1,)], payments=[])
    gold.refresh(lake, TOTALS | AGES | {"unlisted": students.students_per_country})
    outcomes = export.export_tables(
        lake, str(tmp_path / "out"), ["absent", "totals", "ages"]
    )
    assert statuses_by_table(outcomes) == {
        "absent": "failed",
        "totals": "empty",
        "ages": "exported",
    }
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["ages.csv"]


def test_export_replaces_previous_export_only_on_success(lake, tmp_path):
    output_dir = tmp_path / "out"
    for student_id in (1, 2):
        load_silver(lake, students=[(student_id,)])
        gold.refresh(lake, AGES)
        export.export_tables(lake, str(output_dir), AGES)
    corrupt_table(lake.table(GOLD, "ages"))
    assert statuses_by_table(export.export_tables(lake, str(output_dir), AGES)) == {
        "ages": "failed"
    }
    (archived_export,) = (output_dir / "_earlier").iterdir()
    assert read_exported_records(output_dir / "ages.csv") == [
        {"age_group": "0-18", "total_students": "2"}
    ]
    assert read_exported_records(archived_export) == [
        {"age_group": "0-18", "total_students": "1"}
    ]


def test_truncated_table_has_no_current_export(lake, tmp_path):
    load_silver(lake, students=[(1,)])
    gold.refresh(lake, AGES)
    export.export_tables(lake, str(tmp_path / "out"), AGES)
    lake.table(GOLD, "ages").replace(lake.table(GOLD, "ages").read().limit(0))
    assert statuses_by_table(
        export.export_tables(lake, str(tmp_path / "out"), AGES)
    ) == {"ages": "empty"}
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_earlier"]


def test_running_summary_export_matches_read_output(lake, tmp_path):
    load_silver(
        lake, courses=[(1, "a"), (2, "unpaid")], payments=[(1, 7, 1, 10), (2, 7, 99, 5)]
    )
    summary = summaries.PaymentsPerCourse(lake)
    summary.update()
    [outcome] = export.export_tables(lake, str(tmp_path / "out"), [summary.name])
    exported_df = export.read_export(lake, str(tmp_path / "out"), summary.name)
    assert (outcome.row_count, exported_df.columns) == (1, summary.read().columns)
    assert exported_df.collect() == summary.read().collect()
