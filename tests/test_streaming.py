"""Tests for streaming restarts, crashes and replays. All names and malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursehouse.entities import ACTIVITY, ENROLLMENTS, PAYMENTS, STUDENTS, Entity
from coursehouse.plans import summaries
from coursehouse.streaming import jobs
from coursehouse.streaming.runner import TriggerConfig
from tests.helpers import (
    line_table,
    load_silver,
    raw_table,
    records_read,
    collect_sorted_rows,
    stored,
    write_files,
    write_parquet,
)


class LandingZone:
    """A landing directory that receives raw files with increasing modification times."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._files = 0

    def deliver(self, entity: Entity, *rows: tuple) -> Path:
        self._files += 1
        path = Path(self.path, entity.raw_name, f"{self._files}.parquet")
        write_parquet(raw_table(entity, rows, first_seq=100 * self._files), path)
        os.utime(path, (1_700_000_000 + self._files,) * 2)
        return path


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


def test_activity_is_deduplicated_across_batches_and_restarts(lake, landing):
    landing.deliver(ACTIVITY, (1, 7), (1, 8), (None, 7))
    landing.deliver(ACTIVITY, (1, 9), (2, 7))
    jobs.stream_activity(
        lake, landing.path, TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    backdated_file = landing.deliver(ACTIVITY, (2, 9), (3, 7))
    os.utime(backdated_file, (1_000_000_000,) * 2)
    jobs.stream_activity(lake, landing.path).awaitTermination()
    assert stored(lake, "silver.activity", "activity_id", "student_id") == [
        (1, 7),
        (2, 7),
        (3, 7),
    ]
    assert stored(lake, "quarantine.activity", "student_id") == [(7,)]


@pytest.mark.parametrize("summary_is_stored", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    lake, landing, monkeypatch, summary_is_stored
):
    original_update = summaries.RevenuePerTitle.update

    def failing_update(summary):
        if summary_is_stored:
            original_update(summary)
        raise RuntimeError("power cut")

    load_silver(lake, courses=[(1, "a"), (2, None)])
    landing.deliver(
        PAYMENTS, (1, 7, 1, 10, "USD", "completed"), (2, 7, 1, 99, "USD", "pending")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(summaries.RevenuePerTitle, "update", failing_update)
        jobs.stream_revenue(lake, landing.path).awaitTermination()
    landing.deliver(
        PAYMENTS, (2, 7, 1, 99, "USD", "completed"), (3, 7, 2, 5, "USD", "completed")
    )
    jobs.stream_revenue(lake, landing.path).awaitTermination()
    assert collect_sorted_rows(summaries.RevenuePerTitle(lake).read()) == [
        (None, 5, 1),
        ("a", 10, 1),
    ]


def test_dashboard_includes_earlier_facts_for_late_arriving_student(lake, landing):
    dashboard = summaries.StudentDashboard(lake)
    landing.deliver(PAYMENTS, (1, 7, 1, 10))
    landing.deliver(ACTIVITY, (1, 7, 1, 30, 80, 40))
    jobs.stream_dashboard(lake, landing.path).awaitTermination()
    assert collect_sorted_rows(dashboard.read()) == []
    landing.deliver(STUDENTS, (7,), (8,))
    landing.deliver(ACTIVITY, (2, 7, 1, 5))
    jobs.stream_dashboard(lake, landing.path).awaitTermination()
    assert collect_sorted_rows(dashboard.read()) == [
        (7, 10, 1, 40.0, 20.0, 35),
        (8, *[None] * 5),
    ]


def test_late_enrollments_update_past_years(lake, landing):
    old_date = date(2019, 1, 1)
    recent_date = date(2024, 1, 1)
    landing.deliver(
        ENROLLMENTS, (1, 7, 1, old_date), (2, 7, 1, recent_date), (3, None, 1, None)
    )
    landing.deliver(ENROLLMENTS, (4, 7, 2, old_date), (5, 8, 2, old_date))
    jobs.stream_enrollments(
        lake, landing.path, TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    assert collect_sorted_rows(summaries.YearlyStudents(lake).read()) == [
        (None, 1, 0, 0),
        (2019, 3, 2, 3),
        (2024, 1, 1, 0),
    ]


def test_new_csv_files_are_routed_to_their_tables(lake, tmp_path):
    for files in (
        {
            "1/students_raw.csv": ["student_id,name", "1,First", '2,"broken', ",No id"],
            "1/courses_raw.csv": ["course_id", "5"],
            "1/readme.txt": ["ignored"],
        },
        {"0/students_raw.csv": ["name,student_id", "Resent,1", "Second,2"]},
    ):
        jobs.stream_csv_files(
            lake, write_files(tmp_path / "landing", files)
        ).awaitTermination()
    assert stored(lake, "silver.students", "student_id", "name") == [
        (1, "First"),
        (2, "Second"),
    ]
    assert stored(lake, "silver.courses", "course_id", "category") == [(5, "General")]
    assert stored(lake, "quarantine.malformed_lines", "line_no") == [(3,)]
    assert stored(lake, "quarantine.students", "name", "line_no") == [("No id", 4)]


@pytest.mark.parametrize(
    "pace",
    [TriggerConfig(), TriggerConfig(files_per_batch=1)],
    ids=["together", "apart"],
)
@pytest.mark.parametrize("job", [jobs.stream_csv_files, jobs.stream_csv_lines])
def test_deduplication_prefers_earliest_file_regardless_of_batching(
    lake, tmp_path, job, pace
):
    for index, (site, name) in enumerate([("z", "First"), ("a", "Second")]):
        files = {f"{site}/students_raw.csv": ["student_id,name", f"1,{name}"]}
        if job is jobs.stream_csv_files:
            path = Path(write_files(tmp_path / "landing", files), *files)
        else:
            path = tmp_path / "landing" / f"{site}.parquet"
            write_parquet(line_table(files, first_id=10 * index), path)
        os.utime(path, (1_700_000_000 + index,) * 2)
    job(lake, str(tmp_path / "landing"), pace).awaitTermination()
    assert stored(lake, "silver.students", "name") == [("First",)]


def test_each_entity_in_a_batch_scans_only_its_own_rows(spark, lake, landing, tmp_path):
    landing.deliver(ACTIVITY, *zip(range(5_000)))
    landing.deliver(STUDENTS, (1,))

    def run_stream():
        jobs.stream_rows(
            lake, landing.path, [STUDENTS, PAYMENTS, ACTIVITY]
        ).awaitTermination()

    assert 1 <= records_read(spark, run_stream, tmp_path) / 5_001 <= 3
