"""End-to-end CLI tests, from CSV files to exports. Names and malformed lines are synthetic."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from coursehouse.cli import main
from coursehouse.entities import STUDENTS
from coursehouse.storage.lakehouse import NAMESPACES
from tests.helpers import raw_table, stored, write_files, write_parquet

EXTRACTS = {
    "students_raw.csv": [
        "student_id,name,age",
        '1,"Ada, the first",31.0',
        "1,Resent,",
        "2,Bo,",
    ],
    "instructors_raw.csv": ["instructor_id,name", "1,Cy"],
    "courses_raw.csv": ["course_id,course_title,instructor_id", "1,Knots,1"],
    "enrollments_raw.csv": ["enrollment_id,student_id,course_id", "1,1,1"],
    "activity_raw.csv": [
        "activity_id,student_id,video_watched_min,quiz_score",
        "1,1,30,80",
    ],
    "payments_raw.csv": [
        "payment_id,student_id,course_id,amount",
        "1,1,1,12.50",
        ",1,1,99",
    ],
}


@pytest.fixture
def run(lake):
    return lambda *args: main([*map(str, args), "--store", lake.root])


@pytest.mark.parametrize(
    "arguments",
    [[], ["everything"], ["all"], ["silver", "--store=x", "--policy=whole-files"]],
)
def test_invalid_or_incomplete_command_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: coursehouse" in capsys.readouterr().err


def test_pipeline_end_to_end_with_extracts_and_delivery(run, lake, tmp_path, capsys):
    def get_row_counts() -> dict[str, int]:
        return {
            t.folder: t.row_count() for layer in NAMESPACES for t in lake.tables(layer)
        }

    extracts_dir = write_files(tmp_path / "extracts", EXTRACTS)
    assert run("all", "--extracts", extracts_dir) == 0
    assert stored(lake, "gold.student_dashboard") == [
        (1, 12.5, 1, 80, 0, 30),
        (2, *[None] * 5),
    ]
    first_run_counts = get_row_counts()
    assert (run("all", "--extracts", extracts_dir), get_row_counts()) == (
        0,
        first_run_counts,
    )

    files = {
        "week/site/payments_raw.csv": [
            "amount,course_id,payment_id",
            "7.50,1,2",
            "1,1,3,4",
        ]
    }
    deliveries_dir = write_files(tmp_path / "deliveries", files)
    assert run("check", "--deliveries", deliveries_dir) == 0
    assert stored(lake, "quality.line_findings", "problem") == [("too_many_fields",)]
    assert (
        run("deliver", "--deliveries", deliveries_dir, "--output", tmp_path / "out")
        == 0
    )
    assert len(list((tmp_path / "out").iterdir())) == 7

    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    db_config = tmp_path / "database.json"
    db_config.write_text(
        json.dumps({"url": url, "text_type": "VARCHAR(99)", "decimal_digits": 31})
    )
    assert run("publish", "--database", db_config) == 0
    for layer in ("silver", "gold"):
        assert run("database", layer, "--database", db_config) == 0
    assert "database payments loaded 1 rows written" in " ".join(
        capsys.readouterr().out.split()
    )
    assert run("compact", "silver") == 0
    assert (
        run("sql", "SELECT course_title, total_revenue FROM gold.payments_per_course")
        == 0
    )
    assert "|Knots       |20.00 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("policy", "names"),
    [
        ("insert", ["b", "new"]),
        ("append", ["b", "later", "new"]),
        ("upsert", ["later", "new"]),
        ("whole-files", ["b"]),
    ],
)
def test_each_silver_policy_loads_csv_directories(run, lake, tmp_path, policy, names):
    for week, lines in enumerate([["1,b", "1,c"], ["1,later", "2,new", ",no id"]], 1):
        files = {STUDENTS.file_name: ["student_id,name", *lines]}
        input_dir = write_files(tmp_path / str(week), files)
        os.utime(f"{input_dir}/{STUDENTS.file_name}", (1_700_000_000 + week,) * 2)
        assert run("silver", "--policy", policy, "--deliveries", input_dir) == 0
    assert stored(lake, "silver.students", "name") == list(zip(names))


def test_withdraws_files_and_erases_students(run, lake, tmp_path):
    files = {
        f"site {n}/{name}": lines for n in (1, 2) for name, lines in EXTRACTS.items()
    }
    files["site 2/students_raw.csv"] = ["student_id,name", "1,Second", "3,Cy"]
    deliveries_dir = write_files(tmp_path / "in", files)
    write_parquet(raw_table(STUDENTS, [(3,)]), tmp_path / "requests.parquet")
    assert run("silver", "--deliveries", deliveries_dir) == 0
    assert (
        run("withdraw", "site 1/students_raw.csv", "--deliveries", deliveries_dir) == 0
    )
    assert run("erase", "--requests", tmp_path / "requests.parquet") == 0
    assert stored(lake, "silver.students", "name") == [("Second",)]
    assert stored(lake, "gold.age_distribution") == [("0-18", 1)]


def test_stream_loads_backlog_and_compaction_leaves_batch_folders_unused(
    run, tmp_path, capsys
):
    files = {f"{week}/students_raw.csv": ["student_id", str(week)] for week in (1, 2)}
    landing_dir = write_files(tmp_path / "landing", files)
    assert run("stream", "csv", "--landing", landing_dir, "--files-per-batch", 1) == 0
    assert "silver students stored 2 rows" in " ".join(capsys.readouterr().out.split())
    assert [run("compact", "silver"), run("unused")] == [0, 0]
    assert capsys.readouterr().out.count("/silver/students/") == 2


def test_all_jobs_handle_empty_history(run, empty_folder, tmp_path):
    assert run("history", "--history", empty_folder) == 0
    assert run("backfill", "--history", empty_folder) == 0
    assert run("versions", "students", "--history", empty_folder) == 0
    assert run("audit", "--history", empty_folder) == 0
    assert [run("gold", tables) for tables in ("reports", "supplement", "running")] == [
        0,
        0,
        0,
    ]
    assert run("export", "--pack", "--output", tmp_path / "out") == 1
    assert run("pack", "--output", tmp_path / "out") == 0
    assert run("gold", "restate") == 0
    assert run("insights", "--cutoff", "2024-01-01") == 0


def test_failures_return_nonzero_exit_code(run, tmp_path, capsys):
    assert run("bronze", "--strict", "--extracts", tmp_path) == 1
    assert "students_raw.csv" in capsys.readouterr().err
    assert run("gold", "refresh") == 1
    assert capsys.readouterr().out.count(" failed ") == 7
    malformed_dir = write_files(
        tmp_path / "in", {STUDENTS.file_name: ["student_id", "1,2"]}
    )
    assert run("all", "--extracts", malformed_dir) == 1
    assert "students_raw.csv, record 1: 2 fields" in capsys.readouterr().err
