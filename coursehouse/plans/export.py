"""Export gold tables as CSV."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.operators.frames import sort_by
from coursehouse.plans.gold import REFRESHED_TABLES
from coursehouse.plans.outcomes import Outcome, run_table_task
from coursehouse.sources.csv_files import read_csv, write_csv
from coursehouse.storage.files import FileSystem
from coursehouse.storage.lakehouse import GOLD, Lakehouse

EXPORT = "export"
EXPORTED = "exported"

# Gold tables in the management report pack, in presentation order.
REPORT_PACK = (
    "dashboard_table",
    "payments_per_course",
    "enrollments_per_course",
    "student_activity_summary",
    "instructor_performance",
    "students_per_country",
    "yearly_student_enrollments",
    "top5_courses_by_revenue",
    "top_course_per_year",
    "age_distribution",
)


def export_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.csv"


def export_tables(
    lake: Lakehouse, folder: str, table_names: Iterable[str] = tuple(REFRESHED_TABLES)
) -> list[Outcome]:
    """Write each table to ``<folder>/<table>.csv``, continuing past empty or failed tables.

    An export is a folder of part files with headers; reading them in filename order gives the
    table's sort order. Output is staged and replaces the previous export only once complete.
    The previous export is archived under ``_earlier``. Empty tables produce no export.
    """
    fs = FileSystem(lake.spark, folder)
    fs.make_folder(folder)

    def archive_export(name: str) -> None:
        if fs.exists(current_path := export_path(folder, name)):
            fs.make_folder(archive_folder := f"{folder}/_earlier")
            fs.move(
                current_path,
                export_path(archive_folder, f"{name}-{uuid.uuid4().hex[:12]}"),
            )

    def export_table(name: str) -> Outcome:
        table = lake.table(GOLD, name)
        df = table.read_shown()
        row_count = table.shown_count()
        if row_count == 0:
            archive_export(name)
            return Outcome(EXPORT, name, "empty", 0)
        with fs.temporary_folder(folder) as staging_folder:
            write_csv(
                sort_by(df, table.notes.get("order", ())),
                export_path(staging_folder, name),
            )
            archive_export(name)
            fs.move(export_path(staging_folder, name), export_path(folder, name))
        return Outcome(EXPORT, name, EXPORTED, row_count)

    return map_concurrently(
        lake.spark,
        dict.fromkeys(table_names),
        lambda name: run_table_task(partial(export_table, name), EXPORT, name),
    )


def read_export(lake: Lakehouse, folder: str, table_name: str) -> DataFrame:
    """Read an exported CSV, casting the columns in its header to the gold table's types."""
    schema = lake.table(GOLD, table_name).schema
    raw_df = read_csv(lake.spark, export_path(folder, table_name))
    return raw_df.selectExpr(
        *(
            f"CAST({c} AS {schema[c].dataType.simpleString()}) AS {c}"
            for c in raw_df.columns
        )
    )
