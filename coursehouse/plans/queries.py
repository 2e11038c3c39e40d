"""Run each job on a folder of raw tables in a new scratch lakehouse and return its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursehouse.concurrency import run_concurrently
from coursehouse.entities import (
    ACTIVITY,
    COURSES,
    ENROLLMENTS,
    ENTITIES,
    INSTRUCTORS,
    PAYMENTS,
    STUDENTS,
    Entity,
)
from coursehouse.operators.changes import diff_rows
from coursehouse.operators.frames import create_inline_df
from coursehouse.plans import (
    bronze,
    controls,
    export,
    gold,
    rollback,
    runs,
    silver,
    versions,
)
from coursehouse.plans.outcomes import outcomes_to_df, require_success
from coursehouse.quality.jobs import drift_warnings
from coursehouse.reports.courses import payments_per_course
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.history import read_history
from coursehouse.sources.lines import read_line_table
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import BRONZE, GOLD, QUARANTINE, SILVER, Lakehouse
from coursehouse.workspace import new_work_folder


def bronze_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered students files and return the bronze table."""
    return _bronze_table(spark, data_dir, STUDENTS)


def bronze_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered instructors files and return the bronze table."""
    return _bronze_table(spark, data_dir, INSTRUCTORS)


def bronze_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered courses files and return the bronze table."""
    return _bronze_table(spark, data_dir, COURSES)


def bronze_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered enrollments files and return the bronze table."""
    return _bronze_table(spark, data_dir, ENROLLMENTS)


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered payments files and return the bronze table."""
    return _bronze_table(spark, data_dir, PAYMENTS)


def bronze_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered activity files and return the bronze table."""
    return _bronze_table(spark, data_dir, ACTIVITY)


def silver_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the students history and return the silver table."""
    return _silver_table(spark, data_dir, STUDENTS)


def silver_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the instructors history and return the silver table."""
    return _silver_table(spark, data_dir, INSTRUCTORS)


def silver_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the courses history and return the silver table."""
    return _silver_table(spark, data_dir, COURSES)


def silver_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollments history and return the silver table."""
    return _silver_table(spark, data_dir, ENROLLMENTS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments history and return the silver table."""
    return _silver_table(spark, data_dir, PAYMENTS)


def silver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity history and return the silver table."""
    return _silver_table(spark, data_dir, ACTIVITY)


def silver_append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver payments after loading a delivery, with each row's ``origin``.

    The delivery is loaded twice to simulate a retry; the second load is a no-op.
    """
    lake, delivery = _prepare_lake_and_delivery(spark, data_dir, [PAYMENTS])
    silver.load_delivery(lake, delivery)
    silver.load_delivery(lake, delivery)
    payments = lake.table(SILVER, PAYMENTS.name).read()
    is_delivered_expr = "file_path IS NOT NULL" if delivery.entities else "false"
    return payments.selectExpr(
        *PAYMENTS.columns, f"IF({is_delivered_expr}, 'delivery', 'stored') AS origin"
    )


def silver_all_or_nothing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered files load into silver in full and why the others are rejected."""
    return silver.load_valid_files(*_prepare_lake_and_delivery(spark, data_dir))


def delivery_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring pipeline on all deliveries and return the exported revenue per course."""
    lake, delivery = _prepare_lake_and_delivery(spark, data_dir)
    folder = new_work_folder(spark, "export")
    require_success(runs.run_delivery(lake, delivery, folder))
    table = lake.table(GOLD, "payments_per_course")
    return (
        export.read_export(lake, folder, table.name)
        if table.row_count()
        else table.read()
    )


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's extra and missing columns and the loaded rows they affect."""
    lake, delivery = _prepare_lake_and_delivery(spark, data_dir)
    require_success(runs.ingest(lake, delivery))
    return drift_warnings(lake, delivery)


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loaded files that lack a declared column and return the withdrawn silver rows."""
    lake, delivery = _prepare_lake_and_delivery(spark, data_dir)
    delivery = delivery.parsed_once()
    require_success(runs.run_delivery(lake, delivery, new_work_folder(spark, "export")))
    incomplete_files = delivery.drifted_columns().filter("drift = 'absent'")
    require_success(rollback.withdraw_files(lake, incomplete_files, delivery))
    return lake.table(QUARANTINE, rollback.WITHDRAWN_ROWS).read()


def enrollments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with the student plan and course list price as of the enrollment date."""
    students, courses = (
        read_history(spark, data_dir, entity) for entity in (STUDENTS, COURSES)
    )
    enrollments = Silver.from_history(spark, data_dir).enrollments
    return versions.terms_at_enrollment(enrollments, students, courses)


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses whose revenue or payer count changes when the deliveries are loaded."""
    lake, delivery = _prepare_lake_and_delivery(spark, data_dir, [COURSES, PAYMENTS])
    before_df = payments_per_course(Silver.stored(lake))
    silver.load_delivery(lake, delivery)
    return diff_rows(
        before_df, payments_per_course(Silver.stored(lake)), "course_id"
    ).selectExpr(
        "course_id",
        "after.course_title",
        "change",
        "before.total_revenue AS revenue_before",
        "after.total_revenue AS revenue_after",
        "before.total_students AS students_before",
        "after.total_students AS students_after",
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deliveries through all layers of a new lakehouse and return each table's outcome."""
    delivery = Delivery(read_line_table(spark, data_dir))
    return outcomes_to_df(spark, runs.run_all(Lakehouse.scratch(spark), delivery)).drop(
        "message"
    )


def export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export all ten report pack tables and return each table's export outcome."""
    lake = Lakehouse.scratch(spark)
    runs.load_history(lake, data_dir)
    outcomes_df = outcomes_to_df(
        spark, runs.run_report_pack(lake, new_work_folder(spark, "export"))
    )
    return outcomes_df.filter(f"layer = '{export.EXPORT}'").drop("message")


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and export the seven gold tables and return each CSV's header and control metrics."""
    lake = Lakehouse.scratch(spark)
    folder = new_work_folder(spark, "export")
    runs.load_history(lake, data_dir)
    gold.refresh(lake)
    return controls.compute_export_controls(
        lake, folder, export.export_tables(lake, folder)
    ).selectExpr(
        "table_name", "status", "header", "row_count", "control_total", "text_chars"
    )


def gold_builders_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three gold builders on one namespace and report every table's state after each."""
    lake = Lakehouse.scratch(spark)
    runs.load_history(lake, data_dir)
    rows = []
    for step, builder in enumerate(
        (gold.build_student_marts, gold.build_once, gold.refresh), 1
    ):
        actions = {
            outcome.table_name: outcome.status
            for outcome in builder(lake)
            if outcome.status != "kept"
        }
        for table in lake.tables(GOLD):
            action = actions.get(table.name, "unchanged")
            rows.append(
                (step, table.name, action, table.notes["definition"], table.row_count())
            )
    schema = "step_no int, table_name string, action string, definition string, row_count bigint"
    return create_inline_df(spark, rows, schema)


def _bronze_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    delivery = Delivery(read_line_table(spark, data_dir), [entity])
    bronze.load_delivery(lake, delivery)
    table = lake.table(BRONZE, entity.raw_name)
    df = table.read() if table.exists else delivery.rows(entity)
    return df.selectExpr("line_id", *entity.columns)


def _silver_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    runs.load_history(lake, data_dir, [entity])
    return lake.table(SILVER, entity.name).read_shown()


def _prepare_lake_and_delivery(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> tuple[Lakehouse, Delivery]:
    """Return a scratch lakehouse with history loaded into silver, and the pending delivery."""
    lake = Lakehouse.scratch(spark)
    _, delivery = run_concurrently(
        spark,
        lambda: runs.load_history(lake, data_dir, entities),
        lambda: Delivery(read_line_table(spark, data_dir), entities),
    )
    return lake, delivery
