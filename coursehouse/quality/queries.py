"""Entry points that run each data quality check directly on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursehouse.entities import PAYMENTS
from coursehouse.quality import cleaning, deliveries, references, revenue, values
from coursehouse.sources.deliveries import Delivery, describe_files
from coursehouse.sources.history import read_all_history, read_history
from coursehouse.sources.lines import read_line_table
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import QUARANTINE, Lakehouse


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, empty files and schema drift for each delivery folder."""
    return deliveries.check_folders(describe_files(read_line_table(spark, data_dir)))


def csv_validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every delivered line or field that fails schema validation."""
    findings_table = Lakehouse.scratch(spark).table(QUARANTINE, "line_findings")
    findings_table.replace(
        deliveries.line_findings(Delivery(read_line_table(spark, data_dir)))
    )
    return findings_table.read()


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null markers used in each delivered column."""
    return deliveries.marker_counts(Delivery(read_line_table(spark, data_dir)))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its values."""
    return deliveries.inferred_types(Delivery(read_line_table(spark, data_dir)))


def silver_discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that silver drops, including their values, and return the reasons."""
    discarded_table = Lakehouse.scratch(spark).table(QUARANTINE, "discarded_rows")
    discarded_table.replace(cleaning.discarded_rows(read_all_history(spark, data_dir)))
    return discarded_table.read().drop("row_values")


def silver_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values silver fills in each column, and the effect on its mean."""
    return cleaning.fill_report(read_all_history(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows whose student, course or instructor is null, unknown or late-arriving."""
    return references.broken_references(read_all_history(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payment amounts with reported revenue, by currency and cause."""
    courses_df = Silver.from_history(spark, data_dir).courses
    return revenue.revenue_bridge(read_history(spark, data_dir, PAYMENTS), courses_df)


def enrollment_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaid enrollments, payments without an enrollment, and duplicate charges."""
    return revenue.seat_mismatches(Silver.from_history(spark, data_dir))


def report_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates the totals in the three legacy dashboards."""
    return revenue.inflation_factors(Silver.from_history(spark, data_dir))


def stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments and payments whose status changed after they were loaded into silver."""
    return cleaning.outdated_statuses(read_all_history(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range ages, ratings, prices, minutes and scores, and their effect on the mean."""
    return values.out_of_range(read_all_history(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of statuses, countries and other categorical values."""
    return values.inconsistent_categories(Silver.from_history(spark, data_dir))
