"""Suppression list of erased students, applied on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.entities import STUDENTS
from coursehouse.operators.joins import anti_join
from coursehouse.storage.lakehouse import STATE, Lakehouse

ERASED_STUDENTS = "erased_students"


def exclude_erased_students(lake: Lakehouse, df: DataFrame) -> DataFrame:
    """Filter out rows of erased students. No-op if ``df`` has no ``student_id`` column."""
    if (
        STUDENTS.key in df.columns
        and (suppression_table := lake.table(STATE, ERASED_STUDENTS)).exists
    ):
        return anti_join(df, suppression_table.read(), [STUDENTS.key])
    return df
