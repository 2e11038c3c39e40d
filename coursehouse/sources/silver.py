"""Read access to the six cleaned silver tables for reports and models."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from coursehouse import entities
from coursehouse.entities import Entity
from coursehouse.operators.cleaning import clean
from coursehouse.sources.history import read_history
from coursehouse.storage.lakehouse import SILVER, Lakehouse


class Silver:
    """Silver DataFrames by entity. Tables are opened lazily, so unused ones need not exist."""

    def __init__(self, read_table: Callable[[Entity], DataFrame]):
        self.of = cache(read_table)

    @classmethod
    def stored(cls, lakehouse: Lakehouse) -> Silver:
        """Read tables from the silver layer of a lakehouse."""
        return cls(
            lambda entity: lakehouse.table(SILVER, entity.name)
            .read()
            .selectExpr(*entity.types)
        )

    @classmethod
    def from_history(cls, spark: SparkSession, folder: str) -> Silver:
        """Clean the raw history on the fly, reading only the columns that a report uses."""
        return cls(lambda entity: clean(read_history(spark, folder, entity), entity))

    @property
    def students(self) -> DataFrame:
        return self.of(entities.STUDENTS)

    @property
    def instructors(self) -> DataFrame:
        return self.of(entities.INSTRUCTORS)

    @property
    def courses(self) -> DataFrame:
        return self.of(entities.COURSES)

    @property
    def enrollments(self) -> DataFrame:
        return self.of(entities.ENROLLMENTS)

    @property
    def activity(self) -> DataFrame:
        return self.of(entities.ACTIVITY)

    @property
    def payments(self) -> DataFrame:
        return self.of(entities.PAYMENTS)
