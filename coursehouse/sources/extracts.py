"""Read full extracts from a folder with one ``<entity>_raw.csv`` per entity.

Each extract is either a single file or a folder of that name containing part files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from coursehouse.entities import ENTITIES, Entity, describe_schema_drift
from coursehouse.functions.missing import null_if_missing
from coursehouse.functions.typed_text import parse_as
from coursehouse.sources.csv_files import read_csv
from coursehouse.sources.history import ARRIVAL_TYPES
from coursehouse.storage.files import FileSystem


class Extract:
    """An entity's CSV extract in ``folder``. Raises ``MalformedRecordError`` on open if malformed."""

    def __init__(self, spark: SparkSession, folder: str, entity: Entity):
        self.entity = entity
        raw_df = read_csv(spark, extract_path(folder, entity), position="src_seq")
        self._found = dict(raw_df.dtypes)
        self._types = {**entity.types, **ARRIVAL_TYPES}
        # Spark is case-insensitive, so an undeclared ``Name`` would make ``name`` ambiguous.
        self._text = raw_df.toDF(
            *(name if name in self._types else "_" for name in raw_df.columns)
        )

    def drift(self) -> str | None:
        """Return a schema drift message, or ``None`` if the header matches the declared columns."""
        return describe_schema_drift(
            absent=[name for name in self.entity.columns if name not in self._found],
            ignored=[name for name in self._found if name not in self._types],
        )

    def rows(self) -> DataFrame:
        """Return all records with the declared and arrival columns.

        Fields are mapped to columns by header name. Absent, missing and unparseable values are
        null. Without a ``src_seq`` column, records are numbered in file order.
        """
        exprs = (
            f"{self._value(name, dtype)} AS {name}"
            for name, dtype in self._types.items()
        )
        return self._text.selectExpr(*exprs)

    def _value(self, col_name: str, dtype: str) -> str:
        if col_name not in self._found:
            return f"CAST(NULL AS {dtype})"
        if dtype == self._found[col_name]:
            # String columns and the generated src_seq already have the target type.
            return null_if_missing(col_name, dtype)
        # Source systems write very large and very small doubles in scientific notation.
        return parse_as(col_name, dtype, exponent=True)


def extract_path(folder: str, entity: Entity) -> str:
    return f"{folder.rstrip('/')}/{entity.file_name}"


def absent_entities(
    spark: SparkSession, folder: str, entities: Iterable[Entity] = ENTITIES
) -> list[Entity]:
    """Return the entities that have no extract in ``folder``."""
    fs = FileSystem(spark, folder)
    return [
        entity for entity in entities if not fs.exists(extract_path(folder, entity))
    ]
