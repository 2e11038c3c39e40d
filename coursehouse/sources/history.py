"""Read the archive of past deliveries: one typed but uncleaned Parquet table per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursehouse.entities import ENTITIES, Entity

# ``src_seq`` is a row's arrival sequence number; ``extract_date`` is its delivery date.
ARRIVAL_TYPES = {"src_seq": "bigint", "extract_date": "date"}


def history_schema(entity: Entity) -> str:
    """Return the schema of the declared and arrival columns as a DDL string."""
    return ", ".join(
        [entity.schema, *(f"{name} {dtype}" for name, dtype in ARRIVAL_TYPES.items())]
    )


def read_history(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read all of the entity's archived rows from ``<folder>/<entity>_raw.parquet``."""
    return spark.read.schema(history_schema(entity)).parquet(
        f"{folder}/{entity.raw_name}.parquet"
    )


def read_all_history(spark: SparkSession, folder: str) -> dict[Entity, DataFrame]:
    return {entity: read_history(spark, folder, entity) for entity in ENTITIES}
