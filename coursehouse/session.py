"""Optional Spark settings that improve job performance."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A single run or micro-batch exceeds Spark's default codegen cache size of 100 classes.
SETTINGS = {"spark.sql.codegen.cache.maxEntries": "2000"}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.config(map=SETTINGS)
