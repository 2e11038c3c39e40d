"""Read delivered CSV files as a table of lines: ``line_id``, ``file_path`` and ``line_text``.

``line_id`` is unique and increases in arrival order. This representation lets a file of any
size be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursehouse.operators.sequences import slots_to_positions
from coursehouse.workspace import materialize

LINES_SCHEMA = "line_id bigint, file_path string, line_text string"

# Reader options that search recursively and match only delivered files.
DELIVERED_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*_raw.csv"}


def read_line_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that were already collected in ``<folder>/extract_lines.parquet``."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/extract_lines.parquet")


def read_line_files(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """Read every ``*_raw.csv`` under ``folders``, numbering lines by path and then by position."""
    return number_lines(
        with_origin(spark.read.options(**DELIVERED_FILES).text(folders))
    )


def last_modified(spark: SparkSession, folder: str) -> int:
    """Return the latest delivered file's modification time in epoch milliseconds (at least 1)."""
    files_df = spark.read.format("binaryFile").options(**DELIVERED_FILES).load(folder)
    return files_df.selectExpr(
        "greatest(1, unix_millis(max(modificationTime)))"
    ).first()[0]


def with_origin(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS split_start",
    )


def number_lines(lines_df: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Assign ids to lines from ``with_origin``, which must still be in scan order.

    Files are ordered by path. With ``oldest_first`` they are ordered by modification time
    first, matching the order in which a stream processes them.
    """
    order_cols = ["modified"] * oldest_first + ["file_path", "split_start"]
    indexed_df = lines_df.selectExpr(
        "line_text", *order_cols, "monotonically_increasing_id() AS _slot"
    )
    numbered_df = slots_to_positions(
        materialize(indexed_df, "lines"), order_cols, "line_id"
    )
    return numbered_df.select("line_id", "file_path", "line_text")
