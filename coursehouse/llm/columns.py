"""Helpers for adding an operator's output columns to a DataFrame with an arbitrary schema.

All operators follow one rule: an input column with the same name as an output column is replaced,
and every other column passes through unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursehouse.llm.arrays import run_start_mask, sizes_to_offsets, find_runs

BATCH_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.RecordBatch, pa.Table)


class WorkingTable:
    """A DataFrame wrapper that casts the required columns and aliases the pass-through columns.

    Pass-through columns have temporary names in ``rows`` to avoid collisions with working columns.
    """

    def __init__(self, df: DataFrame, **required_types: str):
        lower_names = [name.lower() for name in df.columns]
        if missing := [name for name in required_types if name not in lower_names]:
            raise ValueError(f"The table needs these columns: {', '.join(missing)}.")
        aliases = [f"_carried{i}" for i in range(len(lower_names))]
        for name in required_types:
            aliases[lower_names.index(name)] = name
        self._names = dict(zip(aliases, df.columns, strict=True))
        casts = {
            name: F.col(name).cast(data_type)
            for name, data_type in required_types.items()
        }
        self.rows = df.toDF(*aliases).withColumns(casts)

    def schema_with(self, added: str) -> StructType:
        return StructType([*self.rows.schema, *StructType.fromDDL(added)]).toNullable()

    def finish(self, df: DataFrame, added: Sequence[str]) -> DataFrame:
        """Select the input columns still in ``df`` under their original names, then ``added``."""
        original_names = {
            alias: name
            for alias, name in self._names.items()
            if alias in df.columns and name.lower() not in added
        }
        return df.select(*original_names, *added).toDF(*original_names.values(), *added)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This only helps workers that can access that directory. Executors on other machines need the
    package installed, or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, package_root])
    )


def release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would retain between tasks."""
    pa.default_memory_pool().release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def append_columns(batch: Batch, added: pa.Schema, values: dict) -> Batch:
    """Append the ``added`` columns to the batch, looking up their data by name in ``values``."""
    for field in added:
        column = values[field.name]
        array = column if isinstance(column, pa.Array) else pa.array(column)
        batch = batch.append_column(field, array.cast(field.type))
    return batch


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(
            *find_runs(run_start_mask(sizes_to_offsets(sizes)[:-1] // size)),
            strict=True,
        ):
            yield batch.slice(start, count)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with batches sized by bytes of ``column`` rather than by row count."""
    add_package_to_worker_path(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, size):
            yield from transform(batch)
            release_memory()

    return df.mapInArrow(process_partition, schema)


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], dict],
    added: str,
    **required_types: str,
) -> DataFrame:
    """Add the columns that ``compute_columns`` derives from ``text`` and other required columns."""
    working_table = WorkingTable(docs, text="string", **required_types)
    added_schema = arrow_schema(added)
    annotated = map_batches(
        working_table.rows,
        lambda batch: [append_columns(batch, added_schema, compute_columns(batch))],
        working_table.schema_with(added),
    )
    return working_table.finish(annotated, added_schema.names)
