"""Shared scratch directories and lineage truncation that survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursehouse.storage.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a new temporary folder,
    which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coursehouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = _temporary_folder.get() or f"{get_shared_folder(spark)}/coursehouse"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths under a temporary directory that is deleted on exit.

    Use it around a job that writes out its results. DataFrames materialized inside the block
    can't be read afterwards.
    """
    shared_dir = get_shared_folder(spark)
    with FileSystem(spark, shared_dir).temporary_folder(
        f"{shared_dir}/coursehouse"
    ) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the result supports column pruning and has size statistics, so Spark
    broadcasts it in later joins if and only if it is under the broadcast threshold.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **figures: str
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return named SQL aggregates observed during the write."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in figures.items()]
    materialized_df = materialize(df.observe(observation, *aggregates), prefix)
    return materialized_df, observation.get
