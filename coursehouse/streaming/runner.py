"""File discovery, triggers and checkpointing for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coursehouse.storage.lakehouse import Lakehouse
from coursehouse.workspace import temporary_workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    ``every`` is a processing-time interval such as ``"1 minute"``. If unset, the query
    processes all available data and stops. ``files_per_batch`` limits the number of files
    in a micro-batch. Files are processed oldest first.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Create a reader that discovers new files recursively. Files must arrive fully written."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    # By default, Spark skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader


def start(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    Spark replays interrupted batches, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_workspace(lake.spark):
            process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{lake.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
