"""Streaming ingestion jobs. Each returns its running query.

An id can be resent years later and late rows must never be dropped, so no watermark can bound
the streaming state. Rows are deduplicated against the silver table instead, which also makes
batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coursehouse.concurrency import map_concurrently
from coursehouse.entities import ACTIVITY, ENROLLMENTS, PAYMENTS, STUDENTS, Entity
from coursehouse.functions.literals import labels
from coursehouse.operators.frames import union_by_name
from coursehouse.plans import silver, summaries
from coursehouse.plans.incremental import IncrementalSummary
from coursehouse.plans.outcomes import require_success
from coursehouse.sources import lines
from coursehouse.sources.deliveries import FILE_ORDER, Delivery
from coursehouse.sources.history import history_schema
from coursehouse.storage.files import FileSystem
from coursehouse.storage.lakehouse import Lakehouse
from coursehouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    create_stream_reader,
)
from coursehouse.workspace import materialize


def stream_rows(
    lake: Lakehouse,
    landing: str,
    entities: Sequence[Entity],
    pace: TriggerConfig = AVAILABLE_NOW,
    summaries_to_update: Sequence[IncrementalSummary] = (),
    carry: Sequence[str] = (),
) -> StreamingQuery:
    """Load raw Parquet files from ``<landing>/<entity>_raw`` into silver as they arrive.

    Each entity is a separate source with its own offsets. The sources share one query, so
    ``summaries_to_update`` have a single writer and are updated once per micro-batch.
    """

    def read_entity_stream(entity: Entity) -> DataFrame:
        source_dir = f"{landing}/{entity.raw_name}"
        FileSystem(lake.spark, source_dir).make_folder(source_dir)
        raw_df = (
            create_stream_reader(lake.spark, pace)
            .schema(history_schema(entity))
            .parquet(source_dir)
        )
        return raw_df.selectExpr(
            f"struct(*) AS {entity.name}", *labels(entity=entity.name)
        )

    def load_entity(batch_df: DataFrame, entity: Entity) -> int:
        entity_df = batch_df.filter(batch_df.entity == entity.name).select(
            f"{entity.name}.*"
        )
        return silver.insert_rows(lake, entity, entity_df, carry=carry)

    def process_batch(batch_df: DataFrame) -> None:
        if len(entities) > 1:
            # Filters aren't pushed down to a batch's sources, so each load would scan them all.
            batch_df = materialize(batch_df, "batch", ["entity"])
        map_concurrently(
            lake.spark, entities, lambda entity: load_entity(batch_df, entity)
        )
        map_concurrently(
            lake.spark, summaries_to_update, lambda summary: summary.update()
        )

    stream_name = "-".join(entity.name for entity in entities)
    return start(
        lake,
        stream_name,
        union_by_name(map(read_entity_stream, entities), fill_gaps=True),
        process_batch,
        pace,
    )


def stream_activity(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load activity into silver."""
    return stream_rows(lake, landing, [ACTIVITY], pace)


def stream_revenue(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load payments and update completed revenue per title. Requires the silver courses table."""
    return stream_rows(
        lake, landing, [PAYMENTS], pace, [summaries.RevenuePerTitle(lake)]
    )


def stream_dashboard(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load students, payments and activity and update the student dashboard."""
    entities = [STUDENTS, PAYMENTS, ACTIVITY]
    return stream_rows(
        lake, landing, entities, pace, [summaries.StudentDashboard(lake)]
    )


def stream_enrollments(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load enrollments and update the yearly counts, including those of past years."""
    yearly_summaries = [summaries.YearlyStudents(lake)]
    return stream_rows(
        lake, landing, [ENROLLMENTS], pace, yearly_summaries, carry=["extract_date"]
    )


def stream_csv_files(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Route each new ``<entity>_raw.csv`` under ``landing`` into its silver table.

    Duplicate ids are resolved by file modification time, both within and across micro-batches.
    """
    lines_df = lines.with_origin(
        create_stream_reader(lake.spark, pace)
        .options(**lines.DELIVERED_FILES)
        .text(landing)
    )

    def process_batch(batch_df: DataFrame) -> None:
        _route(lake, lines.number_lines(batch_df, oldest_first=True))

    return start(lake, "csv-files", lines_df, process_batch, pace)


def stream_csv_lines(
    lake: Lakehouse, landing: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Like ``stream_csv_files``, for CSV files that arrive as Parquet tables of lines.

    All lines of a CSV file must arrive in the same micro-batch.
    """
    lines_df = (
        create_stream_reader(lake.spark, pace)
        .schema(lines.LINES_SCHEMA)
        .parquet(landing)
    )
    return start(
        lake, "csv-lines", lines_df, lambda batch_df: _route(lake, batch_df), pace
    )


def _route(lake: Lakehouse, batch_df: DataFrame) -> None:
    require_success(silver.load_delivery(lake, Delivery(batch_df), FILE_ORDER))
