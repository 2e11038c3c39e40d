"""Silver layer: one cleaned row per id. By default, the first row loaded is never updated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.concurrency import map_concurrently, run_concurrently
from coursehouse.entities import ENTITIES, Entity
from coursehouse.functions.literals import labels
from coursehouse.operators.cleaning import ARRIVAL_ORDER, clean
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.operators.id_sets import build_id_bitmaps
from coursehouse.operators.joins import join_dimension
from coursehouse.plans.erased import exclude_erased_students
from coursehouse.plans.outcomes import Outcome
from coursehouse.plans.quarantine import quarantine_malformed_lines, quarantine_null_ids
from coursehouse.quality.deliveries import file_verdicts
from coursehouse.sources.deliveries import (
    FILE_ORDER,
    LINE_ORDER,
    ORIGIN_COLUMNS,
    Delivery,
)
from coursehouse.storage.lakehouse import BRONZE, SILVER, Lakehouse
from coursehouse.storage.tables import Partitions, Table
from coursehouse.workspace import materialize

WritePolicy = Callable[[Lakehouse, Entity, DataFrame], int]

_DISPLAY_PROPERTIES = {"shown": ["* EXCEPT (arrival)"]}


def to_silver_rows(
    rows: DataFrame,
    entity: Entity,
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert raw rows to the silver schema. See ``clean`` for ``order`` and ``carry``.

    Each row gets an ``arrival`` column that later upserts use to determine recency: extracted
    rows sort by ``src_seq``, followed by deliveries in line order. Delivered rows also retain
    their source file and line. Without an ``order``, deduplication keeps the earliest arrival.
    """
    if "line_id" in rows.columns:
        default_order = LINE_ORDER
        lineage_columns = ORIGIN_COLUMNS
        delivery_no = "delivery_no"
    else:
        default_order = ARRIVAL_ORDER
        lineage_columns = ()
        delivery_no = "0L"
    arrival_expr = (
        f"struct({delivery_no} AS delivery_no, {default_order[0]} AS place) AS arrival"
    )
    if order:
        return clean(
            rows.selectExpr("*", arrival_expr),
            entity,
            order,
            [*carry, *lineage_columns, "arrival"],
        )
    # The struct is not a sort key here, so build it after the shuffle.
    return clean(rows, entity, default_order, [*carry, *lineage_columns, arrival_expr])


def insert_rows(
    lake: Lakehouse,
    entity: Entity,
    rows: DataFrame,
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
    partition_by: Partitions | None = None,
) -> int:
    """Clean raw rows, insert those with new ids, and return the number inserted.

    Existing rows are never updated, so the load is idempotent.
    """

    def write(table: Table, source_df: DataFrame) -> int:
        cleaned_df = to_silver_rows(
            table.possibly_unseen(source_df, entity.key), entity, order, carry
        )
        return table.insert_unseen(
            cleaned_df, [entity.key], False, _DISPLAY_PROPERTIES, partition_by
        )

    return _load_entity(lake, entity, rows, write)


def append_rows(
    lake: Lakehouse, entity: Entity, rows: DataFrame, carry: Sequence[str] = ()
) -> int:
    """Clean raw rows and append them without checking for existing ids."""

    def write(table: Table, source_df: DataFrame) -> int:
        return table.append(
            to_silver_rows(source_df, entity, carry=carry), _DISPLAY_PROPERTIES
        )

    return _load_entity(lake, entity, rows, write)


def upsert_rows(
    lake: Lakehouse, entity: Entity, rows: DataFrame, carry: Sequence[str] = ()
) -> int:
    """Upsert the latest row for each id, regardless of which policy wrote the existing row.

    Only new ids and newer rows are written, so loads are idempotent and can run out of order.
    Return the number of rows written.
    """

    def write(table: Table, source_df: DataFrame) -> int:
        latest_df = to_silver_rows(source_df, entity, ["arrival DESC"], carry)
        if table.exists and "arrival" in table.schema.names:
            latest_df = materialize(latest_df, "load")
            existing_df = table.read_keys(latest_df, entity.key).selectExpr(
                f"{entity.key} AS stored_id", "arrival AS stored_arrival"
            )
            is_stale = F.expr(f"{entity.key} = stored_id AND arrival <= stored_arrival")
            latest_df = latest_df.join(existing_df, is_stale, "left_anti")
        return table.upsert(latest_df, entity.key, "arrival", _DISPLAY_PROPERTIES)

    return _load_entity(lake, entity, rows, write)


def load_all(
    lake: Lakehouse,
    read_raw_rows: Callable[[Entity], DataFrame],
    entities: Sequence[Entity] = ENTITIES,
    policy: WritePolicy = insert_rows,
) -> list[Outcome]:
    """Load entities concurrently, calling ``read_raw_rows`` to get the input for each.

    Each table commits independently. Errors propagate so that gold is never built from a
    partially loaded silver layer.
    """
    lake.create_namespace(SILVER)

    def load(entity: Entity) -> Outcome:
        message = f"{policy(lake, entity, read_raw_rows(entity))} rows written"
        return Outcome(
            SILVER, entity.name, "loaded", _silver_row_count(lake, entity), message
        )

    return map_concurrently(lake.spark, entities, load)


def load_from_bronze(
    lake: Lakehouse,
    entities: Sequence[Entity] = ENTITIES,
    policy: WritePolicy = insert_rows,
) -> list[Outcome]:
    """Load bronze tables into silver, skipping entities that have no bronze table."""
    bronze_tables = {entity: lake.table(BRONZE, entity.raw_name) for entity in entities}
    available_entities = [entity for entity in entities if bronze_tables[entity].exists]
    skipped = [
        Outcome(
            SILVER,
            entity.name,
            "skipped",
            _silver_row_count(lake, entity),
            "There is no bronze table",
        )
        for entity in entities
        if entity not in available_entities
    ]
    return (
        load_all(
            lake,
            lambda entity: bronze_tables[entity].read(),
            available_entities,
            policy,
        )
        + skipped
    )


def load_with_reconciliation(lake: Lakehouse) -> DataFrame:
    """Run ``load_from_bronze`` and return a row count reconciliation for each table.

    ``rows_read`` equals ``null_id_rows + duplicate_rows + already_stored + inserted``.
    """
    counts_before = {
        entity.name: _silver_row_count(lake, entity) or 0 for entity in ENTITIES
    }
    load_counts = [
        (
            outcome.table_name,
            outcome.row_count - counts_before[outcome.table_name],
            outcome.row_count,
        )
        for outcome in load_from_bronze(lake)
        if outcome.status == "loaded"
    ]
    counts_df = create_inline_df(
        lake.spark, load_counts, "table_name string, inserted bigint, row_count bigint"
    )
    return (
        counts_df.join(_bronze_id_counts(lake), "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "rows_read",
            "rows_read - with_id AS null_id_rows",
            "with_id - ids AS duplicate_rows",
            "ids - inserted AS already_stored",
            "inserted",
            "row_count",
        )
    )


def load_delivery(
    lake: Lakehouse, delivery: Delivery, order: Sequence[str] = LINE_ORDER
) -> list[Outcome]:
    """Insert a delivery's new ids directly into silver, with each row's source file and line."""
    delivery = delivery.parsed_once()
    insert = partial(insert_rows, order=order)
    drift, _, outcomes = run_concurrently(
        lake.spark,
        delivery.drift,
        partial(quarantine_malformed_lines, lake, delivery),
        partial(load_all, lake, delivery.rows, delivery.entities, insert),
    )
    return [
        outcome._replace(
            message="; ".join(filter(None, [outcome.message, drift[entity]]))
        )
        for entity, outcome in zip(delivery.entities, outcomes, strict=True)
    ]


def load_valid_files(lake: Lakehouse, delivery: Delivery) -> DataFrame:
    """Load only valid files. Any invalid row or unknown column rejects the entire file.

    Return each file's ``status``, ``data_lines`` and ``inserted`` count. Files are validated
    independently, so one set-based load in file order is equivalent to loading them sequentially.
    """
    delivery = delivery.parsed_once()
    validation_df = materialize(file_verdicts(delivery), "verdicts")
    valid_files_df = validation_df.filter("status = 'committed'").select("file_path")

    def load(entity: Entity) -> DataFrame:
        table = lake.table(SILVER, entity.name)
        previous_version = table.version
        rows = exclude_erased_students(
            lake, join_dimension(delivery.rows(entity), valid_files_df, "file_path")
        )
        table.insert_unseen(
            to_silver_rows(rows, entity, FILE_ORDER),
            [entity.key],
            notes=_DISPLAY_PROPERTIES,
        )
        return table.read_added(previous_version).select("file_path")

    inserted_df = union_by_name(
        [
            valid_files_df.limit(0),
            *map_concurrently(lake.spark, delivery.entities, load),
        ]
    )
    counts_df = summarize(inserted_df, "file_path", added="count(*)")
    return validation_df.join(counts_df, "file_path", "left").selectExpr(
        "file_path", "status", "data_lines", "coalesce(added, 0) AS inserted"
    )


def _bronze_id_counts(lake: Lakehouse) -> DataFrame:
    id_dfs = [create_inline_df(lake.spark, [], "table_name string, id bigint")]
    for entity in ENTITIES:
        if (table := lake.table(BRONZE, entity.raw_name)).exists:
            rows = table.read()
            id_dfs.append(
                rows.selectExpr(*labels(table_name=entity.name), f"{entity.key} AS id")
            )
    return summarize(
        build_id_bitmaps(union_by_name(id_dfs), "id", "table_name"),
        "table_name",
        rows_read="sum(row_count)",
        with_id="sum(IF(word IS NULL, 0L, row_count))",
        ids="sum(bit_count(bits))",
    )


def _load_entity(
    lake: Lakehouse,
    entity: Entity,
    rows: DataFrame,
    write: Callable[[Table, DataFrame], int],
) -> int:
    """Exclude erased students, write the remaining rows, and quarantine those with null ids."""
    source_df = exclude_erased_students(lake, rows)
    rows_written, _ = run_concurrently(
        lake.spark,
        partial(write, lake.table(SILVER, entity.name), source_df),
        partial(quarantine_null_ids, lake, entity, source_df),
    )
    return rows_written


def _silver_row_count(lake: Lakehouse, entity: Entity) -> int | None:
    return lake.table(SILVER, entity.name).row_count()
