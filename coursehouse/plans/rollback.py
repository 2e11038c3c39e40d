"""Roll back delivered files that have already been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.entities import ENTITIES, Entity
from coursehouse.functions.literals import labels
from coursehouse.operators.frames import create_inline_df, union_by_name
from coursehouse.operators.joins import semi_join, anti_join
from coursehouse.plans import gold
from coursehouse.plans.erased import exclude_erased_students
from coursehouse.plans.outcomes import Outcome
from coursehouse.plans.silver import to_silver_rows
from coursehouse.sources.deliveries import Delivery
from coursehouse.storage.lakehouse import QUARANTINE, SILVER, STATE, Lakehouse
from coursehouse.workspace import materialize

WITHDRAWN_FILES = "withdrawn_files"
WITHDRAWN_ROWS = "withdrawn_rows"

_WITHDRAWN_ROWS_SCHEMA = (
    "entity string, row_id bigint, withdrawn_file string, withdrawn_line_id bigint, "
    "outcome string, new_line_id bigint"
)


def withdraw_files(
    lake: Lakehouse, files: DataFrame, delivery: Delivery
) -> list[Outcome]:
    """Roll back ``files`` from the first-load-wins silver tables and the refreshed gold tables.

    ``files`` has a ``file_path`` column, and ``delivery`` must contain every file loaded since the
    earliest of them. Each withdrawn row is replaced by the first line with the same ID in a file
    that was never withdrawn, if any. Removed rows are recorded in ``quarantine.withdrawn_rows``
    before silver is modified, so the job is idempotent and a rerun completes an interrupted one.
    """
    state_table = lake.table(STATE, WITHDRAWN_FILES)
    state_table.insert_unseen(
        files.select("file_path").dropna().distinct(), ["file_path"]
    )
    withdrawn_files, delivery = state_table.read(), delivery.parsed_once()
    tables = {entity: lake.table(SILVER, entity.name) for entity in ENTITIES}
    entities = [
        entity
        for entity, table in tables.items()
        if table.exists and "file_path" in table.schema.names
    ]

    def get_withdrawn_rows(entity: Entity) -> DataFrame:
        return semi_join(tables[entity].read(), withdrawn_files, ["file_path"])

    def find_replacements(entity: Entity) -> DataFrame:
        remaining_df = anti_join(delivery.rows(entity), withdrawn_files, ["file_path"])
        candidates_df = semi_join(
            exclude_erased_students(lake, remaining_df),
            get_withdrawn_rows(entity),
            [entity.key],
        )
        return materialize(to_silver_rows(candidates_df, entity), "successors")

    replacements = dict(
        zip(
            entities,
            map_concurrently(lake.spark, entities, find_replacements),
            strict=True,
        )
    )
    changes = [
        _build_rollback_changes(
            entity, get_withdrawn_rows(entity), replacements[entity]
        )
        for entity in entities
    ]
    lake.table(QUARANTINE, WITHDRAWN_ROWS).insert_unseen(
        union_by_name(
            [create_inline_df(lake.spark, [], _WITHDRAWN_ROWS_SCHEMA), *changes]
        ),
        ["entity", "row_id", "withdrawn_file"],
    )

    def restore_table(entity: Entity) -> Outcome:
        def replace_withdrawn_rows(df: DataFrame) -> DataFrame:
            retained_df = anti_join(df, withdrawn_files, ["file_path"])
            return union_by_name([retained_df, replacements[entity]], fill_gaps=True)

        table = tables[entity]
        changed = table.amend(
            lambda df: semi_join(df, withdrawn_files, ["file_path"]),
            replace_withdrawn_rows,
        )
        return Outcome(
            SILVER, entity.name, "restored" if changed else "kept", table.row_count()
        )

    return [*map_concurrently(lake.spark, entities, restore_table), *gold.refresh(lake)]


def _build_rollback_changes(
    entity: Entity, withdrawn_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    new_line_ids = replacements_df.selectExpr(entity.key, "line_id AS new_line_id")
    return withdrawn_df.join(new_line_ids, entity.key, "left").selectExpr(
        *labels(entity=entity.name),
        f"{entity.key} AS row_id",
        "file_path AS withdrawn_file",
        "line_id AS withdrawn_line_id",
        "IF(new_line_id IS NULL, 'removed', 'replaced') AS outcome",
        "new_line_id",
    )
