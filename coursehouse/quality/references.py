"""Referential integrity checks. Inner joins in the gold layer silently drop orphaned rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coursehouse.entities import Entity
from coursehouse.functions.literals import labels, literal
from coursehouse.operators.cleaning import deduplicate_by_id
from coursehouse.operators.frames import union_by_name
from coursehouse.operators.joins import join_dimension


def broken_references(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per foreign key that is ``null``, ``unknown``, or ``late`` by ``days_late``.

    Only rows retained in silver are checked, each using its own ``extract_date``.
    """
    deduped_dfs = {
        entity: deduplicate_by_id(df, entity) for entity, df in raw_dfs.items()
    }
    return union_by_name(
        _check_entity_references(entity, deduped_dfs)
        for entity in deduped_dfs
        if entity.references
    )


def _check_entity_references(
    entity: Entity, deduped_dfs: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Check all of an entity's foreign keys in a single pass over its rows."""
    child_df = deduped_dfs[entity]
    stack_args = []
    for parent in entity.references:
        arrival_column = f"{parent.name}_arrived"
        parent_df = deduped_dfs[parent].selectExpr(
            parent.key, f"extract_date AS {arrival_column}"
        )
        child_df = join_dimension(child_df, parent_df, parent.key, "left")
        stack_args.append(
            f"{literal(parent.key)}, {parent.key}, datediff({arrival_column}, extract_date)"
        )
    return (
        child_df.selectExpr(
            f"{entity.key} AS row_id",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, ref_id, delay)",
        )
        .filter("delay IS NULL OR delay > 0")
        .selectExpr(
            *labels(entity=entity.name),
            "row_id",
            "column_name",
            "ref_id",
            """CASE
                WHEN ref_id IS NULL THEN 'null'
                WHEN delay IS NULL THEN 'unknown'
                ELSE 'late'
            END AS problem""",
            "delay AS days_late",
        )
    )
