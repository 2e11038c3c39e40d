"""Quarantine rejected records so that none are silently dropped. Writes are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.entities import Entity
from coursehouse.operators.cleaning import missing_as_null
from coursehouse.operators.frames import summarize
from coursehouse.sources.deliveries import Delivery
from coursehouse.storage.lakehouse import QUARANTINE, Lakehouse

MALFORMED_LINES = "malformed_lines"

# Line number relative to the header. Unlike ``line_id``, it is independent of a run's other files.
_LINE_NO = "line_id - header_line_id + 1 AS line_no"

_EXTRACT_ORIGIN = ("src_seq", "string(NULL) AS file_path", "bigint(NULL) AS line_no")
_DELIVERY_ORIGIN = ("bigint(NULL) AS src_seq", "file_path", _LINE_NO)


def quarantine_null_ids(lake: Lakehouse, entity: Entity, rows: DataFrame) -> int:
    """Quarantine rows with a null ID, storing duplicates once with their count in ``copies``."""
    lineage_exprs = _DELIVERY_ORIGIN if "line_id" in rows.columns else _EXTRACT_ORIGIN
    rejected_df = missing_as_null(
        rows.filter(f"{entity.key} IS NULL"), entity, lineage_exprs
    )
    key_cols = rejected_df.columns
    deduplicated_df = summarize(rejected_df, *key_cols, copies="count(*)")
    return lake.table(QUARANTINE, entity.name).insert_unseen(
        deduplicated_df, key_cols, nulls_match=True
    )


def quarantine_malformed_lines(lake: Lakehouse, delivery: Delivery) -> int:
    """Quarantine the delivery's malformed lines with their file path, line number and defect."""
    malformed_df = delivery.malformed_lines().selectExpr(
        "entity", "file_path", "line_id", _LINE_NO, "defect", "line_text"
    )
    table = lake.table(QUARANTINE, MALFORMED_LINES)
    return table.insert_unseen(malformed_df, ["file_path", "line_no", "line_text"])
