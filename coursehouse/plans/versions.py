"""SCD Type 2 history and point-in-time lookups for the row versions that silver discards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.concurrency import run_concurrently
from coursehouse.entities import COURSES, STUDENTS, Entity
from coursehouse.operators.as_of import with_value_as_of
from coursehouse.operators.cleaning import with_defaults
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.sequences import with_position, with_previous
from coursehouse.plans.erased import exclude_erased_students
from coursehouse.plans.outcomes import Outcome
from coursehouse.plans.quarantine import quarantine_null_ids
from coursehouse.storage.lakehouse import SILVER, STATE, Lakehouse
from coursehouse.storage.tables import Table
from coursehouse.workspace import materialize

_DELIVERY_ORDER = ["extract_date", "src_seq"]


def history_table(lake: Lakehouse, entity: Entity) -> Table:
    return lake.table(SILVER, f"{entity.name}_history")


def merge_versions(lake: Lakehouse, entity: Entity, raw_df: DataFrame) -> Outcome:
    """Merge raw rows into the entity's SCD Type 2 history table.

    A row starts a new version if, with defaults applied, it differs from the id's previous row.
    ``valid_to`` is exclusive, and null for the current version. Only the ids in ``raw_df`` are
    recomputed, from all rows ever received for them, so loads can be replayed or arrive late.
    """
    raw_df, key = exclude_erased_students(lake, raw_df), entity.key
    received = lake.table(STATE, f"{entity.name}_received")
    history = history_table(lake, entity)
    cleaned_df = with_defaults(
        raw_df.filter(f"{key} IS NOT NULL"), entity, _DELIVERY_ORDER
    ).distinct()
    run_concurrently(
        lake.spark,
        lambda: received.insert_unseen(
            cleaned_df, [key, *_DELIVERY_ORDER], nulls_match=True
        ),
        lambda: quarantine_null_ids(lake, entity, raw_df),
    )
    versions_df = _build_versions(received.read_keys(cleaned_df, key), entity)
    updates_df = versions_df.selectExpr("*", f"{history.version + 1} AS revision")
    rows_written = history.upsert(
        updates_df, f"{key}, version_no", "revision", {"shown": versions_df.columns}
    )
    return Outcome(
        SILVER, history.name, "updated", None, f"{rows_written} rows written"
    )


def _build_versions(df: DataFrame, entity: Entity) -> DataFrame:
    """Build versions using a distributed sort, so a skewed id does not overload one task."""
    key = entity.key
    order = [entity.key, *_DELIVERY_ORDER]
    content_df = df.selectExpr(
        *order, f"struct({', '.join(entity.columns)}) AS content"
    )
    changes_df = with_previous(content_df, order, ["content"]).filter(
        "NOT content <=> previous_content"
    )
    starts_df = with_position(
        materialize(changes_df.drop("previous_content"), "changes"), order
    )
    offsets_df = summarize(starts_df, key, first="min(position)")
    ends_df = starts_df.selectExpr(
        key, "position - 1 AS position", "extract_date AS valid_to"
    )
    return join_dimension(
        starts_df.join(ends_df, [key, "position"], "left"), offsets_df, key
    ).selectExpr(
        *(key, "int(position - first + 1) AS version_no"),
        *(f"content.{column}" for column in entity.columns[1:]),
        *("extract_date AS valid_from", "valid_to"),
    )


def terms_at_enrollment(
    enrollments_df: DataFrame, raw_students_df: DataFrame, raw_courses_df: DataFrame
) -> DataFrame:
    """Add the subscription type and list price as of the enrollment date to silver enrollments."""
    enriched_df = enrollments_df.select(
        "enrollment_id", "student_id", "course_id", "enrollment_date"
    )
    for entity, raw_df, value_column, match_column in (
        (STUDENTS, raw_students_df, "subscription_type", "student_match"),
        (COURSES, raw_courses_df, "price", "course_match"),
    ):
        versions_df = with_defaults(raw_df, entity, _DELIVERY_ORDER)
        enriched_df = with_value_as_of(
            enriched_df,
            versions_df,
            entity.key,
            "enrollment_date",
            value_column,
            match_column,
        )
    return enriched_df
