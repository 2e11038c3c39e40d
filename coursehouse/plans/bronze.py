"""Bronze layer: the latest input as typed tables, without deduplication or default values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import takewhile

from coursehouse.concurrency import map_concurrently, run_concurrently
from coursehouse.entities import ENTITIES, Entity
from coursehouse.plans.erased import exclude_erased_students
from coursehouse.plans.outcomes import FAILED, Outcome
from coursehouse.plans.quarantine import quarantine_malformed_lines
from coursehouse.sources.csv_files import MalformedRecordError
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.extracts import Extract, absent_entities, extract_path
from coursehouse.storage.lakehouse import BRONZE, DEFAULT, Lakehouse


class MissingExtractError(FileNotFoundError):
    """Raised when extracts are missing. ``entities`` lists the affected entities."""

    def __init__(self, folder: str, entities: Sequence[Entity]):
        paths = ", ".join(extract_path(folder, entity) for entity in entities)
        super().__init__(f"No extract at {paths}")
        self.entities = entities


class MalformedExtractError(ValueError):
    """Raised when a malformed record aborts a load. ``outcomes`` holds each table's result."""

    def __init__(self, cause: MalformedRecordError, outcomes: Sequence[Outcome]):
        super().__init__(str(cause))
        self.record = cause.record
        self.outcomes = outcomes


def load_extracts(lake: Lakehouse, folder: str) -> list[Outcome]:
    """Overwrite each bronze table with its extract, skipping entities that have none.

    A malformed record aborts the load with ``MalformedExtractError``. Tables of the preceding
    entities are overwritten; those of the failing entity and later ones are left unchanged.
    """
    lake.create_namespace(BRONZE)
    return _load_extracts(
        lake, folder, BRONZE, {entity: entity.raw_name for entity in ENTITIES}
    )


def load_extracts_strictly(lake: Lakehouse, folder: str) -> list[Outcome]:
    """Overwrite the six default-namespace entity tables, failing fast if an extract is missing."""
    if missing_entities := absent_entities(lake.spark, folder):
        raise MissingExtractError(folder, missing_entities)
    return _load_extracts(
        lake, folder, DEFAULT, {entity: entity.name for entity in ENTITIES}
    )


def load_delivery(lake: Lakehouse, delivery: Delivery) -> list[Outcome]:
    """Overwrite the bronze table of each delivered entity and quarantine malformed lines.

    An entity with files but no rows gets an empty table; one without files is skipped. Undeclared
    columns are stored as strings in ``extra_fields``. Outcomes report extra and missing columns.
    """
    lake.create_namespace(BRONZE)
    delivery = delivery.parsed_once()

    def load_entity(entity: Entity) -> Outcome:
        table = lake.table(BRONZE, entity.raw_name)
        if entity not in delivery.entities:
            reason = f"No {entity.file_name} was delivered"
            return Outcome(BRONZE, table.name, "skipped", table.row_count(), reason)
        row_count = table.replace(exclude_erased_students(lake, delivery.rows(entity)))
        return Outcome(BRONZE, table.name, "loaded", row_count)

    schema_drift, _, *outcomes = run_concurrently(
        lake.spark,
        delivery.drift,
        partial(quarantine_malformed_lines, lake, delivery),
        *(partial(load_entity, entity) for entity in ENTITIES),
    )
    return [
        outcome._replace(message=schema_drift.get(entity, outcome.message))
        for entity, outcome in zip(ENTITIES, outcomes, strict=True)
    ]


def _load_extracts(
    lake: Lakehouse, folder: str, namespace: str, table_names: Mapping[Entity, str]
) -> list[Outcome]:
    """Validate all extracts concurrently, then load those preceding the first malformed one."""
    missing_entities = absent_entities(lake.spark, folder)
    extracts: dict[Entity, Extract] = {}
    errors: dict[Entity, MalformedRecordError] = {}

    def validate_extract(entity: Entity) -> None:
        try:
            extracts[entity] = Extract(lake.spark, folder, entity)
        except MalformedRecordError as error:
            errors[entity] = error

    map_concurrently(
        lake.spark,
        [entity for entity in table_names if entity not in missing_entities],
        validate_extract,
    )
    entities_before_failure = list(
        takewhile(lambda entity: entity not in errors, table_names)
    )
    failed_entity = next((entity for entity in table_names if entity in errors), None)

    def load_entity(entity: Entity) -> Outcome:
        table = lake.table(namespace, table_names[entity])
        make_outcome = partial(Outcome, namespace, table.name)
        if entity is failed_entity:
            return make_outcome(FAILED, table.row_count(), str(errors[entity]))
        if entity not in entities_before_failure:
            return make_outcome("not_reached", table.row_count())
        if entity in missing_entities:
            reason = f"No extract at {extract_path(folder, entity)}"
            return make_outcome("skipped", table.row_count(), reason)
        row_count = table.replace(
            exclude_erased_students(lake, extracts[entity].rows())
        )
        return make_outcome("loaded", row_count, extracts[entity].drift())

    outcomes = map_concurrently(lake.spark, table_names, load_entity)
    if failed_entity:
        raise MalformedExtractError(errors[failed_entity], outcomes)
    return outcomes
