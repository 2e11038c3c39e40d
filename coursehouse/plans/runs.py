"""Pipelines that span multiple layers. Each is safe to rerun after a failure at any point."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from coursehouse.entities import ENTITIES, Entity
from coursehouse.plans import bronze, gold, silver
from coursehouse.plans.export import REPORT_PACK, export_tables
from coursehouse.plans.outcomes import Outcome
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.history import read_history
from coursehouse.storage.lakehouse import Lakehouse


def load_history(
    lake: Lakehouse, folder: str, entities: Sequence[Entity] = ENTITIES
) -> list[Outcome]:
    """Backfill silver from the archive of past deliveries."""
    return silver.load_all(lake, partial(read_history, lake.spark, folder), entities)


def run_all(lake: Lakehouse, source: str | Delivery) -> list[Outcome]:
    """Load bronze and silver from an extract folder or a delivery, then build the student marts."""
    return [
        *_load_bronze(lake, source),
        *silver.load_from_bronze(lake),
        *gold.build_student_marts(lake),
    ]


def ingest(
    lake: Lakehouse,
    source: str | Delivery,
    policy: silver.WritePolicy = silver.insert_rows,
) -> list[Outcome]:
    """Load extracts or a delivery into bronze, then promote the loaded entities to silver."""
    outcomes = _load_bronze(lake, source)
    loaded_tables = {
        outcome.table_name for outcome in outcomes if outcome.status == "loaded"
    }
    entities = [entity for entity in ENTITIES if entity.raw_name in loaded_tables]
    return outcomes + silver.load_from_bronze(lake, entities, policy)


def run_delivery(
    lake: Lakehouse, delivery: Delivery, export_folder: str
) -> list[Outcome]:
    """Run the recurring pipeline: ingest a delivery, then refresh and export gold."""
    return [
        *ingest(lake, delivery),
        *gold.refresh(lake),
        *export_tables(lake, export_folder),
    ]


def run_report_pack(lake: Lakehouse, export_folder: str) -> list[Outcome]:
    """Rebuild the ten report pack tables from silver and export them."""
    reports = gold.REPORTING_TABLES | gold.REFRESHED_TABLES | gold.SUPPLEMENTARY_TABLES
    return [
        *gold.refresh(lake, {name: reports[name] for name in REPORT_PACK}),
        *export_tables(lake, export_folder, REPORT_PACK),
    ]


def _load_bronze(lake: Lakehouse, source: str | Delivery) -> list[Outcome]:
    loader = (
        bronze.load_delivery if isinstance(source, Delivery) else bronze.load_extracts
    )
    return loader(lake, source)
