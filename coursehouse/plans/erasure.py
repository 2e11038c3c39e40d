"""Process student erasure requests across the lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.entities import STUDENTS
from coursehouse.plans import gold, summaries
from coursehouse.plans.erased import ERASED_STUDENTS, exclude_erased_students
from coursehouse.plans.outcomes import Outcome
from coursehouse.storage.lakehouse import GOLD, NAMESPACES, STATE, Lakehouse
from coursehouse.storage.tables import Table


def erase_students(lake: Lakehouse, requests: DataFrame) -> list[Outcome]:
    """Delete every stored row whose ``student_id`` is in ``requests`` and recompute gold.

    The IDs are added to the suppression list first, so later loads exclude them and a rerun
    completes an interrupted job. Reports without that column are rebuilt, even build-once ones.

    Superseded files are deleted only if this run wrote them. The library never deletes files from
    earlier runs: each outcome reports how many folders remain, and erasure is complete only once a
    retention job has removed the table's ``unused_folders``. Malformed lines are retained because
    they have no parseable ID.
    """
    student_ids = (
        requests.selectExpr(f"bigint({STUDENTS.key}) AS {STUDENTS.key}")
        .dropna()
        .distinct()
    )
    suppression_table = lake.table(STATE, ERASED_STUDENTS)
    suppression_table.insert_unseen(student_ids, [STUDENTS.key])
    tables = [
        (namespace, table)
        for namespace in NAMESPACES
        for table in lake.tables(namespace)
    ]
    pii_tables = [
        (namespace, table)
        for namespace, table in tables
        if STUDENTS.key in table.schema.names
        and table.folder != suppression_table.folder
    ]

    def erase_from_table(namespace: str, table: Table) -> Outcome:
        has_matches = not table.read_keys(
            suppression_table.read(), STUDENTS.key, superseded=True
        ).isEmpty()
        if has_matches:
            table.rewrite(exclude_erased_students(lake, table.read()))
        pending_folder_count = table.remove_own_unused()
        message = (
            f"{pending_folder_count} folders of earlier runs await removal"
            if pending_folder_count
            else None
        )
        status = "erased" if has_matches else "kept"
        return Outcome(namespace, table.name, status, table.row_count(), message)

    outcomes = map_concurrently(
        lake.spark, pii_tables, lambda entry: erase_from_table(*entry)
    )
    aggregate_names = [
        t.name
        for layer, t in tables
        if layer == GOLD and STUDENTS.key not in t.schema.names
    ]
    summary_classes = [
        summary_cls
        for summary_cls in summaries.SUMMARIES
        if summary_cls.name in aggregate_names
    ]
    return [
        *outcomes,
        *gold.rebuild_tables(lake, aggregate_names),
        *summaries.update_summaries(lake, summary_classes),
    ]
