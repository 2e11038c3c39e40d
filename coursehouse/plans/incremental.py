"""Incrementally maintain gold summaries from new silver rows.

A summary is committed together with the last processed version of each source. Every silver
row is therefore processed exactly once, whether the update follows one load or many, is
retried, or runs after a crash between the load and the summary update.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame

from coursehouse.entities import Entity
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.storage.lakehouse import GOLD, SILVER, STATE, Lakehouse
from coursehouse.storage.tables import Table
from coursehouse.workspace import materialize

Contribution = Callable[[DataFrame], DataFrame]

_SOURCE_OFFSETS_KEY = "read_up_to"


class IncrementalSummary(ABC):
    """A gold table of mergeable aggregates with one row per ``key``.

    ``measures`` maps each stored column to its merge function and data type. ``derived``
    columns are computed from the measures. Reads return the ``shown`` columns of rows matching
    ``condition``; other rows stay hidden until their late-arriving student or course is loaded.
    """

    name: ClassVar[str]
    key: ClassVar[str]
    key_type: ClassVar[str]
    measures: ClassVar[Mapping[str, tuple[str, str]]]
    derived: ClassVar[Mapping[str, str]] = {}
    shown: ClassVar[Sequence[str] | None] = None
    condition: ClassVar[str] = "true"

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    @abstractmethod
    def feeds(self) -> Mapping[Table, Contribution]:
        """Map each source to a transform from its new rows to the key and a subset of measures."""

    def catalogs(self) -> Sequence[Table]:
        """Return the lookup tables used by the transforms. Any change triggers a full rebuild."""
        return ()

    def silver(self, entity: Entity) -> Table:
        return self.lake.table(SILVER, entity.name)

    def update(self) -> int:
        """Merge new source rows, upserting only the affected keys, and return the key count."""
        table = self.lake.table(GOLD, self.name)
        transforms = self.feeds()
        offsets = _SourceOffsets(table, list(transforms), self.catalogs())
        if offsets.is_current:
            return 0
        changes_df = self._merged(
            [transforms[source](df) for source, df in offsets.unread()]
        )
        if not offsets.continues:
            metadata = {
                **offsets.notes,
                "shown": self._shown(),
                "condition": self.condition,
            }
            return table.replace(self._finished(changes_df, table), metadata)
        changes_df = materialize(changes_df, "changes")
        existing_df = table.read_keys(changes_df, self.key).selectExpr(
            self.key, *self.measures
        )
        merged_df = self._finished(self._merged([changes_df, existing_df]), table)
        return table.upsert(merged_df, self.key, "revision", offsets.notes)

    def read(self) -> DataFrame:
        """Return the summary as of its last update."""
        table = self.lake.table(GOLD, self.name)
        if table.exists:
            return table.read_shown()
        return self._finished(self._merged([]), table).select(*self._shown())

    def _shown(self) -> list[str]:
        return [self.key, *(self.shown or self.measures)]

    def _merged(self, partial_dfs: Sequence[DataFrame]) -> DataFrame:
        measures_ddl = ", ".join(
            f"{name} {dtype}" for name, (_, dtype) in self.measures.items()
        )
        empty_df = create_inline_df(
            self.lake.spark, [], f"{self.key} {self.key_type}, {measures_ddl}"
        )
        agg_exprs = {
            name: f"{agg_func}({name})" for name, (agg_func, _) in self.measures.items()
        }
        return summarize(
            union_by_name([empty_df, *partial_dfs], fill_gaps=True),
            self.key,
            **agg_exprs,
        )

    def _finished(self, aggregated_df: DataFrame, table: Table) -> DataFrame:
        derived_exprs = [f"{sql} AS {name}" for name, sql in self.derived.items()]
        return aggregated_df.selectExpr(
            "*", *derived_exprs, f"{table.version + 1} AS revision"
        )


def update_distinct_table(
    lake: Lakehouse, table_name: str, source: Table, transform: Contribution
) -> Table:
    """Update and return a state table of the distinct rows ``transform`` derives from ``source``.

    Each combination is inserted once, so a summary can compute a distinct count as a simple sum.
    """
    table = lake.table(STATE, table_name)
    offsets = _SourceOffsets(table, [source])
    for _, df in offsets.unread():
        distinct_df = transform(df).distinct()
        if offsets.continues:
            table.insert_unseen(
                distinct_df, distinct_df.columns, nulls_match=True, notes=offsets.notes
            )
        else:
            table.replace(distinct_df, offsets.notes)
    if not source.exists:
        table.drop()
    return table


class _SourceOffsets:
    """Source versions already processed by ``target``. A rewritten source forces a full rebuild."""

    def __init__(
        self,
        target: Table,
        sources: Sequence[Table],
        lookup_tables: Sequence[Table] = (),
    ):
        self._done = committed_offsets = target.notes.get(_SOURCE_OFFSETS_KEY, {})
        self._sources = sources
        self.notes = {
            _SOURCE_OFFSETS_KEY: {
                table.name: table.version for table in (*sources, *lookup_tables)
            }
        }
        self.is_current = committed_offsets == self.notes[_SOURCE_OFFSETS_KEY]
        self.continues = (
            committed_offsets.keys() == self.notes[_SOURCE_OFFSETS_KEY].keys()
            and all(
                source.only_grew(committed_offsets[source.name]) for source in sources
            )
            and all(
                lookup.version == committed_offsets[lookup.name]
                for lookup in lookup_tables
            )
        )

    def unread(self) -> list[tuple[Table, DataFrame]]:
        """Return each changed source with its new rows, or every source in full on a rebuild."""
        sources = [source for source in self._sources if source.exists]
        if not self.continues:
            return [(source, source.read()) for source in sources]
        return [
            (source, source.read_added(self._done[source.name]))
            for source in sources
            if source.version > self._done[source.name]
        ]
