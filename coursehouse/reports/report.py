"""The ``Report`` class and the decorator used to define gold reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursehouse.operators.frames import sort_by
from coursehouse.sources.silver import Silver

TOP_PLACES = 5


@dataclass(frozen=True)
class Report:
    """A named aggregation of the silver tables. Calling it returns an unsorted DataFrame.

    ``order`` lists the sort columns, with a ``-`` prefix for descending order. It ends with
    the report's key to avoid partition skew when many rows share the same total.
    The sort is applied when a report is displayed or exported, but not when it is stored.
    ``control`` is the column summed as a control total to reconcile copies of the report.
    """

    name: str
    compute: Callable[[Silver], DataFrame]
    control: str
    order: tuple[str, ...] = ()

    def __call__(self, silver: Silver) -> DataFrame:
        return self.compute(silver)

    def in_order(self, silver: Silver) -> DataFrame:
        return sort_by(self.compute(silver), self.order)


def report(control: str, order: tuple[str, ...] = ()) -> Callable[..., Report]:
    """Turn a function of ``Silver`` into a ``Report`` of the same name."""
    return lambda compute: Report(compute.__name__, compute, control, order)
