"""Per-table job outcomes and error handling."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coursehouse.operators.frames import create_inline_df

FAILED = "failed"

_log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """One table's job result. ``row_count`` is its final size, ``None`` if missing or uncounted."""

    layer: str
    table_name: str
    status: str
    row_count: int | None
    message: str | None = None

    def __str__(self) -> str:
        count_text = "" if self.row_count is None else f"{self.row_count:,} rows"
        line = f"{self.layer:<11}{self.table_name:<36}{self.status:<12}{count_text:>18}"
        return f"{line}  {self.message or ''}".rstrip()


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    schema = "layer string, table_name string, status string, row_count bigint, message string"
    return create_inline_df(spark, outcomes, schema)


def require_success(outcomes: Sequence[Outcome]) -> None:
    """Log every table's outcome, and raise if any of them failed."""
    for outcome in outcomes:
        _log.info("%s", outcome)
    if failures := [str(outcome) for outcome in outcomes if outcome.status == FAILED]:
        raise RuntimeError("\n".join(failures))


def run_table_task(
    task: Callable[[], Outcome],
    layer: str,
    table_name: str,
    previous_row_count: int | None = None,
) -> Outcome:
    """Run one table's task, returning errors as a failed outcome so other tables can continue."""
    try:
        return task()
    except Exception as error:
        message = " ".join(
            [f"{type(error).__name__}:", *str(error).strip().splitlines()[:2]]
        )
        _log.error("%s table %s failed. %s", layer, table_name, message)
        _log.debug("Details of the failure", exc_info=error)
        return Outcome(layer, table_name, FAILED, previous_row_count, message)
