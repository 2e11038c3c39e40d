"""Silver-layer cleaning: drop rows with null ids, deduplicate by id and apply defaults."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from coursehouse.entities import Entity
from coursehouse.functions.missing import default_if_missing, null_if_missing
from coursehouse.operators.dedup import keep_first

ARRIVAL_ORDER = ("src_seq",)


def deduplicate_by_id(
    df: DataFrame, entity: Entity, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row for each non-null id, with its values unchanged."""
    return keep_first(df.filter(f"{entity.key} IS NOT NULL"), entity.key, order)


def missing_as_null(
    df: DataFrame, entity: Entity, passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Select the declared columns, normalizing missing values to null, and ``passthrough_cols``."""
    exprs = [
        f"{null_if_missing(name, data_type)} AS {name}"
        for name, data_type in entity.types.items()
    ]
    return df.selectExpr(*exprs, *passthrough_cols)


def with_defaults(
    df: DataFrame, entity: Entity, passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Select the declared columns with defaults applied, and ``passthrough_cols``.

    Missing values become null in declared columns that have no default.
    """
    exprs = [
        f"{default_if_missing(name, data_type, entity.defaults.get(name))} AS {name}"
        for name, data_type in entity.types.items()
    ]
    return df.selectExpr(*exprs, *passthrough_cols)


def clean(
    df: DataFrame,
    entity: Entity,
    order: Sequence[str] = ARRIVAL_ORDER,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Transform raw rows into silver rows.

    ``order`` determines which row is kept for each id. ``passthrough_cols`` lists undeclared
    columns to keep, such as the source file.
    """
    return with_defaults(deduplicate_by_id(df, entity, order), entity, passthrough_cols)
