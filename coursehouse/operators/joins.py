"""Joins for skewed fact tables and for small changes to large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with unique keys.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution splits
    the hot key across tasks, but only if both sides come directly from a shuffle. A dimension that
    was just deduplicated is already partitioned by its key, which would disable this skew join
    optimization. Null-safe equality partitions differently, so both sides are shuffled and the
    optimization always applies. A null key matches only if the dimension has one.
    """
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = facts.join(dimension.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join keys occur in ``right``."""
    return _filter_by_keys(left, right, keys, nulls_match, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join keys don't occur in ``right``."""
    return _filter_by_keys(left, right, keys, nulls_match, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool, how: str
) -> DataFrame:
    equality_op = "<=>" if nulls_match else "="
    right_keys = right.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    condition = " AND ".join(f"{key} {equality_op} _other_{key}" for key in keys)
    return left.join(right_keys, F.expr(condition), how)
