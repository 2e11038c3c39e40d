"""Deduplicate rows by key.

Spark plans a filter on ``row_number() = 1`` as a group limit on both sides of the shuffle,
so each task emits at most one row per key, however often that key repeats. Aggregating with
``min_by`` does too, but it shuffles 50% more bytes when applied per column, and prevents column
pruning when applied to a struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def row_number_by_key(key: str, order: Sequence[str]) -> str:
    """Return SQL for a 1-based row number, partitioned by ``key`` and sorted by ``order``.

    Null is treated as a valid key. Nulls sort last.
    """
    order_by_sql = ", ".join(f"{term} NULLS LAST" for term in order)
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by_sql})"


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, as ranked by ``row_number_by_key``."""
    ranked = df.selectExpr("*", f"{row_number_by_key(key, order)} AS _place")
    return ranked.filter("_place = 1").drop("_place")
