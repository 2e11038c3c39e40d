"""Compare two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import union_by_name, summarize


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, with both versions as structs.

    Both DataFrames must have the same columns and one row per key. Null is treated as a valid key.
    """
    values_sql = (
        f"struct({', '.join(column for column in after.columns if column != key)})"
    )
    versions = union_by_name(
        [
            before.selectExpr(key, f"{values_sql} AS old"),
            after.selectExpr(key, f"{values_sql} AS new"),
        ],
        fill_gaps=True,
    )
    return (
        summarize(versions, key, before="max(old)", after="max(new)")
        .filter("NOT before <=> after")
        .selectExpr(
            key,
            """CASE
                WHEN before IS NULL THEN 'added'
                WHEN after IS NULL THEN 'removed'
                ELSE 'changed'
            END AS change""",
            "before",
            "after",
        )
    )
