"""Helpers to union, sort and aggregate DataFrames, and to create small inline ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def union_by_name(dfs: Iterable[DataFrame], fill_gaps: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_gaps``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_gaps), dfs)


def sort_by(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by column names, where ``-name`` is descending. Null sorts as the largest value."""
    sort_exprs = [
        F.desc_nulls_first(term[1:]) if term.startswith("-") else F.asc_nulls_last(term)
        for term in order
    ]
    return rows.orderBy(*sort_exprs) if sort_exprs else rows


def create_inline_df(
    spark: SparkSession,
    rows: Sequence[Sequence[str | float | None]],
    schema: str | StructType,
) -> DataFrame:
    """Create a small or empty DataFrame from an inline table.

    Avoids ``createDataFrame``, which would start Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    sql_args = {}

    def bind_value(value: str | float | None, field: StructField) -> str:
        sql_args[name := f"cell{len(sql_args)}"] = value
        return f"CAST(:{name} AS {field.dataType.simpleString()})"

    row_exprs = [
        ", ".join(map(bind_value, row, struct_type))
        for row in rows or [[None] * len(struct_type)]
    ]
    column_names = ", ".join(f"`{name}`" for name in struct_type.names)
    df = spark.sql(
        f"VALUES ({'), ('.join(row_exprs)}) AS inline_rows({column_names})",
        args=sql_args,
    )
    return df if rows else df.limit(0)


def summarize(rows: DataFrame, *keys: str, **aggregations: str) -> DataFrame:
    """Group by ``keys``, if any, and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive SQL expressions as columns, each evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it, which repeats
    the work and can make the generated code too large for the JVM to compile. Generator output
    is not inlined.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
