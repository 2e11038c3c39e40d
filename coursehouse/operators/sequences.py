"""Distributed row ordering and numbering that avoids windows over unbounded partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.workspace import materialize

ROWS_PER_RUN = 1_000


def slots_to_positions(
    df: DataFrame, partition_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Replace ``_slot`` with a global 1-based row number, ordered by ``partition_cols``.

    ``_slot`` must be consecutive within each group, as ``monotonically_increasing_id`` is
    within a partition or file split. The cumulative sum for the offsets then runs over one
    row per partition or split rather than over every input row.
    """
    window_spec = f"ORDER BY {', '.join(partition_cols)} ROWS UNBOUNDED PRECEDING"
    offsets = (
        df.groupBy(*partition_cols)
        .agg(F.expr("count(*) AS _size"), F.expr("min(_slot) AS _first"))
        .selectExpr(
            *partition_cols,
            f"sum(_size) OVER ({window_spec}) - _size - _first + 1 AS _offset",
        )
    )
    joined_df = df.join(materialize(offsets, "offsets"), list(partition_cols))
    return joined_df.withColumn(output_col, F.expr("_slot + _offset")).drop(
        "_slot", "_offset"
    )


def with_position(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order``, which must be a unique key.

    Range partitioning uses all of the sort columns, so a skewed leading value is spread
    across as many tasks as needed. The sorted rows are materialized before numbering
    because recomputing the sort could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _slot"
    )
    return slots_to_positions(
        materialize(indexed_df, "sorted"), ["_range"], output_col
    ).drop("_range")


def with_previous(
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in the global ``order``.

    Applies ``lag`` within buckets of ``rows_per_run`` rows. The last row of each bucket is
    duplicated into the next one so that ``lag`` works across bucket boundaries.
    """
    bucket_expr = f"(_position - 1) DIV {rows_per_run}"
    bucketed_df = with_position(df, order, "_position").selectExpr(
        "*",
        f"explode(array_distinct(array({bucket_expr}, _position DIV {rows_per_run}))) AS _run",
    )
    lag_exprs = [
        f"lag({column}) OVER (PARTITION BY _run ORDER BY _position) AS previous_{column}"
        for column in columns
    ]
    return (
        bucketed_df.selectExpr("*", *lag_exprs)
        .filter(f"_run = {bucket_expr}")
        .drop("_run", "_position")
    )


def expand_ranges(
    df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Explode each inclusive ``start_col`` to ``end_col`` integer range into ``output_col``.

    Long ranges are split into chunks and repartitioned before exploding to avoid skew.
    """
    chunks_df = df.selectExpr(
        "*", f"explode(sequence({start_col}, {end_col}, {rows_per_run}L)) AS _start"
    )
    sequence_expr = f"sequence(_start, least({end_col}, _start + {rows_per_run - 1}))"
    exploded_df = chunks_df.repartition(*chunks_df.columns).selectExpr(
        "*", f"explode({sequence_expr}) AS {output_col}"
    )
    return exploded_df.drop(start_col, end_col, "_start")
