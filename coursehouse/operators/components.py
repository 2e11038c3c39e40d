"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.workspace import materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a root is its component's minimum node.

    ``edges`` must hold distinct ``(low, high)`` rows with ``low < high``. The number of iterations
    is logarithmic in the longest path, and the number of edges never grows.
    """
    edges, metrics = _materialize_edges(edges)
    previous_metrics = None
    # A step can only merge edges or lower their endpoints, so unchanged metrics imply convergence.
    while metrics["links"] and metrics != previous_metrics:
        previous_metrics = metrics
        edges, metrics = _materialize_edges(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    endpoint_sum_sql = "sum(CAST(low AS decimal(20,0)) + high)"
    return materialize_with_metrics(
        edges, "links", links="count(*)", ends=endpoint_sum_sql
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summarize(edges, "high", lowest="min(low)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "coalesce(lowest, low) AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "lowest AS low", "IF(low = lowest, high, low) AS high"
    ).distinct()
