"""Test PageRank shuffle volume when the scores are too large to broadcast."""

from __future__ import annotations

import pytest

from coursehouse.operators.pagerank import pagerank
from tests.helpers import records_shuffled, settings

MANY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_shuffle_volume_stays_bounded_with_many_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    num_nodes, scores = 200, []
    nodes = spark.range(num_nodes).toDF("node")
    edges = spark.range(num_nodes**2).selectExpr(
        f"id DIV {num_nodes} AS source", f"id % {num_nodes} AS target", "1L AS weight"
    )

    def run_pagerank() -> None:
        scores.extend(row.score for row in pagerank(nodes, edges).collect())

    with settings(spark, MANY_PARTITIONS):
        # Edges are shuffled twice: to join with their source's total weight, then to repartition.
        assert records_shuffled(spark, run_pagerank, tmp_path) < 2.5 * num_nodes**2
    assert scores == pytest.approx([1 / num_nodes] * num_nodes)
