"""Weighted PageRank by power iteration, run to convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.workspace import materialize_with_metrics

DAMPING = 0.85
TOLERANCE = 1e-8
# A longer lineage costs more in query planning than it saves in checkpoint writes.
STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 200

# Each task pre-aggregates by target node, so a few large tasks shuffle less than many small ones.
TRANSITIONS_PER_TASK = 4_000_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(node, score)`` for ``nodes``, given ``(source, target, weight)`` edges among them.

    Scores sum to 1, and dangling nodes distribute their score uniformly across all nodes.
    Iteration stops when no score's relative change exceeds ``tolerance``.

    Teleportation and dangling nodes add the same ``base_score`` to every node. Its value only
    scales the result, so it is corrected once per checkpoint. This avoids a global sum per
    iteration: each is one join and one aggregation, and several run as one job. The edges are
    partitioned once and cached; only scores are shuffled.
    """
    edges = edges.withColumnRenamed("source", "node")
    out_weights = summarize(edges, "node", outgoing="sum(weight)")
    node_weights, metrics = materialize_with_metrics(
        nodes.join(out_weights, "node", "left"),
        "nodes",
        nodes="count(*)",
        linked="count(outgoing)",
    )
    num_nodes = metrics["nodes"]
    scores = node_weights.selectExpr("node", f"1D / {num_nodes or 1} AS score")
    if not num_nodes:
        return scores

    base_score = (1 - damping * metrics["linked"] / num_nodes) / num_nodes
    transitions, metrics = materialize_with_metrics(
        _build_transitions(node_weights, edges, damping), "flows", flows="count(*)"
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["flows"] // TRANSITIONS_PER_TASK)
    transitions = transitions.repartition(num_partitions, "node").persist()
    try:
        # Spark uses a cached DataFrame's partitioning only once the cache is materialized.
        transitions.count()
        for _ in range(MAX_CHECKPOINTS):
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _run_iteration(
                    scores.repartition(num_partitions, "node"), transitions, base_score
                )
            scores, metrics = materialize_with_metrics(
                scores,
                "scores",
                total="sum(score)",
                lost="sum(previous - score)",
                change="max(abs(score - previous) / score)",
            )
            if metrics["change"] <= tolerance:
                return scores.selectExpr(
                    "node", f"score / {metrics['total']!r}D AS score"
                )
            base_score += metrics["lost"] / num_nodes
    finally:
        transitions.unpersist()
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}.")


def _build_transitions(
    node_weights: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``node`` to each ``target``.

    Every node also gets a zero-weight self-loop to carry its previous score to the next iteration.
    """
    edge_transitions = join_dimension(edges, node_weights, "node").selectExpr(
        "node", "target", f"{damping}D * weight / outgoing AS share"
    )
    return union_by_name(
        [
            edge_transitions,
            node_weights.selectExpr("node", "node AS target", "0D AS share"),
        ]
    )


def _run_iteration(
    scores: DataFrame, transitions: DataFrame, base_score: float
) -> DataFrame:
    updated_scores = summarize(
        transitions.join(scores.hint("shuffle_hash"), "node"),
        "target",
        score=f"{base_score!r}D + sum(share * score)",
        previous="max(IF(node = target, score, NULL))",
    )
    return updated_scores.withColumnRenamed("target", "node")
