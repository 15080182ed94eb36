"""PageRank with a guaranteed relative error bound for every node.

Up to a constant factor, PageRank solves ``x = 1 + A x``, where ``A`` distributes a node's damped
score evenly over its outgoing links. Dangling nodes need no special handling, because
redistributing their score uniformly only changes that factor. If one more iteration would change
no score by more than ``e``, then every score has a relative error of at most ``e``.

Plain power iteration needs about 60 iterations to converge. This implementation runs a few
iterations per Spark job and then extrapolates, taking the weighted combination of them with the
smallest residual. That cuts the number of iterations to about a third.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playledger.operators.joins import look_up
from playledger.session import Snapshot, materialize, create_snapshot

_ITERATIONS_PER_ROUND = 5
_DELTA_EXPRS = [f"(x{index + 1} - x{index})" for index in range(_ITERATIONS_PER_ROUND)]


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    shard_size: int = 100_000,
) -> DataFrame:
    """Compute ``(node, score)`` from the distinct ``(source, target)`` links. Scores sum to 1.

    ``tolerance`` bounds each score's relative error. To limit skew, a node with more than
    ``shard_size`` outgoing links has them sharded across several tasks.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1), and tolerance above 0")
    nodes, edges = _index_graph(materialize(links.distinct()), damping, shard_size)
    if nodes.count == 0:
        return nodes.rows.selectExpr("node", "0D AS score")

    is_sharded = nodes.measures["most_shards"] > 1
    scores = nodes.rows.selectExpr("id", "shards", "1D AS x0")
    max_residual = np.inf
    # Normalizing the scores to sum to 1 can double their error.
    while max_residual > tolerance / (2 + tolerance):
        for iteration in range(_ITERATIONS_PER_ROUND):
            scores = _run_iteration(scores, edges, iteration, is_sharded)
        scores, total_score, max_residual = _extrapolate(materialize(scores))
    node_scores = nodes.rows.select("id", "node").join(scores, "id")
    return node_scores.select("node", (col("x0") / total_score).alias("score"))


def _index_graph(
    links: DataFrame, damping: float, shard_size: int
) -> tuple[Snapshot, DataFrame]:
    """Build nodes and weighted edges with numeric ids, so iterations do not shuffle strings."""
    nodes = create_snapshot(
        links.selectExpr("stack(2, source, 1, target, 0) AS (node, outgoing)")
        .groupBy("node")
        .agg(expr("sum(outgoing) AS degree"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"greatest(ceil(degree / {shard_size}), 1) AS shards",
        ),
        most_shards=F.max("shards"),
    )
    sources = nodes.for_join().withColumnRenamed("node", "source")
    targets = nodes.for_join().selectExpr("node AS target", "id AS receiver")
    weighted_edges = look_up(
        look_up(links, sources, "source"), targets, "target"
    ).selectExpr(
        "id",
        "pmod(xxhash64(receiver), shards) AS shard",
        "receiver",
        f"{damping}D / degree AS share",
    )
    # A self-loop with a null share carries a node's previous scores through each iteration.
    self_loops = nodes.rows.selectExpr(
        "id", "0L AS shard", "id AS receiver", "NULL AS share"
    )
    # Apply the filter that joins would infer, so all iterations read the edges with the same plan.
    return nodes, materialize(weighted_edges.union(self_loops)).filter(
        "receiver IS NOT NULL"
    )


def _run_iteration(
    scores: DataFrame, edges: DataFrame, iteration: int, is_sharded: bool
) -> DataFrame:
    """Add column ``x{iteration + 1}`` to scores that have ``x0`` to ``x{iteration}``.

    Without sharding this takes one shuffle: the scores keep the partitioning of the previous
    aggregation, and all iterations in a job reuse one shuffle of the edges.
    """
    passthrough_cols = ["shards", *(f"x{index}" for index in range(iteration + 1))]
    if is_sharded:
        scores = scores.withColumn("shard", expr("explode(sequence(0L, shards - 1))"))
    return (
        edges.join(scores.hint("merge"), ["id", "shard"] if is_sharded else "id")
        .groupBy("receiver")
        .agg(
            *(
                expr(f"max(IF(share IS NULL, {name}, NULL)) AS {name}")
                for name in passthrough_cols
            ),
            expr(f"1 + coalesce(sum(share * x{iteration}), 0) AS x{iteration + 1}"),
        )
        .withColumnRenamed("receiver", "id")
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the extrapolated scores, their sum and their maximum absolute residual.

    Falls back to the last iterate if extrapolating gives a larger total residual, so convergence
    is at least as fast as with plain power iteration.
    """
    candidate_weights = [
        _solve_extrapolation_weights(iterates),
        np.eye(_ITERATIONS_PER_ROUND)[-1],
    ]
    candidates = []
    for weights in candidate_weights:
        residual_expr = _weighted_sum(weights, _DELTA_EXPRS)
        score_expr = _weighted_sum(
            weights, [f"x{index + 1}" for index in range(_ITERATIONS_PER_ROUND)]
        )
        candidates.append(
            (
                f"array(sum(abs({residual_expr})), max(abs({residual_expr})), sum({score_expr}))",
                score_expr,
            )
        )
    metrics = iterates.selectExpr(
        *(metrics_expr for metrics_expr, _ in candidates)
    ).first()
    (_, max_residual, total_score), (_, score_expr) = min(zip(metrics, candidates))
    return (
        iterates.selectExpr("id", "shards", f"{score_expr} AS x0"),
        total_score,
        max_residual,
    )


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the squared norm of the combined residual."""
    index_pairs = list(combinations_with_replacement(range(_ITERATIONS_PER_ROUND), 2))
    dot_products = iterates.selectExpr(
        *(f"sum({_DELTA_EXPRS[i]} * {_DELTA_EXPRS[j]})" for i, j in index_pairs)
    ).first()
    gram_matrix = np.zeros((_ITERATIONS_PER_ROUND, _ITERATIONS_PER_ROUND))
    for (i, j), value in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    regularized = gram_matrix / (gram_matrix.trace() or 1.0) + 1e-12 * np.eye(
        _ITERATIONS_PER_ROUND
    )
    weights = np.linalg.solve(regularized, np.ones(_ITERATIONS_PER_ROUND))
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> str:
    return " + ".join(
        f"{float(weight)!r}D * {term}" for weight, term in zip(weights, terms)
    )
