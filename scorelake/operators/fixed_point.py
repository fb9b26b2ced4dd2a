"""Distributed fixed-point solver for ``value = base + sum(weight * neighbor_value)`` on a graph.

Each pass propagates values along the edges with a join and an aggregation, and plain iteration
can take a hundred passes. To converge faster, each cycle runs a few passes, records their deltas,
and restarts from the linear combination that minimizes the residual (reduced rank extrapolation,
equivalent to restarted GMRES; Sidi, "Vector Extrapolation Methods with Applications", 2017).
Computing the weights needs only a small Gram matrix. Each cycle ends in a reliable checkpoint.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.errors import ConvergenceError
from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.sources.scratch import checkpoint, stage

log = logging.getLogger(__name__)

PASSES_PER_CYCLE = 5

_CHANGE_COLUMNS = [f"change_{index}" for index in range(PASSES_PER_CYCLE + 1)]


@dataclass(frozen=True)
class Solution:
    """Solver result: each node's ``value``, the pass count and the maximum scaled residual."""

    values: DataFrame
    passes: int
    residual: float


def solve(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: Column,
    *,
    within: Sequence[str] = (),
    patience: int = 20,
) -> Solution:
    """Iterate until every node's absolute residual is at most ``scale`` times the tolerance.

    ``nodes`` has the columns node, base and scale, and ``edges`` has source, target and weight.
    Both also have the ``within`` columns, which identify independent systems. Every target must
    be in ``nodes``; a source that is not contributes 0. The weights must make repeated propagation
    decay to zero (spectral radius below 1).

    ``tolerance`` may be an aggregate over ``value`` to express a relative tolerance. There is no
    limit on the number of passes, but ``ConvergenceError`` is raised if the residual does not
    improve for ``patience`` consecutive cycles.
    """
    self_loops = nodes.select(
        *within, F.col("node").alias("source"), F.col("node").alias("target")
    )
    all_edges = stage(edges.unionByName(self_loops, allowMissingColumns=True), "links")
    hot_keys = find_hot_keys(all_edges, [*within, "source"], lookups=[all_edges])
    node_cols = [*within, "source", "scale"]
    state = nodes.withColumnRenamed("node", "source").select(
        *node_cols, F.lit(0.0).alias("value"), F.col("base").alias(_CHANGE_COLUMNS[0])
    )

    extrapolate = True
    best_residual = math.inf
    best_cycle = 0
    for cycle in count(1):
        for change_col, next_change_col in zip(_CHANGE_COLUMNS, _CHANGE_COLUMNS[1:]):
            state = _propagate_change(
                state, all_edges, hot_keys, within, change_col, next_change_col
            )
        state = checkpoint(state)
        weights = _find_extrapolation_weights(state) if extrapolate else None
        if weights is None:
            # Extrapolation can stagnate on some graphs. Fall back to plain iteration, which cannot.
            extrapolate = False
            weights = np.eye(len(_CHANGE_COLUMNS))[-1]
        state = state.select(
            *node_cols,
            (F.col("value") + _weighted_changes(1 - np.cumsum(weights))).alias("value"),
            _weighted_changes(weights).alias(_CHANGE_COLUMNS[0]),
        )
        residual, threshold = state.agg(
            F.max(F.abs(_CHANGE_COLUMNS[0]) / F.col("scale")), tolerance
        ).first()
        log.debug("cycle %d leaves a residual of %s", cycle, residual)
        if residual is None or residual <= threshold:
            values = state.select(*within, F.col("source").alias("node"), "value")
            return Solution(values, cycle * PASSES_PER_CYCLE, residual or 0.0)
        if residual < best_residual:
            best_residual, best_cycle = residual, cycle
        elif cycle - best_cycle >= patience:
            raise ConvergenceError(
                f"The residual stays at {best_residual:.3g}, above {threshold:.3g}."
            )


def _propagate_change(
    state: DataFrame,
    edges: DataFrame,
    hot_keys: list[int],
    within: Sequence[str],
    change_col: str,
    next_change_col: str,
) -> DataFrame:
    """Propagate ``change_col`` one hop and store the weighted sum in ``next_change_col``.

    Each node's other columns pass through its null-weight self-loop. Joining them back instead
    would reference ``state`` twice and double the size of the query plan on every pass.
    """
    join_keys = [*within, "source"]
    is_self_loop = F.col("weight").isNull()
    passthrough_cols = [name for name in state.columns if name not in join_keys]
    return (
        lookup_join(
            edges, state, join_keys, spread_by=["target"], hot=hot_keys, how="inner"
        )
        .groupBy(*within, F.col("target").alias("source"))
        .agg(
            *[
                F.max(F.when(is_self_loop, F.col(name))).alias(name)
                for name in passthrough_cols
            ],
            F.coalesce(F.sum(F.col("weight") * F.col(change_col)), F.lit(0.0)).alias(
                next_change_col
            ),
        )
    )


def _find_extrapolation_weights(state: DataFrame) -> np.ndarray | None:
    """Return weights that sum to 1 and minimize the residual, or None if it barely improves."""
    size = len(_CHANGE_COLUMNS)
    inner_products = [
        F.expr(f"sum({left} * {right} / (scale * scale))")
        for left, right in combinations_with_replacement(_CHANGE_COLUMNS, 2)
    ]
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = [
        total or 0.0 for total in state.agg(*inner_products).first()
    ]
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return None
    normalized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(size)
    weights = np.linalg.solve(normalized_gram, 1 / norms) / norms
    weights /= weights.sum()
    return weights if weights @ gram @ weights < 0.99 * gram[0, 0] else None


def _weighted_changes(weights: np.ndarray) -> Column:
    return sum(
        float(weight) * F.col(name) for weight, name in zip(weights, _CHANGE_COLUMNS)
    )
