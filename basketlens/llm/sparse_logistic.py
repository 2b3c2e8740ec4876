"""L2-regularized logistic regression on sparse features, using L-BFGS with gradients aggregated by Spark.

Each feature has its own penalty, which MLlib does not support. MLlib also standardizes features before
optimizing, so emulating the penalties by rescaling the features would make the problem ill-conditioned.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

_BLOCK_ROWS = 2_048
# Number of recent updates used to approximate the inverse Hessian.
_LBFGS_HISTORY_SIZE = 10
# Stop when the next step's predicted improvement is below this fraction of the loss.
_TOLERANCE = 1e-6

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_logistic(
    train_df: DataFrame, scales: np.ndarray, ridge: float, max_iterations: int
) -> np.ndarray:
    """Return the fitted intercept, ``dense`` feature weights and weights of the binary features indexed by ``present``.

    Minimizes the total log loss of the binary ``label`` plus ``ridge / 2 * (weight / scale) ** 2`` for each
    weight except the intercept. Every loss evaluation runs one task per partition. With a single partition,
    the whole optimization runs inside one task, which avoids a Spark job per evaluation.
    """
    blocks = train_df.select("label", "dense", "present").rdd.mapPartitions(
        lambda rows: [list(_pack_blocks(rows))]
    )
    solve = partial(_optimize_weights, np.append(1.0, scales), ridge, max_iterations)
    if blocks.getNumPartitions() == 1:
        return blocks.map(
            lambda partition: solve(partial(_loss_and_gradient, partition))
        ).collect()[0]

    def aggregate_loss_and_gradient(weights: np.ndarray) -> np.ndarray:
        broadcast_weights = blocks.context.broadcast(weights)
        totals = blocks.map(
            lambda partition: _loss_and_gradient(partition, broadcast_weights.value)
        ).reduce(np.add)
        broadcast_weights.destroy()
        return totals

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return solve(aggregate_loss_and_gradient)
    finally:
        blocks.unpersist()


def _optimize_weights(
    scales: np.ndarray,
    ridge: float,
    max_iterations: int,
    summed: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        totals = summed(params * scales)
        penalized = np.append(0.0, params[1:])
        return (
            totals[0] + ridge * _dot(penalized, penalized) / 2,
            totals[1:] * scales + ridge * penalized,
        )

    return _minimize_lbfgs(objective, np.zeros(len(scales)), max_iterations) * scales


def _pack_blocks(rows: Iterable[Row]) -> Iterator[Block]:
    for block in batched(rows, _BLOCK_ROWS):
        labels, dense, sparse = zip(*block)
        lengths = np.array(list(map(len, sparse)))
        feature_indices = np.fromiter(chain.from_iterable(sparse), np.int32)
        yield np.array(labels), np.column_stack(
            [np.ones(len(labels)), dense]
        ), lengths, feature_indices


def _loss_and_gradient(blocks: Iterable[Block], weights: np.ndarray) -> np.ndarray:
    """Return the total log loss followed by its gradient in a single array."""
    totals = np.zeros(1 + len(weights))
    for labels, dense, lengths, feature_indices in blocks:
        dense_weights, sparse_weights = np.split(weights, [dense.shape[1]])
        row_indices = np.repeat(np.arange(len(labels)), lengths)
        log_odds = dense @ dense_weights + np.bincount(
            row_indices, sparse_weights.take(feature_indices), len(labels)
        )
        errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
        totals[0] += np.logaddexp(0, log_odds).sum() - log_odds @ labels
        totals[1:] += np.append(
            errors @ dense,
            np.bincount(
                feature_indices, np.repeat(errors, lengths), len(sparse_weights)
            ),
        )
    return totals


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = _lbfgs_direction(gradient, history)
        if history and -_dot(gradient, step) < _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        # The loss is strictly convex, so non-positive curvature means the step was lost to rounding error.
        if (curvature := _dot(step, gradient_delta)) <= 0:
            break
        history.append((step, gradient_delta, curvature))
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Compute the search direction from past steps and gradient deltas with the two-loop recursion (Nocedal, 1980)."""
    if not history:
        return -gradient / max(1.0, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would busy-wait between passes over the data."""
    return np.einsum("i,i", left, right)
