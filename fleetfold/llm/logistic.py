"""Regularised logistic regression on in-memory arrays or DataFrames of any size."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fleetfold.llm.expressions import constant_array, sigmoid
from fleetfold.operators.columns import derive_columns
from fleetfold.workspace import materialize, release_tables

# Fit up to this many examples on the driver, which is faster than one Spark job per iteration.
MAX_ROWS_IN_MEMORY = 10_000
# Convergence threshold: stop once no weight would change by more than this.
MIN_STEP_SIZE = 1e-5


class _Loss(NamedTuple):
    """The loss value, gradient and Hessian (``curvature``) at a given weight vector."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float | np.ndarray = 0.0,
    ridge: float = 1e-6,
    offset: float | np.ndarray = 0.0,
    max_iterations: int = 3000,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit weights that minimise mean log loss + lasso * |weights| + ridge * weights^2 / 2.

    ``offset`` is added to the log-odds, and ``lasso`` may be set per feature. Uses accelerated
    proximal gradient descent, so the L1 penalty shrinks uninformative weights to exactly 0.
    """
    n_rows = len(labels)
    step_size = 1 / (
        np.linalg.eigvalsh(features.T @ features)[-1] / (4 * n_rows) + ridge
    )
    weights = lookahead = np.zeros(features.shape[1])
    for i in range(max_iterations):
        errors = expit(features @ lookahead + offset) - labels
        updated = lookahead - step_size * (
            errors @ features / n_rows + ridge * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso, 0
        )
        if np.abs(thresholded - lookahead).max() < tolerance * step_size:
            return thresholded
        weights, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - weights
        )
    return weights


def refit_logistic(
    examples: DataFrame, initial_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise total log loss + ridge * (weights - initial_weights)^2 / 2.

    Each row has a short ``features`` array and a ``label`` of 0 or 1. Large inputs stay on the
    executors, and only a few aggregates are collected to the driver per Newton iteration.
    """
    train_df = materialize(examples.selectExpr("features", "double(label) AS label"))
    if train_df.count() > MAX_ROWS_IN_MEMORY:
        delta = _run_newton_method(train_df, initial_weights, ridge)
    else:
        features, labels = (
            np.array(column, float) for column in zip(*sorted(train_df.collect()))
        )
        offset = features @ initial_weights
        delta = fit_logistic(features, labels, ridge=ridge / len(labels), offset=offset)
    release_tables(train_df)
    return initial_weights + delta


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _run_newton_method(
    examples: DataFrame, initial_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the optimal weight delta, halving any Newton step that does not reduce the loss."""

    def compute_regularised_loss(delta: np.ndarray) -> _Loss:
        penalty = ridge * delta @ delta / 2, ridge * delta, ridge * np.eye(len(delta))
        return _Loss(
            *map(np.add, _compute_log_loss(examples, initial_weights + delta), penalty)
        )

    delta = np.zeros(len(initial_weights))
    loss = compute_regularised_loss(delta)
    step = np.linalg.solve(loss.curvature, loss.gradient)
    while np.abs(step).max() > MIN_STEP_SIZE:
        candidate_loss = compute_regularised_loss(delta - step)
        if candidate_loss.value < loss.value:
            delta, loss = delta - step, candidate_loss
            step = np.linalg.solve(loss.curvature, loss.gradient)
        else:
            step /= 2
    # Round off floating-point noise from Spark's nondeterministic summation order.
    return (delta - step).round(6)


def _compute_log_loss(examples: DataFrame, weights: np.ndarray) -> _Loss:
    """Compute the total log loss, gradient and Hessian in a single aggregation."""
    indices = range(len(weights))
    weights_expr = constant_array(weights.tolist(), "array<double>")
    scored = derive_columns(
        examples,
        log_odds=" + ".join(f"{weights_expr}[{i}] * features[{i}]" for i in indices),
    )
    terms = [
        "greatest(log_odds, 0) - label * log_odds + log1p(exp(-abs(log_odds)))",
        *(f"(p - label) * features[{i}]" for i in indices),
        *(
            f"p * (1 - p) * features[{i}] * features[{j}]"
            for i in indices
            for j in indices
        ),
    ]
    sums = (
        derive_columns(scored, p=sigmoid("log_odds"))
        .selectExpr(*map("sum({})".format, terms))
        .first()
    )
    gradient, *hessian = np.reshape(sums[1:], (-1, len(weights)))
    return _Loss(sums[0], gradient, np.array(hessian))
