"""Gradient-based solvers for the objective that `linear.fit` solves in closed form."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.model.linear import DEFAULT_PENALTY, LinearModel, Scaler
from lotwise.model.moments import Moments
from lotwise.operators.features import FEATURES, LABEL

MAX_PASSES = 1_000
TOLERANCE = 1e-3
LEARNING_RATE = 0.25

# Weights are the coefficients followed by the intercept, which is not penalised.
_INPUTS = (*FEATURES, "1D")
_IS_PENALISED = np.append(np.ones(len(FEATURES)), 0.0)


class DescentResult(NamedTuple):
    model: LinearModel
    objective: float
    passes: int


def fit_conjugate_gradient(
    features_df: DataFrame,
    scaler: Scaler,
    penalty: float = DEFAULT_PENALTY,
    max_passes: int = MAX_PASSES,
    tolerance: float = TOLERANCE,
) -> DescentResult:
    """Fit by conjugate gradient from zero weights, with one distributed pass per iteration.

    Stops once the objective is provably within `tolerance` of its minimum: the penalty is a lower
    bound on the curvature, so the optimality gap is at most the squared norm of the half-gradient
    divided by the penalty. Unlike SGD, the result doesn't depend on row order.
    """
    scaled_df = scaler.standardise(features_df)

    def compute_mean_products(df: DataFrame, column: str) -> np.ndarray:
        mean_exprs = (f"avg({column} * {name})" for name in (*_INPUTS, column))
        return np.array(df.selectExpr(*mean_exprs).first())

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        dot_expr = " + ".join(
            f"direction[{i}] * {name}" for i, name in enumerate(_INPUTS)
        )
        projected_df = scaled_df.withColumn("direction", F.lit(direction)).withColumn(
            "change", F.expr(dot_expr)
        )
        return (
            compute_mean_products(projected_df, "change")[:-1]
            + penalty * _IS_PENALISED * direction
        )

    *rhs, mean_squared_label = compute_mean_products(scaled_df, LABEL)
    weights, passes = np.zeros(len(_INPUTS)), 1
    residual = direction = np.array(rhs)
    while passes < max_passes and residual @ residual > tolerance * min(penalty, 1.0):
        hvp = hessian_vector_product(direction)
        step_size = (residual @ residual) / (direction @ hvp)
        weights = weights + step_size * direction
        residual, prev_residual = residual - step_size * hvp, residual
        direction = (
            residual
            + (residual @ residual) / (prev_residual @ prev_residual) * direction
        )
        passes += 1
    objective = float(mean_squared_label - weights @ (rhs + residual))
    return DescentResult(
        LinearModel(scaler, weights[:-1], float(weights[-1])), objective, passes
    )


def apply_sgd_updates(
    model: LinearModel,
    batches: Sequence[Moments],
    penalty: float = DEFAULT_PENALTY,
    learning_rate: float = LEARNING_RATE,
) -> LinearModel:
    """Apply one gradient step per batch, in order, so later batches have the most influence.

    Features are standardised with the model's existing scaler. `learning_rate` is a fraction of the
    largest safe step size given the batch's Hessian, so the weights can't diverge under feature
    drift. Each step is also scaled by the batch's row count relative to the largest batch.
    """
    scaler = model.scaler
    scales = np.append(scaler.scale, 1.0)
    weights = np.append(model.coefficients, model.intercept)
    max_batch_size = max((batch.n for batch in batches), default=0)
    for batch in batches:
        # Build the second-moment matrix of the standardised features, a constant 1 and the label.
        mean = np.insert((batch.mean - np.append(scaler.centre, 0.0)) / scales, -1, 1.0)
        covariance = batch.covariance / np.outer(scales, scales)
        second_moments = np.insert(
            np.insert(covariance, -1, 0.0, axis=0), -1, 0.0, axis=1
        )
        second_moments += np.outer(mean, mean)
        hessian = second_moments[:-1, :-1] + penalty * np.diag(_IS_PENALISED)
        gradient = hessian @ weights - second_moments[:-1, -1]
        weights = (
            weights
            - learning_rate
            * batch.n
            / max_batch_size
            * gradient
            / np.linalg.eigvalsh(hessian)[-1]
        )
    return LinearModel(scaler, weights[:-1], float(weights[-1]))
