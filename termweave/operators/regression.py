"""Exact regression for models with few coefficients: Spark aggregates the rows, NumPy solves the linear system."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double

_MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so after a step this small the next is below double precision.
_CONVERGENCE_TOLERANCE = 1e-7


def _weighted_means(weight: Sql, columns: Sequence[Sql]) -> Sql:
    return f"array({', '.join(f'avg({weight} * {column})' for column in columns)})"


@dataclass(frozen=True)
class LogisticFit:
    """The fitted coefficients (intercept first, then one per feature) and the unregularized mean log loss."""

    coefficients: list[float]
    log_loss: float


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LogisticFit:
    """Fit an L2-regularized logistic regression with Newton's method.

    Minimizes the mean log loss plus ``penalty`` times the squared coefficients, excluding the intercept.
    Each iteration runs one aggregation over ``df``. A step that increases the objective is halved.
    """
    l2_penalties = np.array([0.0] + [penalty] * len(features))
    weights = np.zeros(len(l2_penalties))
    step = np.zeros(len(l2_penalties))
    best_objective = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, ["1D", *features], label, candidate
        )
        objective = loss + l2_penalties @ candidate**2
        if objective > best_objective + 1e-12:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        step = np.linalg.solve(
            hessian + 2 * np.diag(l2_penalties), gradient + 2 * l2_penalties * weights
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return LogisticFit((weights - step).tolist(), float(loss - gradient @ step))
    raise ArithmeticError("the logistic fit did not converge")


def _compute_loss_and_derivatives(
    df: DataFrame, inputs: Sequence[Sql], label: str, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    margin = " + ".join(
        f"{double(weight)} * {column}" for weight, column in zip(weights, inputs)
    )
    loss, gradient, hessian = (
        df.selectExpr(
            "*",
            f"double({label}) AS outcome",
            f"{margin} AS z",
            "1 / (1 + exp(-z)) AS chance",
        )
        .selectExpr(
            "avg(greatest(z, 0) + log1p(exp(-abs(z))) - outcome * z)",
            _weighted_means("(chance - outcome)", inputs),
            f"array({', '.join(_weighted_means(f'chance * (1 - chance) * {column}', inputs) for column in inputs)})",
        )
        .first()
    )
    return loss, np.array(gradient), np.array(hessian)


def fit_non_negative(
    df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> list[float] | None:
    """Fit a non-negative ridge regression with an unconstrained intercept. Return None if ``df`` is empty.

    The covariances are computed in a single pass. The optimum is the unconstrained ridge solution on some
    subset of the features, so an exhaustive search over the subsets finds it.
    """
    columns = [*features, target]
    cov_matrix = F.array(
        *(
            F.array(*(F.covar_pop(feature, column) for column in columns))
            for feature in features
        )
    )
    n_rows, covariances = df.agg(F.count("*"), cov_matrix).first()
    if not n_rows:
        return None
    target_cov = np.array(covariances)[:, -1]
    feature_cov = np.array(covariances)[:, :-1] + penalty * np.eye(len(features))
    feasible = [np.zeros(len(features))]
    for size in range(1, len(features) + 1):
        for subset in map(list, combinations(range(len(features)), size)):
            solution = np.zeros(len(features))
            solution[subset] = np.linalg.solve(
                feature_cov[np.ix_(subset, subset)], target_cov[subset]
            )
            if (solution[subset] > 1e-12).all():
                feasible.append(solution)
    return min(
        feasible,
        key=lambda weights: weights @ feature_cov @ weights - 2 * target_cov @ weights,
    ).tolist()
