"""Logistic regression over sparse hashed features, for samples of bounded size."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sparse(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, target: np.ndarray, size: int, l2: float, steps: int = 200
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise class-balanced log loss plus an L2 penalty.

    The features come as (row, column, value) entries. Full-batch gradient
    steps with Nesterov momentum; the step size follows from the mean squared
    row norm, so there is nothing to tune. Without both classes the weights are 0
    and the intercept is the smoothed log odds of the target.
    """
    n, positive = len(target), float(target.sum())
    weights, bias = np.zeros(size), 0.0
    if not 0 < positive < n:
        return weights, float(np.log((positive + 0.5) / (n - positive + 0.5)))
    share = np.where(target > 0, 0.5 / positive, 0.5 / (n - positive))
    step = 1 / (0.25 * (share @ np.bincount(row, value * value, n) + 1) + l2)
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        error = share * (sigmoid(np.bincount(row, value * ahead[column], n) + ahead_bias) - target)
        new = ahead - step * (np.bincount(column, value * error[row], size) + l2 * ahead)
        new_bias = ahead_bias - step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, float(bias)


def calibrate(scores: np.ndarray, target: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities.

    Targets are pulled in from 0 and 1 by the usual smoothed counts, so
    perfectly separated scores still give finite values. Without any scores,
    they are taken as log odds.
    """
    if not len(scores):
        return 1.0, 0.0
    n1 = float(target.sum())
    n0 = len(target) - n1
    goal = np.where(target > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    scale = float(np.std(scores)) or 1.0
    x = np.column_stack([scores / scale, np.ones(len(scores))])
    beta = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, x.T @ (p - goal)), -2, 2)
    return float(beta[0] / scale), float(beta[1])
