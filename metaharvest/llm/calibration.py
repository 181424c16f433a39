"""Logistic calibration of a few document features into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Calibration:
    """A logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01, rounds: int = 50) -> Calibration:
    """Newton's method with a small ridge penalty, which keeps perfectly
    separated classes finite.  With one class only, the score is its share."""
    width = features.shape[1]
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Calibration(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(share / (1 - share))))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    ridge = np.full(width + 1, penalty)
    ridge[-1] = 1e-6
    w = np.zeros(width + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge * 10)
        step = np.linalg.solve(hessian, x.T @ (p - labels) + ridge * 10 * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return Calibration(mean, scale, w[:-1], float(w[-1]))
