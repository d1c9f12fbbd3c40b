"""Turning a one-dimensional score into a probability."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray, slope: float, shift: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))


def fit_logistic(x: np.ndarray, label: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of a logistic curve through ``label`` (0 or 1) over ``x``.

    Without both labels the slope is 0 and the shift follows their smoothed share.
    """
    share = (label.sum() + 1) / (len(label) + 2)
    if len(set(label.tolist())) < 2:
        return 0.0, float(np.log(share / (1 - share)))
    scale = x.std() or 1.0
    z = np.stack((x / scale, np.ones(len(x))), 1)
    w = np.array([0.0, np.log(share / (1 - share))])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(label > 0, -1, 1) * (z @ w)).sum() + penalty / 2 * (w @ w)

    for _ in range(50):
        p = logistic(z @ w, 1, 0)
        step = np.linalg.solve(
            (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(2), z.T @ (label - p) - penalty * w)
        # Where a class is rare, a whole step can lead past the best curve and back, for ever.
        while np.abs(step).max() >= 1e-6 and loss(w + step) > loss(w):
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])
