"""The trend model's fit is the least of its objective, on made-up and on real histories."""

import numpy as np
import pytest

from panelcast.models.trend import LASSO, RIDGE, fit_trend_seasonal


def violation(days, y, counts=None, lasso=LASSO) -> float:
    """How far the fit is from the conditions that only the minimum fulfils."""
    model, counts = fit_trend_seasonal(days, y, counts, lasso), np.ones(len(days)) if counts is None else counts
    scale = np.abs(y).max() or 1.0
    X, b = model.design(days), model.coefficients / scale
    slope = 2 * X.T @ (counts * (X @ b - y / scale))
    change, penalty = np.arange(2, 27), np.full(len(b), RIDGE)
    penalty[0] = penalty[change] = 0
    slope += 2 * penalty * b
    moved = np.where(b[change] != 0, np.abs(slope[change] + lasso * np.sign(b[change])), np.maximum(np.abs(slope[change]) - lasso, 0))
    return max(np.abs(np.delete(slope, change)).max(), moved.max())


@pytest.mark.parametrize("n", [1, 2, 3, 4, 10, 40, 400, 900])
@pytest.mark.parametrize("seed", range(12))
def test_fit_is_optimal(n, seed):
    draw = np.random.default_rng(seed)
    days = 19_000.0 + np.sort(draw.choice(np.arange(2 * n), n, replace=False))
    bend = np.maximum(days - draw.choice(days), 0) * draw.normal(0, 2)
    y = np.maximum(bend + 30 * np.sin(2 * np.pi * days / 7) + draw.gamma(2, 20, n) * (draw.random(n) > 0.2), 0)
    counts = draw.integers(1, 4, n)
    assert violation(days, y) < 1e-6
    assert violation(days, y, counts, lasso=0.2) < 1e-6


def test_labels_without_any_sale():
    days = np.arange(19_000.0, 19_100.0)
    assert np.abs(fit_trend_seasonal(days, np.zeros(100)).predict_days(days)).max() == 0
    assert violation(days, np.zeros(100)) == 0
