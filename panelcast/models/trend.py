"""Piecewise-linear trend with weekly and yearly seasonality, fitted on dates and labels alone.

The model follows the additive decomposition of Taylor and Letham,
*Forecasting at Scale* (2018): a linear trend whose slope may change at 25
changepoints, spread evenly over the first 80% of the history, plus Fourier terms
of period 7 days (order 3) and 365.25 days (order 10).  Time runs from 0 to 1 over
the history and labels are divided by their greatest absolute value.

The fit minimizes the squared error plus ``RIDGE`` times the squares of the slope
and of the seasonal terms, plus ``lasso`` times the absolute slope changes; the
greater ``lasso``, the stiffer the trend.  It is exact: for given slope changes the other terms have a closed form, which leaves a
small problem in the slope changes alone, solved by following its active set.
Forecasts extend the last trend segment.
"""

from __future__ import annotations

import numpy as np

CHANGEPOINTS = 0.8 * np.arange(1, 26) / 25
#: Period in days and number of Fourier terms.
SEASONS = ((7.0, 3), (365.25, 10))
RIDGE, LASSO = 5.0, 0.05


def season_terms() -> list[tuple[float, int]]:
    """Period and order of each pair of sine and cosine."""
    return [(period, n) for period, order in SEASONS for n in range(1, order + 1)]


class TrendSeasonal:
    """A fitted curve: level, slope, slope changes, then sine and cosine of each season term, in units of the label."""

    def __init__(self, origin: float, span: float, coefficients: np.ndarray):
        self.origin, self.span = float(origin), float(span)
        self.coefficients = np.asarray(coefficients, dtype="float64")

    def design(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.origin) / self.span
        turns = 2.0 * np.pi * np.outer(days, [n / period for period, n in season_terms()])
        waves = np.stack([np.sin(turns), np.cos(turns)], axis=2).reshape(len(days), -1)
        return np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - CHANGEPOINTS, 0.0), waves])

    def predict_days(self, days: np.ndarray) -> np.ndarray:
        return self.design(np.asarray(days, dtype="float64")) @ self.coefficients


def least_absolute(Q: np.ndarray, r: np.ndarray, penalty: float) -> np.ndarray:
    """The ``c`` that minimizes ``c'Qc - 2r'c + penalty * sum|c|``, for a positive semidefinite ``Q``.

    Coefficients enter one at a time, the one that violates its condition most
    first.  Then the entered ones go to their best values with signs held; one
    that would change its sign stops at zero and leaves.
    """
    c, sign = np.zeros(len(r)), np.zeros(len(r))
    tolerance = 1e-10 * max(penalty, float(np.abs(r).max(initial=0)))
    for _ in range(50 * len(r) + 1):
        gradient = 2 * (Q @ c - r)
        excess = np.where(sign == 0, np.abs(gradient) - penalty, 0)
        entering = int(np.argmax(excess))
        if excess[entering] <= tolerance:
            break
        sign[entering] = -np.sign(gradient[entering])
        while (on := np.flatnonzero(sign)).size:
            slope = r[on] - penalty / 2 * sign[on] - Q[on] @ c
            values, axes = np.linalg.eigh(Q[np.ix_(on, on)])
            curved = values > 1e-12 * max(values[-1], 1e-300)
            flat = axes[:, ~curved] @ (axes[:, ~curved].T @ slope)
            # Where the error doesn't change, the penalty alone decides and only a sign can stop the way.
            endless = np.abs(flat).max() > tolerance
            way = flat if endless else axes[:, curved] @ (axes[:, curved].T @ slope / values[curved])
            back = way * sign[on] < 0
            limits = np.where(back, np.abs(c[on]) / np.where(back, np.abs(way), 1), np.inf)
            first = int(np.argmin(limits))
            if not endless and limits[first] >= 1:
                c[on] += way
                break
            if not np.isfinite(limits[first]):
                break
            c[on] += limits[first] * way
            c[on[first]] = sign[on[first]] = 0
    return c


def fit_trend_seasonal(days: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, lasso: float = LASSO) -> TrendSeasonal:
    """Fit on day numbers (days since 1970-01-01) and labels of the training rows.

    ``counts`` gives how many identical rows each (day, label) pair stands
    for; the fit is then the same as over the expanded rows.
    """
    days, y = np.asarray(days, dtype="float64"), np.asarray(y, dtype="float64")
    weight = np.ones(len(days)) if counts is None else np.asarray(counts, dtype="float64")
    scale = float(np.abs(y).max()) or 1.0
    model = TrendSeasonal(days.min(), max(days.max() - days.min(), 1.0), np.zeros(0))
    X = model.design(days)
    gram, moments = X.T @ (X * weight[:, None]), X.T @ (y / scale * weight)
    changes = np.arange(2, 2 + len(CHANGEPOINTS))
    smooth = np.setdiff1d(np.arange(X.shape[1]), changes)
    # The level, the first of the smooth terms, has no penalty.
    ridge = gram[np.ix_(smooth, smooth)] + np.diag([0.0] + [RIDGE] * (len(smooth) - 1))
    across = gram[np.ix_(smooth, changes)]
    solved = np.linalg.solve(ridge, np.column_stack([across, moments[smooth]]))
    Q = gram[np.ix_(changes, changes)] - across.T @ solved[:, :-1]
    model.coefficients = np.zeros(X.shape[1])
    model.coefficients[changes] = least_absolute((Q + Q.T) / 2, moments[changes] - across.T @ solved[:, -1], lasso)
    model.coefficients[smooth] = solved[:, -1] - solved[:, :-1] @ model.coefficients[changes]
    model.coefficients *= scale
    return model
