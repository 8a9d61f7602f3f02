"""Model families: planted answers, brute-force agreement, determinism and failure isolation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelcast.models import linear, mean
from panelcast.models.forest import Forest, fit_forest
from panelcast.models.trend import fit_trend_seasonal
from panelcast.plans.backtest import fit_family
from panelcast.schemas import FEATURES

KEY = ["customer_id", "store_id", "sku", "window_start", "window_end", "model_type"]
COLS = ["customer_id", "store_id", "sku", "window_start", "window_end", "model_type", "split", "forecast_dt"] + FEATURES + ["sellout_raw"]
SCHEMA = (
    "customer_id string, store_id string, sku string, window_start date, window_end date, model_type string, split string, "
    "forecast_dt date, promotion_target_day int, promotion_day_type int, discount_rate double, sellout double, "
    "year int, month int, week int, day int, weekday int, sellout_raw double"
)
START = dt.date(2024, 6, 1)


def task_frame(spark, sku, n_train, n_val, label, features=None, model="m"):
    """Rows of one task: ``label(i, x)`` gives the label from the row index and feature vector."""
    rows = []
    for i in range(n_train + n_val):
        day = START + dt.timedelta(days=i - n_train)
        x = features(i, day) if features else [0, 0, 0.0, float(i), day.year, day.month, day.isocalendar()[1], day.day, day.weekday()]
        rows.append(("c", "s", sku, START, START + dt.timedelta(days=n_val), model, "train" if i < n_train else "validation", day, *x, float(label(i, x))))
    return spark.createDataFrame(rows, SCHEMA)


def test_linear_recovers_planted_coefficients_with_constant_feature(spark):
    def feats(i, day):
        return [1, 0, 0.1, float(i), 2024, 5, 10, 3, 2]  # every feature but sellout is constant

    rows = task_frame(spark, "x", 60, 10, lambda i, x: 3 + 2 * x[3], feats)
    preds, coefs = linear.fit_predict(rows, KEY)
    c = coefs.first()
    assert c.intercept == pytest.approx(3.0, abs=1e-6)
    assert c.coefficients[3] == pytest.approx(2.0, abs=1e-9)
    assert all(abs(c.coefficients[k]) < 1e-9 for k in range(9) if k != 3)
    for r in preds.collect():
        assert r.yhat == pytest.approx(r.y, abs=1e-6)


def test_linear_matches_least_norm_lstsq(spark):
    rng = np.random.default_rng(7)

    def feats(i, day):
        return [int(rng.integers(0, 2)), int(rng.integers(0, 4)), float(rng.random() * 0.3), float(rng.random() * 50),
                day.year, day.month, day.isocalendar()[1], day.day, day.weekday()]

    rows = task_frame(spark, "x", 120, 20, lambda i, x: 5 + 0.3 * x[3] - 2 * x[0] + rng.normal(), feats)
    pdf = rows.toPandas()
    tr = pdf[pdf.split == "train"]
    X = tr[FEATURES].to_numpy(float)
    y = tr["sellout_raw"].to_numpy(float)
    Xc, yc = X - X.mean(0), y - y.mean()
    b = np.linalg.pinv(Xc) @ yc
    b0 = y.mean() - X.mean(0) @ b
    va = pdf[pdf.split != "train"]
    expected = b0 + va[FEATURES].to_numpy(float) @ b
    preds, _ = linear.fit_predict(rows, KEY)
    got = preds.toPandas().sort_values("forecast_dt")["yhat"].to_numpy()
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6)


def test_mean_family_is_the_training_mean(spark):
    rows = task_frame(spark, "x", 10, 5, lambda i, x: i)
    preds, _ = mean.fit_predict(rows, KEY)
    assert {r.yhat for r in preds.collect()} == {4.5}


def test_forest_learns_weekend_step_and_is_deterministic():
    X = np.column_stack([np.arange(210) % 7]).astype(float)
    y = np.where(X[:, 0] >= 5, 50.0, 10.0)
    f1 = fit_forest(X, y, seed=11)
    f2 = fit_forest(X, y, seed=11)
    grid = np.arange(7, dtype=float)[:, None]
    p = f1.predict(grid)
    assert np.allclose(p, np.where(grid[:, 0] >= 5, 50.0, 10.0))
    assert np.array_equal(p, f2.predict(grid))
    assert np.array_equal(Forest.from_bytes(f1.to_bytes()).predict(grid), p)


def test_forest_stays_within_label_range():
    rng = np.random.default_rng(3)
    X = rng.random((300, 4))
    y = rng.normal(100, 20, 300)
    p = fit_forest(X, y, n_trees=30, seed=1).predict(rng.random((100, 4)) * 3 - 1)
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9


def test_trend_seasonal_recovers_trend_and_weekly_cycle():
    days = np.arange(19000, 19000 + 400, dtype=float)
    y = 100 + 0.2 * (days - days[0]) + 10 * np.sin(2 * np.pi * days / 7)
    model = fit_trend_seasonal(days[:370], y[:370])
    err = np.sqrt(np.mean((model.predict_days(days[370:]) - y[370:]) ** 2))
    assert err < 2.0


def test_backtests_fit_no_models_that_nothing_can_score(spark):
    step = lambda i, x: 10 + (x[8] >= 5) * 40
    rows = task_frame(spark, "scored", 40, 7, step, model="random_forest").unionByName(task_frame(spark, "ended", 40, 0, step, model="random_forest"))
    _, models = fit_family(rows, "forest", n_trees=5)
    found = {r.sku: r for r in models.collect()}
    assert found["scored"].status == "FINISHED" and found["scored"].nodes
    assert found["ended"].status == "FAILED" and found["ended"].nodes is None
    assert "no usable validation rows" in found["ended"].error
    # Each node has what a leaf has or what an inner node has, and nothing else.
    for node in found["scored"].nodes:
        inner = [node.feature, node.threshold, node.left, node.right]
        assert (None not in inner and node.value is None) or (inner == [None] * 4 and node.value is not None)


def test_trend_with_counts_equals_expanded_rows():
    days = np.arange(19000, 19200, dtype=float)
    y = 20 + 0.1 * (days - days[0]) + 3 * np.sin(2 * np.pi * days / 7)
    counts = np.where(np.arange(200) % 5 == 0, 3, 1)
    a = fit_trend_seasonal(np.repeat(days, counts), np.repeat(y, counts))
    b = fit_trend_seasonal(days, y, counts=counts)
    probe = np.arange(19200, 19214, dtype=float)
    assert np.allclose(a.predict_days(probe), b.predict_days(probe), rtol=1e-6, atol=1e-6)


def test_linear_backtest_matches_numpy_per_task(spark, sf001):
    from panelcast.plans import backtest

    f = backtest.backtest_frames(spark, sf001)
    rows = backtest.family_rows(f, "linear")
    preds, _ = linear.fit_predict(rows, KEY)
    got = preds.toPandas()
    pdf = rows.toPandas()
    checked = 0
    for key, task in pdf.groupby(KEY, dropna=False):
        tr = task[task.split == "train"]
        va = task[task.split != "train"]
        if tr.empty or va.empty:
            continue
        X = tr[FEATURES].to_numpy(float)
        y = tr["sellout_raw"].to_numpy(float)
        b = np.linalg.pinv(X - X.mean(0)) @ (y - y.mean())
        want = np.sort(y.mean() - X.mean(0) @ b + va[FEATURES].to_numpy(float) @ b)
        mask = np.ones(len(got), dtype=bool)
        for k, v in zip(KEY, key):
            mask &= (got[k] == v).to_numpy()
        have = np.sort(got[mask]["yhat"].to_numpy())
        scale = max(1.0, float(np.abs(y).max()))
        assert np.allclose(have, want, rtol=1e-6, atol=1e-6 * scale), key
        checked += 1
    assert checked > 0
