"""Honest backtests, pooled forests, common errors and forecasts ahead, against plain calculations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.models import pooled
from panelcast.models.forest import fit_forest
from panelcast.operators.tasks import WINDOW_KEY
from panelcast.plans import comparisons
from panelcast.schemas import FEATURES, FITTED_MODELS, LABEL, RUN_HISTORY

START = dt.date(2024, 1, 1)
SERIES = "customer_id string, store_id string, sku string"
PROMOTIONS = "promotion_target_day int, promotion_day_type int, discount_rate double"


def days_of(spark, rows, more=""):
    """Rows of (sku, day number, discount, sellout, label, ...) as prepared days."""
    data = [("c", "s", sku, START + dt.timedelta(day), day % 2, day % 3, discount, sellout, label, *rest) for sku, day, discount, sellout, label, *rest in rows]
    columns = f"{SERIES}, forecast_dt date, {PROMOTIONS}, sellout double, {LABEL} double{more}"
    return spark.createDataFrame(data, columns).select("*", *calendar_columns("forecast_dt"))


def test_known_ahead_scores_equal_plain_least_squares(spark):
    draw = np.random.default_rng(0)
    rows = [("a", day, float(draw.random()), float(draw.integers(9)), float(draw.integers(9)), bool(day % 5)) for day in range(120)]
    window = {"window_start": F.lit(START + dt.timedelta(90)), "window_end": F.lit(START + dt.timedelta(120))}
    split = days_of(spark, rows, ", label_recorded boolean").withColumns(window)
    split = split.withColumn("split", F.when(F.col("forecast_dt") < F.col("window_start"), "train").otherwise("validation"))
    found = comparisons.known_ahead_scores(split).first()
    days = split.toPandas()
    later = days[(days.split == "validation") & days.label_recorded]

    def error(train, features):
        x, y = train[features].astype(float), train[LABEL]
        b = np.linalg.pinv(x - x.mean()) @ (y - y.mean())
        return ((later[LABEL] - y.mean() - (later[features] - x.mean()) @ b) ** 2).mean()

    train = days[days.split == "train"]
    recorded = train[train.label_recorded]
    assert (found.n_train, found.n_val) == (len(recorded), len(later)) == (72, 24)
    assert found.mse == pytest.approx(error(recorded, comparisons.KNOWN_AHEAD))
    assert found.mse_hindsight == pytest.approx(error(train, FEATURES))
    assert found.mse_mean == pytest.approx(((later[LABEL] - recorded[LABEL].mean()) ** 2).mean())


def test_rows_are_laid_out_whole_and_in_pieces(spark):
    rows = spark.createDataFrame([(1, 2.0)] * 2_500 + [(2, 3.0)], "x int, y double")
    found = pooled.laid_out(rows)
    assert {(r.x, r.y): r["count"] for r in found.groupBy("x", "y").count().collect()} == {(1, 2.0): 2_500, (2, 3.0): 1}


def test_pooled_forest_is_near_fully_grown_trees_in_any_row_order(spark):
    draw = np.random.default_rng(1)
    rows = [(sku, day, float(draw.integers(4)) / 4, 0.0, 20.0 * (day % 3) + draw.random()) for sku in "abc" for day in range(150)]
    train, later = days_of(spark, rows), days_of(spark, [("new", day, 0.5, 0.0, 20.0 * (day % 3)) for day in range(150, 180)])
    forecasts = lambda rows: [r.yhat for r in pooled.pooled_forecasts(rows, later, n_trees=20).orderBy("forecast_dt").collect()]
    found = forecasts(train)
    assert found == forecasts(train.repartition(3).orderBy(F.desc(LABEL)))
    past, ahead = train.toPandas(), later.toPandas().sort_values("forecast_dt")
    assert past[LABEL].min() <= min(found) and max(found) <= past[LABEL].max()
    grown = fit_forest(past[FEATURES].to_numpy(), past[LABEL].to_numpy(), 20).predict(ahead[FEATURES].to_numpy())
    error = lambda yhat: ((ahead[LABEL] - yhat) ** 2).mean()
    assert error(np.array(found)) <= error(grown) + 0.1 * error(past[LABEL].mean())


def test_one_training_row_is_enough_for_a_pool(spark):
    rows = days_of(spark, [("a", 1, 0.5, 1.0, 7.0)])
    assert pooled.pooled_forecasts(rows, rows, n_trees=3).first().yhat == 7.0


def test_runs_are_scored_again_on_recorded_days(spark):
    # Made-up runs: the constant 4 was logged with the better score, but the constant 2 is right.
    run = lambda name, sku, score: {
        "run_id": name, "experiment": "e", "status": "FINISHED", "customer_id": "c", "store_id": "s", "sku": sku,
        "test_start_dt": "2024-01-02", "test_end_dt": "2024-01-04", "mape": score,
    }
    runs = spark.createDataFrame([run("four", "a", 1.0), run("two", "a", 9.0), run("bare", "a", 5.0), run("none", None, 1.0)], RUN_HISTORY)
    models = spark.createDataFrame([{"run_id": name, "family": "linear", "intercept": value, "coefficients": [0.0] * 9} for name, value in (("four", 4.0), ("two", 2.0))], FITTED_MODELS)
    labels = [("a", 0, 9.0, True), ("a", 1, 2.0, True), ("a", 2, 4.0, True), ("a", 2, 2.0, True), ("a", 3, 50.0, False)]
    days = days_of(spark, [(sku, day, 0.0, 0.0, label, recorded) for sku, day, label, recorded in labels], ", label_recorded boolean")
    found = {r.run_id: (r.n_val, r.mse, r.logged_winner, r.new_winner) for r in comparisons.rescored(runs, models, days).collect()}
    assert found == {"four": (3, pytest.approx(8 / 3), True, False), "two": (3, pytest.approx(4 / 3), False, True), "bare": (0, None, False, False), "none": (0, None, False, False)}


def test_each_series_is_forecast_by_the_model_that_suits_it(spark):
    # A flat series, one that follows its discount, one with a weekly cycle and one without history.
    discount = lambda day: (day * 7 % 10) / 10
    labels = {"flat": lambda day: 5.0, None: lambda day: 3 + 8 * discount(day), "weekly": lambda day: 10.0 * ((START + dt.timedelta(day)).weekday() == 5)}
    rows = lambda days, skus: [(sku, day, discount(day), 0.0, labels[sku](day) if sku in labels else None) for sku in skus for day in days]
    known, future = days_of(spark, rows(range(200), labels)), days_of(spark, rows([210, 210, 211], [*labels, "new"]))
    trial = (START + dt.timedelta(140), START + dt.timedelta(200))
    forecasts, errors = comparisons.forecasts_ahead(known, future.drop(LABEL, "sellout"), trial)
    found = forecasts.collect()
    assert len(found) == 12 and {(r.sku, r.model) for r in found} == {("flat", "mean"), (None, "linear"), ("weekly", "trend"), ("new", "mean")}
    for r in found:
        expected = labels[r.sku]((r.forecast_dt - START).days) if r.sku in labels else None
        assert r.yhat == (None if expected is None else pytest.approx(expected, abs=3 if r.sku == "weekly" else 1e-6))
    assert {r.sku: r.model for r in errors.collect()} == {"flat": "mean", None: "linear", "weekly": "trend"}


def test_pooled_forecasts_cover_products_without_history(spark, sf0001):
    scores = comparisons.backtest_pooled_forest(spark, sf0001).collect()
    assert len({tuple(r[k] for k in WINDOW_KEY) for r in scores}) == len(scores)
    assert any(r.n_own == 0 for r in scores) and all(r.n_pool >= r.n_own and r.n_val > 0 and r.mse >= 0 for r in scores)
