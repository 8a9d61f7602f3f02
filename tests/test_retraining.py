"""Retraining, promotion of several experiments, drift and daily scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.models import plugins
from panelcast.operators.runs import SERIES, registry_next_versions
from panelcast.plans import backtest, preparation, promotion
from panelcast.schemas import FITTED_MODELS, LABEL, MODEL_REGISTRY, RUN_HISTORY, SELECTION, SELLOUT_DERIVED, SELLOUT_TIMESERIES
from panelcast.sources.tables import Tables


DAY = dt.date(2025, 1, 27)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """A made-up series of ten days around the cutoff with a champion that always forecasts 10, and one that has no model."""
    folder = str(tmp_path_factory.mktemp("shop"))
    units = [10.0, None, 14.0, float("nan"), 13.0, None, 8.0, 8.0]
    days = [DAY + dt.timedelta(days=i) for i in range(10)]
    series = ("c", "s", "x")
    tables = {
        "sellout_timeseries": ([("x", "s", "c", day, 0, 0, None if i == 9 else 0.0) for i, day in enumerate(days)] + [("new", "s", "c", days[8], 0, 0, 0.0)], SELLOUT_TIMESERIES),
        "sellout_derived": ([("x", "s", "c", 1.0, y, day) for y, day in zip(units, days, strict=False)] + [("x", "s", "c", 1.0, 6.0, days[7])], SELLOUT_DERIVED),
        "selection": ([("c", "s", True, None, [])], SELECTION),
        "model_registry": ([(f"c_s_{sku}", 1, f"run-{sku}", "", "c", "s", sku, None) for sku in ("x", "bare")], MODEL_REGISTRY),
        "run_history": ([("run-x", "e", "FINISHED", None, None, *series, "m", None, None, "2025-01-27", "2025-01-29", None, None, 1.0)], RUN_HISTORY),
        "fitted_models": ([("run-x", "linear", 10.0, [0.0] * 9, None, None, None, None, None, None)], FITTED_MODELS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stored_settings_decide_how_new_rows_are_prepared(spark, shop):
    t = Tables(spark, shop)
    usual = preparation.preparation_settings(["c"], ["s"])
    filled = preparation.replay_preparation(t, usual).where("sku = 'x'").orderBy("forecast_dt", LABEL).collect()
    # Nothing from before the cutoff fills the first day, and the last value goes on.
    assert [(r.forecast_dt.day, r[LABEL]) for r in filled] == [(1, None), (2, 8.0), (3, 6.0), (3, 8.0), (4, 8.0), (5, 8.0)]
    gaps = preparation.replay_preparation(t, usual.replace('"position"', '"none"'))
    assert gaps.where(f"{LABEL} IS NULL").count() > preparation.replay_preparation(t, usual).where(f"{LABEL} IS NULL").count()
    assert preparation.replay_preparation(t, usual.replace('"left"', '"inner"')).where("sku = 'new'").count() == 0
    assert preparation.replay_preparation(t, usual.replace("2025-02-01", "2025-02-04")).agg(F.min("forecast_dt")).first()[0] == dt.date(2025, 2, 4)


def test_series_models_come_before_shared_ones(spark, sf0001):
    data = sf0001
    rows = backtest.backtest_series_models(spark, data).collect()
    tasks = backtest.expand_tasks(spark, data).where("model_type NOT IN ('linear_regression', 'random_forest', 'prophet_test')")
    assert len(rows) == tasks.select(*backtest.FIT_KEY).distinct().count() > 0
    own = {tuple(r) for r in Tables(spark, data).model_catalog.where("custom_module_path IS NOT NULL").select(*SERIES).collect()}
    assert all((r.source == "series") == (tuple(r[c] for c in SERIES) in own) for r in rows)
    means = {tuple(r[k] for k in backtest.WINDOW_KEY): r.mse for r in backtest.backtest_mean_baseline(spark, data).collect()}
    assert all(r.mse == pytest.approx(means[tuple(r[k] for k in backtest.WINDOW_KEY)]) for r in rows if r.source == "name" and r.status == "FINISHED")


def test_most_specific_model_wins():
    model = lambda name: plugins.ModelPlugin(name, None, None)
    series = ("c", "s", "x")
    registry = {("m", None): model("name"), ("module:*", None): model("any"), ("module:a.py", None): model("a"), ("m", series): model("own")}
    assert plugins.find_model(registry, "m", series, "a.py").name == "own"
    del registry["m", series]
    assert [plugins.find_model(registry, "m", series, path).name for path in ("a.py", "b.py", None)] == ["a", "any", "name"]
