"""Jobs that are repeated in one folder, and inputs that used to lead models astray."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.epoch import epoch_ms, epoch_ms_to_date, epoch_ms_to_timestamp
from panelcast.models import plugins
from panelcast.models.forest import fit_forest
from panelcast.models.linear import solve_min_norm
from panelcast.models.trend import fit_trend_seasonal
from panelcast.operators.orders import checked_lines, daily_sales
from panelcast.plans import backtest, preparation, promotion
from panelcast.schemas import INTEGRATED_ORDERS_ITEM
from panelcast.sources import files
from panelcast.sources.tenants import filter_tenants


def test_failed_tasks_succeed_once_their_model_exists(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path / "bt")
    custom = plugins.registered_models()
    monkeypatch.setattr(plugins, "registered_models", lambda: {})
    first = backtest.run_backtest(spark, sf0001, families=["custom"], out_dir=folder).toPandas()
    monkeypatch.setattr(plugins, "registered_models", lambda: custom)
    second = backtest.run_backtest(spark, sf0001, families=["custom"], out_dir=folder).toPandas()
    third = backtest.run_backtest(spark, sf0001, families=["custom"], out_dir=folder).toPandas()
    assert len(first) == len(second) == len(third)
    assert not (first.status == "FINISHED").any()
    assert (second.status == "FINISHED").sum() == (third.status == "FINISHED").sum()
    if len(first) and first.error.str.contains("no model registered").any():
        assert (second.status == "FINISHED").any()


def test_repeated_jobs_change_nothing(spark, sf0001, tmp_path):
    for job in (backtest.runs_append, backtest.backtest_mean_baseline, promotion.annotate_chosen_runs):
        folder = str(tmp_path / job.__name__)
        once = sorted(map(str, job(spark, sf0001, out_dir=folder).collect()))
        assert once == sorted(map(str, job(spark, sf0001, out_dir=folder).collect())), job.__name__


def test_promotion_notes_each_score_once(spark, sf001, tmp_path):
    for _ in range(2):
        promotion.select_and_promote(spark, sf001, out_dir=str(tmp_path / "p"))
    notes = spark.read.parquet(str(tmp_path / "p/run_annotations"))
    assert notes.count() == notes.dropDuplicates(["run_id", "key"]).count() > 0


def test_least_squares_with_large_units():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(0, 1e6, 400), rng.integers(0, 2, 400), rng.uniform(0, 0.5, 400)])
    truth = np.array([5.0, 2.0, 4000.0])
    centred = x - x.mean(axis=0)
    found = solve_min_norm(centred.T @ centred / 400, centred.T @ (centred @ truth) / 400)
    assert np.allclose(found, truth, rtol=1e-6)


def test_forest_split_between_neighbouring_doubles():
    low = 1.0
    high = np.nextafter(low, 2.0)
    model = fit_forest(np.array([[low], [high]] * 10), np.array([10.0, 50.0] * 10), n_trees=5)
    assert set(np.round(model.predict(np.array([[low], [high]])), 6)) <= {10.0, 50.0}


def test_trend_on_a_short_history_stays_near_the_data():
    days = np.arange(20_000.0, 20_300.0)
    labels = 50 + 10 * np.sin(2 * np.pi * days / 7)
    forecast = fit_trend_seasonal(days, labels).predict_days(np.arange(20_300.0, 20_360.0))
    assert np.abs(forecast - (50 + 10 * np.sin(2 * np.pi * np.arange(20_300, 20_360) / 7))).max() < 15


def test_text_survives_a_csv_export(spark, tmp_path):
    texts = ["AB1 ", " AB1", "a\tb", 'say "x"', "back\\slash", "two\nlines", "", "NA", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, code string")
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert [r.code for r in back.orderBy("n").collect()] == texts


def test_order_times_beyond_any_timestamp_are_null(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("1735689600000",)], "t string").select(epoch_ms("t").alias("ms"))
    rows = df.select(epoch_ms_to_timestamp(F.col("ms")).alias("ts"), epoch_ms_to_date(F.col("ms")).alias("d")).collect()
    assert rows[0].ts is None and rows[0].d is None and rows[1].d == dt.date(2025, 1, 1)


def test_thousands_of_sellers_pass_the_tenant_filter(spark):
    df = spark.range(6_000).select(F.concat(F.lit("s"), "id").alias("customer_id"), F.lit("x").alias("store_id"))
    assert filter_tenants(df, [f"s{i}" for i in range(5_008)], ["x"]).count() == 5_008


def test_a_version_equals_itself_and_repeats_count(spark, sf0001):
    rows = preparation.prepared_frame(spark, sf0001).limit(20).cache()
    assert preparation.compare_versions(rows, rows).count() == 0
    more = preparation.compare_versions(rows.union(rows), rows).agg(F.sum("added"), F.sum("removed")).first()
    assert tuple(more) == (20, 0)


@pytest.mark.parametrize("time, day", [("1735689600", dt.date(2025, 1, 1)), ("1735689600000", dt.date(2025, 1, 1)), ("x", None), (None, None)])
def test_daily_sales_from_order_lines(spark, time, day):
    # An order line made up for the test, delivered twice.
    line = (1, 1, "c", "s", "202501", time, "b", "EUR", ("k", "title", 3, 2.5), float("nan"))
    lines = checked_lines(spark.createDataFrame([line, line], INTEGRATED_ORDERS_ITEM))
    sales = daily_sales(lines.where("reason IS NULL")).collect()
    assert [(r.sale_date, r.orders, r.units, r.gross, r.discounts) for r in sales] == ([(day, 1, 3, 7.5, 0.0)] if day else [])
    assert lines.where("reason IS NOT NULL").count() == (0 if day else 1)
