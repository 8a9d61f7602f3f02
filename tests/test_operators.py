"""Operators on small hand-built rows, including odd ones, with hand-computed answers."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.epoch import epoch_ms, epoch_ms_to_date
from panelcast.functions.metrics import mape, mse
from panelcast.operators import runs as R
from panelcast.operators import interpolate
from panelcast.operators.interpolate import interpolate_by_position
from panelcast.operators.joins import left_join_null_safe
from panelcast.operators.prepare import prepare_frame
from panelcast.operators.tasks import backtest_split
from tests.frames import spark_rows


def d(s):
    return dt.date.fromisoformat(s)


def test_interpolation_by_position_edges(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    rows = [("A", d("2024-01-01") + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, dt date, v double")
    out = interpolate_by_position(df, ["k"], [F.col("dt")], ["v"]).orderBy("dt").collect()
    assert [r.v for r in out] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_counts_rows_not_days(spark):
    rows = [("A", d("2024-01-01"), 10.0), ("A", d("2024-01-02"), None), ("A", d("2024-01-11"), 40.0)]
    df = spark.createDataFrame(rows, "k string, dt date, v double")
    out = interpolate_by_position(df, ["k"], [F.col("dt")], ["v"]).orderBy("dt").collect()
    assert out[1].v == 25.0


def test_interpolation_never_mixes_series(spark):
    rows = [("A", d("2024-01-01"), 10.0), ("A", d("2024-01-02"), None), ("A", d("2024-01-03"), 30.0)]
    rows += [("B", d("2024-01-01"), 1000.0), ("B", d("2024-01-02"), 2000.0), ("B", d("2024-01-03"), 3000.0)]
    rows += [(None, d("2024-01-01"), None), (None, d("2024-01-02"), 7.0)]
    df = spark.createDataFrame(rows, "k string, dt date, v double")
    out = {(r.k, r.dt): r.v for r in interpolate_by_position(df, ["k"], [F.col("dt")], ["v"]).collect()}
    assert out[("A", d("2024-01-02"))] == 20.0
    assert out[(None, d("2024-01-01"))] is None


def test_interpolation_of_many_rows_gets_more_tasks(spark, monkeypatch):
    df = spark.createDataFrame([(k, i, None if i % 3 else float(i)) for k in range(20) for i in range(10)], "k int, dt int, v double")
    fill = lambda: interpolate_by_position(df, ["k"], [F.col("dt")], ["v"], interpolate.series_parts(df))
    usual = fill()
    monkeypatch.setattr(interpolate, "TASK_ROWS", 10)
    spread = fill()
    assert interpolate.series_parts(df) == spread.rdd.getNumPartitions() == 20
    assert sorted(spread.collect()) == sorted(usual.collect())
    # Numbering the rows and looking back share one sort; looking ahead needs another.
    assert spread._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Sort [") == 2


def test_calendar_parts_use_iso_week_and_monday_zero(spark):
    df = spark.createDataFrame([(d("2024-12-29"),), (d("2024-12-30"),), (d("2021-01-03"),)], "dt date")
    got = {r.dt: (r.year, r.week, r.weekday) for r in df.select("dt", *calendar_columns("dt")).collect()}
    assert got[d("2024-12-29")] == (2024, 52, 6)
    assert got[d("2024-12-30")] == (2024, 1, 0)
    assert got[d("2021-01-03")] == (2021, 53, 6)


def test_epoch_text_to_utc_day(spark):
    rows = [("1740787199999",), ("1740787200000",), ("1740787200",), ("12.5",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(epoch_ms_to_date(epoch_ms("t")).alias("day"))
    assert [r.day for r in df.collect()] == [d("2025-02-28"), d("2025-03-01"), d("1970-01-21"), None, None, None]


def test_mse_and_mape_rules(spark):
    def score(pairs):
        df = spark.createDataFrame(pairs, "y double, yhat double")
        return df.agg(mse(F.col("y"), F.col("yhat")).alias("mse"), mape(F.col("y"), F.col("yhat")).alias("mape")).first()

    base = [(100.0, 110.0), (50.0, 40.0)]
    r = score(base)
    assert r.mse == pytest.approx(100.0) and r.mape == pytest.approx(15.0)
    assert score(base + [(0.0, 5.0)]).mape == float("inf")
    assert score(base + [(0.0, 0.0)]).mape == pytest.approx(15.0)
    assert score([(0.0, 0.0)]).mape is None


def test_left_join_null_keys_and_duplicates(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, l int")
    right = spark.createDataFrame([("b", 20), ("b", 21), (None, 30)], "k string, r int")
    got = sorted((r.l, r.r) for r in left_join_null_safe(left, right, ["k"]).collect())
    assert got == [(1, None), (2, 20), (2, 21), (3, 30)]


def test_split_boundaries(spark):
    start, end = d("2024-09-01"), d("2024-12-01")
    rows = [("c", "s", "x", day, 0, 0, 0.0, 1.0, 2024, 1, 1, 1, 0, 1.0) for day in (start - dt.timedelta(days=1), start, end)]
    prepared = spark.createDataFrame(
        rows,
        "customer_id string, store_id string, sku string, forecast_dt date, promotion_target_day int, promotion_day_type int, "
        "discount_rate double, sellout double, year int, month int, week int, day int, weekday int, sellout_raw double",
    )
    windows = spark.createDataFrame([("c", "s", "x", start, end), ("c", "s", "x", end, start)],
                                    "customer_id string, store_id string, sku string, window_start date, window_end date")
    got = sorted((r.window_start, r.forecast_dt, r.split) for r in backtest_split(prepared, windows).collect())
    assert got == [
        (start, start - dt.timedelta(days=1), "train"),
        (start, start, "validation"),
        (end, start - dt.timedelta(days=1), "train"),
        (end, start, "train"),
    ]


RUNS_SCHEMA = "run_id string, experiment string, customer_id string, store_id string, sku string, model_type string, test_start_dt string, test_end_dt string, mape double"


def test_winners_mean_and_latest(spark):
    runs = spark.createDataFrame(
        [
            ("r1", "E", "c", "s", "x", "lr", "2024-01-01", "2024-01-31", 10.0),
            ("r2", "E", "c", "s", "x", "rf", "2024-01-01", "2024-01-31", 12.0),
            ("r3", "E", "c", "s", "x", "rf", "2024-02-01", "2024-02-29", 30.0),
            ("r0", "E", "c", "s", "x", "lr", "2024-02-01", "2024-02-29", 30.0),
            ("r4", "E", "c", "s", "x", "lr", "2024-03-01", "2024-03-31", float("nan")),
            ("r5", "E", None, "s", "x", "lr", "2024-03-01", "2024-03-31", 1.0),
        ],
        RUNS_SCHEMA,
    )
    winners = R.window_winners(runs, "E")
    assert sorted(r.run_id for r in winners.collect()) == ["r0", "r1"]
    cand = R.series_candidates(winners).first()
    assert cand.avg_mape == pytest.approx(20.0) and cand.run_id == "r0"
    assert R.latest_run_per_series(winners).first().run_id == "r0"


def test_all_four_promotion_statuses(spark):
    cands = spark.createDataFrame(
        [("c", "s", "none", 20.0, "n1"), ("c", "s", "worse", 20.0, "n2"), ("c", "s", "tie", 20.0, "n3"),
         ("c", "s", "better", 20.0, "n4"), ("c", "s", "noscore", 20.0, "n5"), ("c", "s", "missing", 20.0, "n6")],
        "customer_id string, store_id string, sku string, avg_mape double, run_id string",
    )
    registry = spark.createDataFrame(
        [(f"c_s_{k}", 1, f"old_{k}", "c", "s", k) for k in ("worse", "tie", "better", "noscore", "missing")],
        "name string, version int, run_id string, tag_customer_id string, tag_store_id string, tag_sku string",
    )
    old = spark.createDataFrame(
        [("old_worse", 25.0), ("old_tie", 20.0), ("old_better", 15.0), ("old_noscore", None)], "run_id string, mape double"
    )
    lookup = R.incumbent_lookup(cands, R.current_champions(registry), old)
    got = {r.sku: (r.status, r.is_first_model) for r in R.promotion_decisions(lookup).collect()}
    assert got == {
        "none": (R.FIRST, True),
        "worse": (R.IMPROVED, False),
        "tie": (R.NOT_REGISTERED, False),
        "better": (R.NOT_REGISTERED, False),
        "noscore": (R.FAILED, False),
        "missing": (R.FAILED, False),
    }


def test_champion_ignores_untagged_and_mismatched_names(spark):
    registry = spark.createDataFrame(
        [("c_s_x", 1, "a", "c", "s", "x"), ("c_s_x", 3, "b", None, "s", "x"), ("wrong", 4, "c", "c", "s", "x")],
        "name string, version int, run_id string, tag_customer_id string, tag_store_id string, tag_sku string",
    )
    champ = R.current_champions(registry).collect()
    assert [(r.version, r.run_id) for r in champ] == [(1, "a")]


def test_stockout_runs_need_all_zero_days(spark):
    from panelcast.operators.audits import stockout_runs

    rows = [("c", "s", "x", d("2024-01-0%d" % i), 0.0) for i in (1, 2, 3, 5, 6)]
    rows += [("c", "s", "x", d("2024-01-06"), 4.0)]  # a restated positive row breaks day 6
    rows += [("c", "s", "x", d("2024-01-07"), float("nan")), ("c", "s", None, d("2024-01-01"), 0.0), ("c", "s", None, d("2024-01-02"), -0.0)]
    df = spark.createDataFrame(rows, "customer_id string, store_id string, sku string, forecast_dt date, sellout_raw double")
    got = sorted((r.sku or "", r.run_start, r.n_days) for r in stockout_runs(df).collect())
    assert got == [("", d("2024-01-01"), 2), ("x", d("2024-01-01"), 3)]


def test_named_query_binds_lists_and_matches_scan(spark, sf001):
    from panelcast.plans import preparation
    from panelcast.sources.named_query import bind, named_query
    from tests.frames import spark_rows

    text, args = bind("x IN {c} AND y IN {s}", {"c": ["a", "O'X"], "s": []})
    assert text == "x IN (:c_0, :c_1) AND y IN (NULL)" and args == {"c_0": "a", "c_1": "O'X"}
    customers, stores = ["aurabay", "kelpia", "lumora"], ["market-jp", "webstore-us"]
    got = named_query(spark, sf001, "promotions", customer_id=customers, store_id=stores)
    want = preparation.scan_promotions(spark, sf001, customers, stores)
    assert spark_rows(got) == spark_rows(want)
    assert named_query(spark, sf001, "sales", customer_id=[], store_id=stores).count() == 0


def test_date_range_and_flattening(spark):
    from panelcast.operators.frames import filter_date_range, flatten_run_columns

    df = spark.createDataFrame([(d("2025-01-31"),), (d("2025-02-01"),), (None,)], "dt date")
    assert [r.dt for r in filter_date_range(df, "dt", end=d("2025-02-01")).collect()] == [d("2025-01-31")]
    runs = spark.createDataFrame([("r", 1.0, "x")], "run_id string, `metrics.mape` double, `params.sku` string")
    assert flatten_run_columns(runs).columns == ["run_id", "mape", "sku"]
    clash = spark.createDataFrame([(1.0, 2.0)], "`metrics.mape` double, `params.mape` double")
    with pytest.raises(ValueError):
        flatten_run_columns(clash)


def test_every_task_of_a_large_preparation_gets_its_share(spark, monkeypatch):
    days = [(f"{i % 4}", "s", "c", d("2024-01-01") + dt.timedelta(days=i), i) for i in range(200)]
    key = "sku string, store_id string, customer_id string, forecast_dt date"
    promotions = spark.createDataFrame([(*day[:4], 1, 1, 0.5) for day in days], f"{key}, promotion_target_day int, promotion_day_type int, discount_rate double")
    sold = [(*day[:4], float(day[4]) if day[4] % 3 else None) for day in days]
    sales = spark.createDataFrame(sold, f"{key}, sellout double").withColumn("sellout_raw", F.col("sellout"))
    prepared = lambda: prepare_frame(promotions, sales, ["c"], ["s"])
    expected = spark_rows(prepared())
    monkeypatch.setattr(interpolate, "TASK_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = prepared()
        parts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", spread._jdf.queryExecution().executedPlan().toString())
        assert set(parts) == {"20"}
        assert spark_rows(spread) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
