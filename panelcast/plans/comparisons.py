"""Jobs that put usual scores and models beside others: honest backtests, pooled forests, common errors, forecasts ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.metrics import mape, mse, squared_error
from panelcast.models import grouped, linear, pooled
from panelcast.models.fitted import fitted_forecasts, seasonal_forecast
from panelcast.operators import catalog as cat
from panelcast.operators import prepare as prep
from panelcast.operators import runs as R
from panelcast.operators import tasks as T
from panelcast.operators.interpolate import series_parts
from panelcast.plans.backtest import STIFF_TREND, backtest_frames
from panelcast.plans.preparation import prepared_frame
from panelcast.schemas import FEATURES, LABEL
from panelcast.session import cut_lineage, new_work_dir
from panelcast.sources.tables import Tables
from panelcast.sources.tenants import tenant_lists

SERIES, WINDOW_KEY = T.SERIES, T.WINDOW_KEY
#: What the promotion calendar tells before a day has come.
KNOWN_AHEAD = [feature for feature in FEATURES if feature != "sellout"]
IS_TRAIN, IS_LATER = f"split = '{T.TRAIN}'", f"split = '{T.VALIDATION}'"


def with_linear_forecast(rows: DataFrame, train: DataFrame, key: list[str], features: list[str], name: str) -> DataFrame:
    """``rows`` of the keys that ``train`` has, with the forecast of a least-squares fit for each key."""
    models = linear.coefficients(linear.moments(train, key, features), key, len(features)).drop("n_train")
    return rows.join(models, key).withColumn(name, linear.predict_expr(features)).drop("intercept", "coefficients")


def known_ahead_scores(split: DataFrame) -> DataFrame:
    """Errors of forecasts from what was known before the window, beside those of the usual fit.

    ``split`` has the column ``label_recorded``.  Only recorded labels are scored; the
    usual fit also learns from filled labels and sees the sales of the day.
    """
    usable = cut_lineage(split.where(T.usable()))
    counting = usable.where("label_recorded")
    train = counting.where(IS_TRAIN)
    means = train.groupBy(*WINDOW_KEY).agg(F.count("*").alias("n_train"), F.avg(LABEL).alias("mean"))
    rows = with_linear_forecast(counting.where(IS_LATER), train, WINDOW_KEY, KNOWN_AHEAD, "ahead").join(means, WINDOW_KEY)
    rows = with_linear_forecast(rows, usable.where(IS_TRAIN), WINDOW_KEY, FEATURES, "hindsight")
    error = lambda forecast: mse(F.col(LABEL), F.col(forecast))
    return rows.groupBy(*WINDOW_KEY, "n_train").agg(
        F.count("*").alias("n_val"), error("ahead").alias("mse"), error("mean").alias("mse_mean"), error("hindsight").alias("mse_hindsight")
    )


def backtest_known_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the usual scores owe to same-day sales and to labels that were filled in later."""
    t = Tables(spark, data_dir)
    selected = cat.select_series(t.model_catalog, t.selection)
    prepared = prepared_frame(spark, data_dir, series=selected, recorded=True)
    return known_ahead_scores(T.backtest_split(prepared, T.series_windows(selected), ["label_recorded"]))


def backtest_pooled_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One forest for each validation window, grown on all selected series, so that new products get forecasts too.

    The forecasts are stored for every series and day; returned are the errors of each series and window.
    """
    path = f"{out_dir or new_work_dir(spark, 'pooled')}/forecasts"
    split = cut_lineage(backtest_frames(spark, data_dir).split.where(T.usable()))
    window = ["window_start", "window_end"]
    pools = split.groupBy(*window).agg(F.count_if(F.expr(IS_TRAIN)).alias("n_pool"), F.count_if(F.expr(IS_LATER)).alias("n_val"))
    empty = split.where("false").select(*WINDOW_KEY, "forecast_dt", LABEL, F.lit(0.0).alias("yhat"), F.lit(0).cast("long").alias("n_pool"))
    forecasts = empty
    # Windows are written by hand in the selection, so there are few.
    for pool in pools.where("n_pool > 0 AND n_val > 0").orderBy(*window).collect():
        rows = split.where((F.col("window_start") == pool.window_start) & (F.col("window_end") == pool.window_end))
        scored = pooled.pooled_forecasts(rows.where(IS_TRAIN), rows.where(IS_LATER))
        forecasts = forecasts.union(scored.withColumn("n_pool", F.lit(pool.n_pool).cast("long")).select(empty.columns))
    forecasts.write.parquet(path)
    own = split.where(IS_TRAIN).groupBy(*WINDOW_KEY).agg(F.count("*").alias("n_own"))
    scores = spark.read.parquet(path).groupBy(*WINDOW_KEY, "n_pool").agg(F.count("*").alias("n_val"), mse(F.col(LABEL), F.col("yhat")).alias("mse"))
    return scores.join(own, WINDOW_KEY, "left").select(*WINDOW_KEY, F.coalesce("n_own", F.lit(0)).alias("n_own"), "n_pool", "n_val", "mse")


def rescored(runs: DataFrame, models: DataFrame, prepared: DataFrame, parts: int | None = None) -> DataFrame:
    """Every run with the errors of its stored model on the recorded days of its test period.

    ``prepared`` has the column ``label_recorded``.  ``logged_winner`` tells whether
    the logged score wins its series and period, ``new_winner`` whether the new one does.
    ``parts`` deals the days to that many tasks instead of the session's number.
    """
    dealt = lambda rows, *key: rows if parts is None else rows.repartition(parts, *key)
    periods = runs.select("run_id", *SERIES, R.text_date("test_start_dt").alias("start"), R.text_date("test_end_dt").alias("end"))
    days = dealt(prepared.where(T.usable() & F.col("label_recorded")), *SERIES).join(periods, SERIES)
    days = days.where(F.col("forecast_dt").between(F.col("start"), F.col("end")))
    forecasts = fitted_forecasts(dealt(days, "run_id"), models, [LABEL]).where("yhat IS NOT NULL")
    y, yhat = F.col(LABEL), F.col("yhat")
    scores = forecasts.groupBy("run_id").agg(F.count("*").alias("n_val"), mse(y, yhat).alias("mse"), mape(y, yhat).alias("new_mape"))
    logged = R.window_winners(runs, None, by_experiment=True).select("run_id", F.lit(True).alias("won"))
    rivals = Window.partitionBy("experiment", *SERIES, *R.TEST_WINDOW).orderBy(F.col("n_val").isNull(), "mse", "run_id")
    first = F.row_number().over(rivals) == 1
    return runs.join(scores, "run_id", "left").join(logged, "run_id", "left").select(
        "run_id",
        "experiment",
        *SERIES,
        "model_type",
        F.coalesce("n_val", F.lit(0)).alias("n_val"),
        "mse",
        F.col("new_mape").alias("mape"),
        F.coalesce("won", F.lit(False)).alias("logged_winner"),
        (F.col("n_val").isNotNull() & first).alias("new_winner"),
    )


def rescore_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged runs with one common error, as their logged scores mix two measures."""
    t = Tables(spark, data_dir)
    modelled = t.run_history.join(t.fitted_models.select("run_id"), "run_id", "left_semi").select(*SERIES).distinct()
    prepared = prep.prepare_frame(t.sellout_timeseries, t.sellout_derived, None, None, series=modelled, recorded=True)
    return rescored(t.run_history, t.fitted_models, prepared, series_parts(t.sellout_timeseries))


# ---------------------------------------------------------------- forecasts of days to come

#: Models in the order in which they win ties.
CANDIDATES = ["mean", "linear", "trend"]
TRIAL = (dt.date(2024, 9, 1), dt.date(2024, 12, 1))
TIE = 1e-6


def candidate_forecasts(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column for each candidate: its forecast after a fit on the ``known`` rows of the same key, null without any."""
    means = known.groupBy(key).agg(F.avg(LABEL).alias("mean"))
    lines = linear.coefficients(linear.moments(known, [key], KNOWN_AHEAD), [key], len(KNOWN_AHEAD)).drop("n_train")
    fitted = grouped.fit_grouped(known.withColumn("split", F.lit(T.TRAIN)), [key], "trend_seasonal", lasso=STIFF_TREND)
    curves = grouped.split_result(fitted, [key])[1].where("status = 'FINISHED'").select(key, "coefficients", "origin_dt", "span_days")
    rows = rows.join(means, key, "left")
    rows = rows.join(lines, key, "left").withColumn("linear", linear.predict_expr(KNOWN_AHEAD)).drop("intercept", "coefficients")
    return rows.join(curves, key, "left").withColumn("trend", seasonal_forecast()).drop("coefficients", "origin_dt", "span_days")


def best_candidate() -> Column:
    """The first candidate whose error is within ``TIE`` of the least; the mean where there are no errors."""
    least = F.least(*CANDIDATES)
    return F.coalesce(*[F.when(F.col(name) <= least + TIE, F.lit(name)) for name in CANDIDATES], F.lit(CANDIDATES[0]))


def forecasts_ahead(known: DataFrame, future: DataFrame, trial: tuple[dt.date, dt.date] = TRIAL) -> tuple[DataFrame, DataFrame]:
    """Forecasts of the ``future`` rows by the model that suits each series best, and the errors that chose it.

    Candidates learn from the known rows before the trial period and are scored in it;
    the best one learns again from all known rows.  A null in a series' key equals a null.
    """
    keyed = lambda df: df.withColumn("series", F.to_json(F.struct(*SERIES)))
    known, day = cut_lineage(keyed(known)), F.col("forecast_dt")
    tried = candidate_forecasts(known.where((day >= trial[0]) & (day < trial[1])), known.where(day < trial[0]), "series")
    errors = tried.groupBy("series", *SERIES).agg(*[F.avg(squared_error(F.col(LABEL), F.col(name))).alias(name) for name in CANDIDATES])
    errors = cut_lineage(errors.withColumn("model", best_candidate()))
    rows = candidate_forecasts(keyed(future), known, "series").join(errors.select("series", "model"), "series", "left")
    rows = rows.withColumn("model", F.coalesce("model", F.lit(CANDIDATES[0])))
    yhat = F.coalesce(*[F.when(F.col("model") == name, F.col(name)) for name in CANDIDATES])
    return rows.select(*SERIES, "forecast_dt", "model", yhat.alias("yhat")), errors.drop("series")


def forecast_ahead(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the promotion calendar's days after the cutoff, whose sales nobody knows yet.

    Writes the forecasts, and the errors of each series' candidates, as tables.
    """
    out_dir = out_dir or new_work_dir(spark, "ahead")
    t = Tables(spark, data_dir)
    complete = T.usable(["promotion_target_day", "promotion_day_type", "discount_rate", LABEL])
    known = prepared_frame(spark, data_dir, recorded=True).where(complete & F.col("label_recorded"))
    future = prep.scan_promotions(t.sellout_timeseries, *tenant_lists(t.selection)).where(F.col("forecast_dt") >= prep.DEFAULT_CUTOFF)
    forecasts, errors = forecasts_ahead(known, future.select("*", *calendar_columns("forecast_dt")))
    errors.write.parquet(f"{out_dir}/errors")
    forecasts.write.parquet(f"{out_dir}/forecasts")
    return spark.read.parquet(f"{out_dir}/forecasts")
