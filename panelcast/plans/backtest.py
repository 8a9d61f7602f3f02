"""Backtest jobs: select series, expand tasks, split, fit every model family, log runs.

Tasks are (series, validation window, model type).  Rows of every task are
prepared once and split by a join, each family fits all its tasks in one
Spark job, and runs, predictions and fitted models are appended to tables
under the job's output folder.  A task that cannot be fitted gets a
``FAILED`` run with the reason; it never stops the job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import mape, mse
from panelcast.models import grouped, linear, mean, plugins, trend
from panelcast.models.store import predict_from_store
from panelcast.operators import catalog as cat
from panelcast.operators import tasks as T
from panelcast.operators.fingerprint import dataset_fingerprint
from panelcast.plans.catalog import SELECT_SERIES_SQL
from panelcast.plans.preparation import PREPARED_DATASET_SQL, preparation_settings, prepare_dataset, prepared_frame
from panelcast.schemas import LABEL, RUN_HISTORY, STORED_MODELS
from panelcast.session import cut_lineage, keep_table, new_work_dir
from panelcast.sources.files import path_exists
from panelcast.sources.tables import Tables
from panelcast.sources.tenants import tenant_lists

SERIES = T.SERIES
WINDOW_KEY = T.WINDOW_KEY
FIT_KEY = WINDOW_KEY + ["model_type"]
DEFAULT_EXPERIMENT = "backtest"
MEAN_BASELINE = "mean_baseline"


@dataclass
class BacktestFrames:
    prepared: DataFrame
    selected: DataFrame
    tasks: DataFrame
    windows: DataFrame
    split: DataFrame
    settings: str


def backtest_frames(spark: SparkSession, data_dir: str, prepared: DataFrame | None = None) -> BacktestFrames:
    """Selected series, tasks, windows and the train/validation split over a prepared dataset."""
    t = Tables(spark, data_dir)
    selected = cat.select_series(t.model_catalog, t.selection)
    prepared = prepared if prepared is not None else prepared_frame(spark, data_dir, series=selected)
    tasks = T.expand_tasks(selected)
    windows = T.series_windows(selected)
    split = T.backtest_split(prepared, windows)
    return BacktestFrames(prepared, selected, tasks, windows, split, preparation_settings(*tenant_lists(t.selection)))


# ---------------------------------------------------------------- family fits


def family_rows(f: BacktestFrames, family: str) -> DataFrame:
    """Usable split rows of every task run by ``family``, one copy per model type of the family."""
    fam_tasks = f.tasks.where(T.family_of(F.col("model_type")) == family).select(*FIT_KEY).distinct()
    return f.split.where(T.usable()).join(fam_tasks, WINDOW_KEY, "inner")


def fit_family(rows: DataFrame, family: str, n_trees: int = 100, lasso: float = trend.LASSO) -> tuple[DataFrame, DataFrame]:
    """(predictions, models) of one family; models carry status and error per task.

    A task without validation rows has a failed run, which keeps no model, so its model is not fitted.
    """
    if family == "linear":
        preds, coefs = linear.fit_predict(rows, FIT_KEY, materialize=cut_lineage)
        return preds, _finished(coefs)
    if family == "mean":
        preds, means = mean.fit_predict(rows, FIT_KEY, materialize=cut_lineage)
        return preds, _finished(means)
    result = cut_lineage(grouped.fit_grouped(rows, FIT_KEY, family, n_trees=n_trees, lasso=lasso, to_score=True))
    preds, models = grouped.split_result(result, FIT_KEY)
    # Forecasts are read several times, and each time without the far larger models.
    return keep_table(preds), models


def _finished(coefficients: DataFrame) -> DataFrame:
    return coefficients.select(*FIT_KEY, "intercept", "coefficients", F.lit("FINISHED").alias("status"), F.lit(None).cast("string").alias("error"))


def task_scores(preds: DataFrame) -> DataFrame:
    """MSE, MAPE and the number of scored rows per task."""
    return preds.groupBy(*FIT_KEY).agg(
        F.count(F.lit(1)).alias("n_scored"),
        mse(F.col("y"), F.col("yhat")).alias("mse"),
        mape(F.col("y"), F.col("yhat")).alias("mape"),
    )


def run_id_expr(experiment: str, fingerprint: str) -> F.Column:
    """Run id determined by experiment, series, window, model type and data fingerprint."""
    return F.md5(
        F.to_json(
            F.struct(
                F.lit(experiment).alias("e"),
                *[F.col(k) for k in FIT_KEY],
                F.lit(fingerprint).alias("fp"),
            ),
            {"ignoreNullFields": "false"},
        )
    )


def _date_text(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def run_records(
    f: BacktestFrames,
    task_keys: DataFrame,
    scores: DataFrame,
    models: DataFrame,
    experiment: str,
    fingerprint: str,
    started: dt.datetime,
) -> DataFrame:
    """One run per distinct task: run-log columns plus details (mse, counts, window, error).

    A failed run's id also depends on the reason, which leaves the task's own
    id free for the run that finishes later.
    """
    stats = T.window_stats(f.split)
    j = (
        task_keys.join(stats, WINDOW_KEY, "left")
        .join(models.select(*FIT_KEY, F.col("status").alias("__fit_status"), F.col("error").alias("__fit_error")), FIT_KEY, "left")
        .join(scores, FIT_KEY, "left")
    )
    n_train = F.coalesce(F.col("n_train"), F.lit(0))
    n_val = F.coalesce(F.col("n_val"), F.lit(0))
    error = (
        F.when(n_train == 0, F.lit("no usable training rows"))
        .when(n_val == 0, F.lit("no usable validation rows"))
        .when(F.col("__fit_status").isNull(), F.lit("model was not fitted"))
        .when(F.col("__fit_status") != "FINISHED", F.col("__fit_error"))
    )
    finished = error.isNull()
    own_id = run_id_expr(experiment, fingerprint)
    return j.select(
        F.when(finished, own_id).otherwise(F.md5(F.concat(own_id, error))).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        F.when(finished, F.lit("FINISHED")).otherwise(F.lit("FAILED")).alias("status"),
        F.lit(started).cast("timestamp").alias("start_time"),
        F.current_timestamp().alias("end_time"),
        *SERIES,
        "model_type",
        _date_text("train_start_dt").alias("train_start_dt"),
        _date_text("train_end_dt").alias("train_end_dt"),
        _date_text("test_start_dt").alias("test_start_dt"),
        _date_text("test_end_dt").alias("test_end_dt"),
        F.lit(fingerprint).alias("dataset_md5"),
        F.lit(None).cast("string").alias("avg_mape"),
        F.when(finished, F.col("mape")).alias("mape"),
        F.when(finished, F.col("mse")).alias("mse"),
        "window_start",
        "window_end",
        n_train.cast("bigint").alias("n_train"),
        n_val.cast("bigint").alias("n_val"),
        F.coalesce(F.col("n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        error.alias("error"),
    )


RUN_LOG_COLUMNS = [f.name for f in RUN_HISTORY.fields]
RUN_DETAIL_COLUMNS = ["run_id", "experiment", "window_start", "window_end", "mse", "n_train", "n_val", "n_dropped", "error"]


def append_runs(spark: SparkSession, runs: DataFrame, log_path: str) -> DataFrame:
    """Append runs whose run_id is not yet in the log; existing rows are never rewritten.

    The new rows are materialized before writing, so the anti join reads the
    log as it was and a retry of the same runs appends nothing.
    """
    new = runs.select(*RUN_LOG_COLUMNS)
    if path_exists(spark, log_path):
        existing = spark.read.schema(RUN_HISTORY).parquet(log_path).select("run_id")
        new = new.join(existing, "run_id", "left_anti")
    new = cut_lineage(new.dropDuplicates(["run_id"]))
    new.write.mode("append").parquet(log_path)
    return new


# ---------------------------------------------------------------- jobs


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows named by the selection, with their model lists and validation windows."""
    t = Tables(spark, data_dir)
    return cat.select_series(t.model_catalog, t.selection)


def expand_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One task per selected series, validation window and model type, repeats kept."""
    return T.expand_tasks(select_series(spark, data_dir))


def dispatch_task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per model type and the family that runs them."""
    return T.dispatch_task_counts(expand_tasks(spark, data_dir))


def backtest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window train and validation rows of every selected series and window."""
    return backtest_frames(spark, data_dir).split


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed first and last dates and sizes of every train and validation set."""
    return T.split_bounds(backtest_frames(spark, data_dir).split)


def task_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task with its usable train and validation rows and the rows left out."""
    f = backtest_frames(spark, data_dir)
    return T.task_readiness(f.tasks, f.split)


def _mean_baseline(f: BacktestFrames) -> tuple[DataFrame, DataFrame]:
    rows = f.split.where(T.usable()).withColumn("model_type", F.lit(MEAN_BASELINE))
    return fit_family(rows, "mean")


def backtest_mean_baseline(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Constant mean forecast per selected series and window, scored; runs and predictions are logged."""
    out_dir = out_dir or new_work_dir(spark, "backtest")
    prepared = prepare_dataset(spark, data_dir, out_dir=out_dir, export_csv=False)
    f = backtest_frames(spark, data_dir, prepared)
    paths, own = _log_backtest(spark, f, ["mean"], experiment, out_dir)
    preds = spark.read.parquet(paths["predictions"]).join(own, "run_id", "left_semi")
    return preds.groupBy(*WINDOW_KEY).agg(
        F.first("yhat").alias("yhat"),
        F.count(F.lit(1)).alias("n_val"),
        mse(F.col("y"), F.col("yhat")).alias("mse"),
        mape(F.col("y"), F.col("yhat")).alias("mape"),
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation row of each window with a usable train row: actual beside the mean forecast."""
    f = backtest_frames(spark, data_dir)
    means = (
        f.split.where(T.usable() & (F.col("split") == T.TRAIN))
        .groupBy(*WINDOW_KEY)
        .agg(F.avg(LABEL).alias("yhat"))
    )
    return (
        f.split.where(F.col("split") == T.VALIDATION)
        .join(means, WINDOW_KEY, "inner")
        .select(*WINDOW_KEY, "forecast_dt", F.col(LABEL).alias("y"), "yhat")
    )


def _family_job(spark: SparkSession, data_dir: str, family: str, experiment: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "backtest")
    prepared = prepare_dataset(spark, data_dir, out_dir=out_dir, export_csv=False)
    f = backtest_frames(spark, data_dir, prepared)
    paths, own = _log_backtest(spark, f, [family], experiment, out_dir)
    preds = spark.read.parquet(paths["predictions"]).join(own, "run_id", "left_semi")
    return preds.select(*WINDOW_KEY, "model_type", "forecast_dt", "y", "yhat")


def backtest_linear_regression(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Least-squares fit per series and window on the nine features; validation predictions."""
    return _family_job(spark, data_dir, "linear", experiment, out_dir).drop("model_type")


def backtest_random_forest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Regression forest per series and window; validation predictions."""
    return _family_job(spark, data_dir, "forest", experiment, out_dir).drop("model_type")


def backtest_trend_seasonal(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Trend with weekly and yearly seasonality per series and window, from dates and labels alone."""
    return _family_job(spark, data_dir, "trend_seasonal", experiment, out_dir).drop("model_type")


def backtest_custom_model(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Registered plug-in models per series and window; validation predictions with the model name."""
    return _family_job(spark, data_dir, "custom", experiment, out_dir)


def family_scores(f: BacktestFrames, family: str, **options) -> DataFrame:
    """Per task of one family with usable train and validation rows: their counts, MSE and MAPE."""
    preds, _ = fit_family(family_rows(f, family), family, **options)
    counts = T.usable_counts(f.split).select(*WINDOW_KEY, "n_train")
    return task_scores(preds).join(counts, WINDOW_KEY).select(*WINDOW_KEY, "n_train", F.col("n_scored").alias("n_val"), "mse", "mape")


def backtest_random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a seeded forest on every selected series and window, so that its runs can be checked one by one."""
    return family_scores(backtest_frames(spark, data_dir), "forest")


#: Penalty on slope changes for a trend that bends only where the history insists.
STIFF_TREND = 0.2


def backtest_trend_seasonal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a stiff trend with weekly and yearly seasons on every selected series and window."""
    return family_scores(backtest_frames(spark, data_dir), "trend_seasonal", lasso=STIFF_TREND).drop("n_train")


def backtest_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest custom models: least squares where the catalog names a module for the series, otherwise the mean label.

    ``source`` tells whether the series' own model ran or the one its name stands for.
    """
    f = backtest_frames(spark, data_dir)
    module = Tables(spark, data_dir).model_catalog.groupBy(*SERIES).agg(F.min(grouped.MODULE).alias(grouped.MODULE))
    custom = f.tasks.where(F.col("model_type").isNotNull() & (T.family_of(F.col("model_type")) == "custom"))
    tasks = cut_lineage(custom.select(*FIT_KEY).distinct().join(module, SERIES))
    # Names stand for code that somebody wrote, so there are few.
    names = [row.model_type for row in tasks.select("model_type").distinct().collect()]
    registry = {(name, None): plugins.ModelPlugin(name, plugins.mean_fit, plugins.mean_predict) for name in names}
    registry[plugins.MODULE + "*", None] = plugins.ModelPlugin("least squares", plugins.ols_fit, plugins.ols_predict)
    key = [*FIT_KEY, grouped.MODULE]
    rows = f.split.where(T.usable()).join(tasks, WINDOW_KEY)
    preds, models = grouped.split_result(cut_lineage(grouped.fit_grouped(rows, key, "custom", plugins=registry)), key)
    ready = T.task_readiness(tasks, f.split).join(models.select(*FIT_KEY, F.col("status").alias("fit")), FIT_KEY, "left")
    finished = F.col("ready") & F.coalesce(F.col("fit") == "FINISHED", F.lit(False))
    return ready.join(task_scores(preds).select(*FIT_KEY, "mse"), FIT_KEY, "left").select(
        *FIT_KEY,
        F.when(F.col(grouped.MODULE).isNotNull(), F.lit("series")).otherwise(F.lit("name")).alias("source"),
        F.when(finished, F.lit("FINISHED")).otherwise(F.lit("FAILED")).alias("status"),
        "n_val",
        F.when(finished, F.col("mse")).alias("mse"),
    )


BUILT_IN = ["linear", "forest", "trend_seasonal"]
ALL_FAMILIES = [*BUILT_IN, "custom"]


def _without_logged(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Rows whose run_id is not yet in ``table``; each append is atomic, so a retry adds nothing twice."""
    if not path_exists(spark, table):
        return df
    return df.join(spark.read.parquet(table).select("run_id"), "run_id", "left_anti")


#: A forest can have 50,000 nodes and more.
MODELS_PER_FILE = 100


@dataclass
class FittedBacktest:
    """What a backtest found: a run for every task, validation predictions, and the models of finished runs."""

    runs: DataFrame
    predictions: DataFrame
    models: DataFrame


def fit_backtest(
    f: BacktestFrames, families: list[str], experiment: str, task_filter: DataFrame | None = None, other_tasks: DataFrame | None = None
) -> FittedBacktest:
    """Fit the tasks of the families, or those of them in ``task_filter``.

    ``other_tasks``, which no family fits, get failed runs.  Run ids are a function
    of the task and the data fingerprint, so the same backtest has the same runs.
    """
    # Every family, the scores and the window counts read the split from here.
    f = replace(f, split=cut_lineage(f.split))
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fingerprint = dataset_fingerprint(f.prepared).first()["fingerprint"]
    run_id = run_id_expr(experiment, fingerprint)
    preds_all, models_all, keys_all = None, None, other_tasks
    for family in families:
        if family == "mean":
            rows = f.split.where(T.usable()).withColumn("model_type", F.lit(MEAN_BASELINE))
            keys = f.windows.withColumn("model_type", F.lit(MEAN_BASELINE))
        else:
            rows = family_rows(f, family)
            keys = f.tasks.where(T.family_of(F.col("model_type")) == family).select(*FIT_KEY).distinct()
        if task_filter is not None:
            rows = rows.join(task_filter.select(*FIT_KEY).distinct(), FIT_KEY, "left_semi")
            keys = keys.join(task_filter.select(*FIT_KEY).distinct(), FIT_KEY, "left_semi")
        preds, models = fit_family(rows, family)
        models = models.withColumn("family", F.lit(family))
        preds_all = preds if preds_all is None else preds_all.unionByName(preds)
        models_all = models if models_all is None else models_all.unionByName(models, allowMissingColumns=True)
        keys_all = keys if keys_all is None else keys_all.unionByName(keys)

    records = run_records(f, keys_all.distinct(), task_scores(preds_all), models_all, experiment, fingerprint, started)
    # The models of a backtest are large, so the runs go to them and they stay where they are.
    records = keep_table(records.dropDuplicates(["run_id"]))
    finished = records.where(F.col("status") == "FINISHED").select("run_id")
    models = models_all.withColumn("run_id", run_id).join(finished, "run_id", "left_semi").withColumn("preparation", F.lit(f.settings))
    absent = {field.name: F.lit(None).cast(field.dataType) for field in STORED_MODELS.fields if field.name not in models.columns}
    return FittedBacktest(records, preds_all.withColumn("run_id", run_id), models.withColumns(absent))


def _log_backtest(spark: SparkSession, f: BacktestFrames, families: list[str], experiment: str, out_dir: str, task_filter: DataFrame | None = None) -> tuple[dict[str, str], DataFrame]:
    """Fit the families, then append predictions, models, run details and runs under ``out_dir``.

    Returns the tables' paths and the ids of this job's runs, logged now or before.
    Every table skips the runs it already holds, and the run log, written last, is
    the commit point of the whole job.
    """
    fitted = fit_backtest(f, families, experiment, task_filter)
    paths = {k: f"{out_dir}/{k}" for k in ("runs", "run_details", "predictions", "models")}
    runs = cut_lineage(_without_logged(spark, fitted.runs, paths["runs"]))
    _without_logged(spark, fitted.predictions, paths["predictions"]).write.mode("append").parquet(paths["predictions"])
    # Readers take a file's models in large batches, so a file holds few.
    models = _without_logged(spark, fitted.models, paths["models"]).write.option("maxRecordsPerFile", MODELS_PER_FILE)
    models.mode("append").parquet(paths["models"])
    _without_logged(spark, runs.select(*RUN_DETAIL_COLUMNS), paths["run_details"]).write.mode("append").parquet(paths["run_details"])
    runs.select(*RUN_LOG_COLUMNS).write.mode("append").parquet(paths["runs"])
    return paths, fitted.runs.select("run_id")


def run_backtest(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    families: list[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole backtest: prepare, select, expand, split, fit every family, log everything.

    Returns this job's runs from the run log, with their details.
    """
    out_dir = out_dir or new_work_dir(spark, "backtest")
    prepared = prepare_dataset(spark, data_dir, out_dir=out_dir)
    f = backtest_frames(spark, data_dir, prepared)
    paths, own = _log_backtest(spark, f, families or ALL_FAMILIES, experiment, out_dir)
    runs = spark.read.schema(RUN_HISTORY).parquet(paths["runs"]).join(own, "run_id", "left_semi")
    details = spark.read.parquet(paths["run_details"]).drop("experiment")
    return runs.join(details, "run_id", "left")


def runs_append(spark: SparkSession, data_dir: str, experiment: str = "bt_mean_baseline", out_dir: str | None = None) -> DataFrame:
    """Append mean-baseline runs to a copy of the run history; a retry adds nothing twice."""
    out_dir = out_dir or new_work_dir(spark, "runs-append")
    log_path = f"{out_dir}/runs"
    if not path_exists(spark, log_path):
        Tables(spark, data_dir).run_history.write.parquet(log_path)
    prepared = prepare_dataset(spark, data_dir, out_dir=out_dir, export_csv=False)
    f = backtest_frames(spark, data_dir, prepared)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fingerprint = dataset_fingerprint(prepared).first()["fingerprint"]
    preds, models = _mean_baseline(f)
    keys = f.windows.withColumn("model_type", F.lit(MEAN_BASELINE))
    scores = cut_lineage(task_scores(preds))
    runs = run_records(f, keys.join(scores, WINDOW_KEY, "left_semi"), scores, models, experiment, fingerprint, started)
    append_runs(spark, runs, log_path)
    log = spark.read.schema(RUN_HISTORY).parquet(log_path)
    return log.select("run_id", "experiment", "status", *SERIES, "model_type", "test_start_dt", "test_end_dt", "mape")


def pending_tasks(tasks: DataFrame, split: DataFrame, runs: DataFrame, experiment: str) -> DataFrame:
    """Tasks without a finished run of ``experiment`` on the same observed validation bounds."""
    bounds = T.split_bounds(split).select(
        *WINDOW_KEY, _date_text("test_start_dt").alias("test_start_dt"), _date_text("test_end_dt").alias("test_end_dt")
    )
    with_bounds = tasks.join(bounds, WINDOW_KEY, "left")
    done = runs.where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED")).select(
        *SERIES, "model_type", "test_start_dt", "test_end_dt"
    )
    return with_bounds.join(done, SERIES + ["model_type", "test_start_dt", "test_end_dt"], "left_anti").select(*tasks.columns)


def resume_backtest(spark: SparkSession, data_dir: str, experiment: str = "bt_2025_02_multi") -> DataFrame:
    """Tasks of an experiment that still lack a finished run, so a restart runs only those."""
    f = backtest_frames(spark, data_dir)
    return pending_tasks(f.tasks, f.split, Tables(spark, data_dir).run_history, experiment)


def run_pending(spark: SparkSession, data_dir: str, experiment: str, run_log: str, out_dir: str | None = None) -> DataFrame:
    """Run only the pending tasks of ``experiment`` and append their runs to ``run_log``."""
    out_dir = out_dir or new_work_dir(spark, "resume")
    prepared = prepare_dataset(spark, data_dir, out_dir=out_dir, export_csv=False)
    f = backtest_frames(spark, data_dir, prepared)
    history = spark.read.schema(RUN_HISTORY).parquet(run_log) if path_exists(spark, run_log) else Tables(spark, data_dir).run_history
    pending = cut_lineage(pending_tasks(f.tasks, f.split, history, experiment))
    paths, own = _log_backtest(spark, f, ALL_FAMILIES, experiment, out_dir, task_filter=pending)
    new_runs = spark.read.schema(RUN_HISTORY).parquet(paths["runs"]).join(own, "run_id", "left_semi")
    return append_runs(spark, new_runs, run_log)


def model_store(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Backtest every built-in family, save each run's fitted model keyed by run_id, load the store back and re-score.

    Each stored model predicts its run's validation rows again; ``same`` tells
    whether those predictions equal the ones logged at fitting time, so a model
    that does not survive the round trip shows up at once.
    """
    out_dir = out_dir or new_work_dir(spark, "model-store")
    f = backtest_frames(spark, data_dir, prepare_dataset(spark, data_dir, out_dir=out_dir, export_csv=False))
    paths, own = _log_backtest(spark, f, BUILT_IN, experiment, out_dir)

    def stored_models() -> DataFrame:
        return spark.read.parquet(paths["models"]).join(own, "run_id", "left_semi")

    rows = f.split.where(T.usable() & (F.col("split") == T.VALIDATION)).join(
        stored_models().select("run_id", *FIT_KEY), WINDOW_KEY, "inner"
    )
    # The forecasts are read twice, the stored models once.
    reloaded = keep_table(predict_from_store(rows, stored_models()))
    models = stored_models()
    logged = spark.read.parquet(paths["predictions"]).join(own, "run_id", "left_semi")

    def per_day(df: DataFrame) -> DataFrame:
        # Per run and day: count, sum, least and greatest prediction; combined
        # map-side, so repeated days never gather into one list.
        return df.groupBy("run_id", "forecast_dt").agg(
            F.count(F.lit(1)).alias("n"), F.sum("yhat").alias("s"), F.min("yhat").alias("lo"), F.max("yhat").alias("hi")
        )

    a, b = per_day(reloaded).alias("a"), per_day(logged).alias("b")
    equal = F.col("a.n") == F.col("b.n")
    for c in ("s", "lo", "hi"):
        equal = equal & (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-9 * F.abs(F.col(f"b.{c}")))
    same = a.join(b, ["run_id", "forecast_dt"], "full_outer").groupBy("run_id").agg(F.min(F.coalesce(equal, F.lit(False))).alias("same"))
    scores = reloaded.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_val"), mse(F.col("y"), F.col("yhat")).alias("mse"))
    return models.join(scores, "run_id").join(same, "run_id").select("run_id", *FIT_KEY, "n_val", "mse", "same")


# ---------------------------------------------------------------- DuckDB statements used in tests

_FEATURE_LIST = "promotion_target_day, promotion_day_type, discount_rate, sellout, year, month, week, day, weekday"
_USABLE = (
    "sellout_raw IS NOT NULL AND NOT isnan(sellout_raw) AND promotion_target_day IS NOT NULL "
    "AND promotion_day_type IS NOT NULL AND discount_rate IS NOT NULL AND NOT isnan(discount_rate) "
    "AND sellout IS NOT NULL AND NOT isnan(sellout) AND year IS NOT NULL AND month IS NOT NULL "
    "AND week IS NOT NULL AND day IS NOT NULL AND weekday IS NOT NULL"
)

# Backtest tasks: one per window element and model element of each selected row.
EXPAND_TASKS_SQL = f"""
WITH sel AS ({SELECT_SERIES_SQL}),
w AS (SELECT *, unnest(range(len(validation_windows))) AS wi FROM sel),
m AS (SELECT *, unnest(range(len(model_type))) AS mi FROM w)
SELECT customer_id, store_id, sku,
       struct_extract(validation_windows[wi + 1], 'start') AS window_start,
       struct_extract(validation_windows[wi + 1], 'end') AS window_end,
       CAST(wi AS INTEGER) AS window_no, model_type[mi + 1] AS model_type, CAST(mi AS INTEGER) AS model_no
FROM m
"""

# Tasks per model type with the family that runs them.
DISPATCH_TASK_COUNTS_SQL = f"""
SELECT model_type,
  CASE model_type WHEN 'linear_regression' THEN 'linear' WHEN 'random_forest' THEN 'forest'
                  WHEN 'prophet_test' THEN 'trend_seasonal' ELSE 'custom' END AS family,
  count(*) AS n_tasks
FROM ({EXPAND_TASKS_SQL}) GROUP BY model_type
"""

# Expanding-window train and validation rows of every selected series and window.
BACKTEST_SPLIT_SQL = f"""
WITH sel AS ({SELECT_SERIES_SQL}),
win AS (
  SELECT DISTINCT customer_id, store_id, sku, struct_extract(w, 'start') AS window_start, struct_extract(w, 'end') AS window_end
  FROM (SELECT customer_id, store_id, sku, unnest(validation_windows) AS w FROM sel)
), p AS ({PREPARED_DATASET_SQL})
SELECT win.customer_id, win.store_id, win.sku, win.window_start, win.window_end,
       CASE WHEN p.forecast_dt < win.window_start THEN 'train' ELSE 'validation' END AS split,
       p.forecast_dt, p.promotion_target_day, p.promotion_day_type, p.discount_rate, p.sellout,
       p.year, p.month, p.week, p.day, p.weekday, p.sellout_raw
FROM p JOIN win ON p.customer_id = win.customer_id AND p.store_id = win.store_id AND p.sku = win.sku
WHERE p.forecast_dt < win.window_start OR (p.forecast_dt >= win.window_start AND p.forecast_dt < win.window_end)
"""

# Observed date bounds and sizes of each train and validation set.
SPLIT_BOUNDS_SQL = f"""
SELECT customer_id, store_id, sku, window_start, window_end,
  min(forecast_dt) FILTER (WHERE split = 'train') AS train_start_dt,
  max(forecast_dt) FILTER (WHERE split = 'train') AS train_end_dt,
  min(forecast_dt) FILTER (WHERE split = 'validation') AS test_start_dt,
  max(forecast_dt) FILTER (WHERE split = 'validation') AS test_end_dt,
  count(*) FILTER (WHERE split = 'train') AS n_train,
  count(*) FILTER (WHERE split = 'validation') AS n_val
FROM ({BACKTEST_SPLIT_SQL}) GROUP BY ALL
"""

# Usable row counts per task.
TASK_READINESS_SQL = f"""
WITH c AS (
  SELECT customer_id, store_id, sku, window_start, window_end,
    count(*) FILTER (WHERE split = 'train' AND {_USABLE}) AS n_train,
    count(*) FILTER (WHERE split = 'validation' AND {_USABLE}) AS n_val,
    count(*) FILTER (WHERE NOT ({_USABLE})) AS n_dropped
  FROM ({BACKTEST_SPLIT_SQL}) GROUP BY ALL
)
SELECT t.*, coalesce(c.n_train, 0) AS n_train, coalesce(c.n_val, 0) AS n_val, coalesce(c.n_dropped, 0) AS n_dropped,
       coalesce(c.n_train, 0) > 0 AND coalesce(c.n_val, 0) > 0 AS ready
FROM ({EXPAND_TASKS_SQL}) t LEFT JOIN c
  ON t.customer_id = c.customer_id AND t.store_id = c.store_id AND t.sku = c.sku
 AND t.window_start IS NOT DISTINCT FROM c.window_start AND t.window_end IS NOT DISTINCT FROM c.window_end
"""

_TRAIN_MEANS = f"""
SELECT customer_id, store_id, sku, window_start, window_end, avg(sellout_raw) AS yhat
FROM ({BACKTEST_SPLIT_SQL}) WHERE split = 'train' AND {_USABLE} GROUP BY ALL
"""

# Constant mean forecast scored per series and window.
BACKTEST_MEAN_BASELINE_SQL = f"""
SELECT s.customer_id, s.store_id, s.sku, s.window_start, s.window_end, m.yhat, count(*) AS n_val,
  avg((s.sellout_raw - m.yhat) ^ 2) AS mse,
  100 * avg(CASE WHEN s.sellout_raw <> 0 THEN abs(s.sellout_raw - m.yhat) / abs(s.sellout_raw)
                 WHEN m.yhat <> 0 THEN 'inf'::DOUBLE END) AS mape
FROM ({BACKTEST_SPLIT_SQL}) s JOIN ({_TRAIN_MEANS}) m USING (customer_id, store_id, sku, window_start, window_end)
WHERE s.split = 'validation' AND {_USABLE.replace("sellout_raw", "s.sellout_raw")}
GROUP BY s.customer_id, s.store_id, s.sku, s.window_start, s.window_end, m.yhat
"""

# Every validation row beside the mean of the usable training labels.
BASELINE_PREDICTIONS_SQL = f"""
SELECT s.customer_id, s.store_id, s.sku, s.window_start, s.window_end, s.forecast_dt, s.sellout_raw AS y, m.yhat
FROM ({BACKTEST_SPLIT_SQL}) s JOIN ({_TRAIN_MEANS}) m USING (customer_id, store_id, sku, window_start, window_end)
WHERE s.split = 'validation'
"""
