"""Backtest tasks and expanding-window splits.

A task is one (series, validation window, model type).  For a window
[start, end), a series' prepared rows dated before ``start`` are the
training set and those in [start, end) the validation set; earlier
windows' validation days are later windows' training days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.schemas import FEATURES, LABEL

SERIES = ["customer_id", "store_id", "sku"]
WINDOW_KEY = SERIES + ["window_start", "window_end"]
TRAIN, VALIDATION = "train", "validation"

# Model families by catalog name; any other name is a user plug-in.
FAMILIES = {
    "linear_regression": "linear",
    "random_forest": "forest",
    "prophet_test": "trend_seasonal",
}


def family_of(model_type) -> F.Column:
    expr = None
    for name, fam in FAMILIES.items():
        expr = (F.when(model_type == name, F.lit(fam))) if expr is None else expr.when(model_type == name, F.lit(fam))
    return expr.otherwise(F.lit("custom"))


def expand_tasks(selected: DataFrame) -> DataFrame:
    """One task per (window element, model element) of each selected row, repeats kept."""
    return (
        selected.select(*SERIES, F.posexplode("validation_windows").alias("window_no", "w"), "model_type")
        .select(
            *SERIES,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("window_no").cast("int").alias("window_no"),
            F.posexplode("model_type").alias("model_no", "model_type"),
        )
        .select(*SERIES, "window_start", "window_end", "window_no", "model_type", F.col("model_no").cast("int").alias("model_no"))
    )


def dispatch_task_counts(tasks: DataFrame) -> DataFrame:
    """Tasks per model type and the family that runs them."""
    return tasks.groupBy("model_type").agg(F.count(F.lit(1)).alias("n_tasks")).select(
        "model_type", family_of(F.col("model_type")).alias("family"), "n_tasks"
    )


def series_windows(selected: DataFrame) -> DataFrame:
    """Distinct (series, window) pairs of the selected series; repeated windows count once."""
    return (
        selected.select(*SERIES, F.explode("validation_windows").alias("w"))
        .select(*SERIES, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
        .distinct()
    )


def backtest_split(prepared: DataFrame, windows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Prepared rows of each selected series, labelled train or validation per window; ``carried`` names more columns to keep.

    Equi-join on the series key with the window bounds as a post-join
    condition; a window whose end precedes its start yields only train rows.
    """
    dt = F.col("forecast_dt")
    start, end = F.col("window_start"), F.col("window_end")
    joined = prepared.join(windows, SERIES, "inner").where((dt < start) | ((dt >= start) & (dt < end)))
    return joined.select(
        *WINDOW_KEY,
        F.when(dt < start, F.lit(TRAIN)).otherwise(F.lit(VALIDATION)).alias("split"),
        "forecast_dt",
        *FEATURES,
        LABEL,
        *carried,
    )


def usable(cols: list[str] | None = None) -> F.Column:
    """A row is usable for fitting when the label and every feature are present."""
    cond = None
    for c in (cols or [LABEL] + FEATURES):
        col = F.col(c)
        ok = col.isNotNull() & ~F.isnan(col) if c in ("discount_rate", "sellout", LABEL) else col.isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def split_bounds(split: DataFrame) -> DataFrame:
    """Observed first and last dates and sizes of each train and validation set."""
    is_train = F.col("split") == TRAIN
    is_val = F.col("split") == VALIDATION
    return split.groupBy(*WINDOW_KEY).agg(
        F.min(F.when(is_train, F.col("forecast_dt"))).alias("train_start_dt"),
        F.max(F.when(is_train, F.col("forecast_dt"))).alias("train_end_dt"),
        F.min(F.when(is_val, F.col("forecast_dt"))).alias("test_start_dt"),
        F.max(F.when(is_val, F.col("forecast_dt"))).alias("test_end_dt"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_val).alias("n_val"),
    )


def usable_counts(split: DataFrame) -> DataFrame:
    """Usable train and validation rows and unusable rows per (series, window)."""
    ok = usable()
    return split.groupBy(*WINDOW_KEY).agg(
        F.count_if(ok & (F.col("split") == TRAIN)).alias("n_train"),
        F.count_if(ok & (F.col("split") == VALIDATION)).alias("n_val"),
        F.count_if(~ok).alias("n_dropped"),
    )


def window_stats(split: DataFrame) -> DataFrame:
    """Observed bounds of both sets and usable/unusable row counts per (series, window), in one pass."""
    is_train = F.col("split") == TRAIN
    is_val = F.col("split") == VALIDATION
    ok = usable()
    return split.groupBy(*WINDOW_KEY).agg(
        F.min(F.when(is_train, F.col("forecast_dt"))).alias("train_start_dt"),
        F.max(F.when(is_train, F.col("forecast_dt"))).alias("train_end_dt"),
        F.min(F.when(is_val, F.col("forecast_dt"))).alias("test_start_dt"),
        F.max(F.when(is_val, F.col("forecast_dt"))).alias("test_end_dt"),
        F.count_if(ok & is_train).alias("n_train"),
        F.count_if(ok & is_val).alias("n_val"),
        F.count_if(~ok).alias("n_dropped"),
    )


def task_readiness(tasks: DataFrame, split: DataFrame) -> DataFrame:
    """Every task with its usable row counts; tasks without prepared rows get zeros."""
    counts = usable_counts(split)
    t, c = tasks.alias("t"), counts.alias("c")
    cond = None
    for k in WINDOW_KEY:
        e = F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}"))
        cond = e if cond is None else cond & e
    joined = t.join(c, cond, "left")
    n_train = F.coalesce(F.col("c.n_train"), F.lit(0)).cast("bigint")
    n_val = F.coalesce(F.col("c.n_val"), F.lit(0)).cast("bigint")
    return joined.select(
        *[F.col(f"t.{k}").alias(k) for k in tasks.columns],
        n_train.alias("n_train"),
        n_val.alias("n_val"),
        F.coalesce(F.col("c.n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        ((n_train > 0) & (n_val > 0)).alias("ready"),
    )
