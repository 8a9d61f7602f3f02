"""Constant mean forecast: the mean training label of each task, as pure aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.schemas import LABEL


def fit_predict(rows: DataFrame, key: Sequence[str], materialize=None) -> tuple[DataFrame, DataFrame]:
    """Predictions for non-train rows and one model row (the mean as intercept) per task."""
    key = list(key)
    means = rows.where(F.col("split") == "train").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(LABEL).alias("intercept")
    ).withColumn("coefficients", F.array().cast("array<double>"))
    if materialize is not None:
        means = materialize(means)
    preds = rows.where(F.col("split") != "train").join(means, key, "inner").select(
        *key, "forecast_dt", F.col(LABEL).alias("y"), F.col("intercept").alias("yhat")
    )
    return preds, means
