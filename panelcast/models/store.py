"""Scoring with models kept in the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.fitted import fitted_forecasts
from panelcast.schemas import LABEL


def predict_from_store(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``run_id, forecast_dt, y, yhat`` for ``rows`` (with ``run_id``, date, features, label) from stored models."""
    return fitted_forecasts(rows, models, [LABEL]).select("run_id", "forecast_dt", F.col(LABEL).alias("y"), "yhat")
