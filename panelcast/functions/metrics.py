"""Forecast error expressions, aggregated per task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(y: Column, yhat: Column) -> Column:
    return F.pow(y - yhat, 2)


def ape_term(y: Column, yhat: Column) -> Column:
    """|y - yhat| / |y|, with the zero-actual rule.

    A zero actual gives +infinity when the forecast differs from zero and is
    skipped (null) when the forecast is zero too.
    """
    return (
        F.when(y != 0, F.abs(y - yhat) / F.abs(y))
        .when(yhat != 0, F.lit(float("inf")))
    )


def mse(y: Column, yhat: Column) -> Column:
    return F.avg(squared_error(y, yhat))


def mape(y: Column, yhat: Column) -> Column:
    """100 x mean absolute percentage error; null when every term is skipped."""
    return F.lit(100.0) * F.avg(ape_term(y, yhat))
