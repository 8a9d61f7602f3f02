"""Small row and column operators shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["customer_id", "store_id", "sku"]


def filter_date_range(df: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows with ``start <= column < end``; either bound may be absent; null dates drop out."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return df.where(cond)


def filter_series(df: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rows of the listed series (exact codes), as a semi join so rows never multiply."""
    return df.join(series.select(*keys).distinct(), list(keys), "left_semi")


def flatten_run_columns(df: DataFrame, prefixes: Sequence[str] = ("params.", "metrics.", "tags.")) -> DataFrame:
    """Strip name prefixes such as ``params.`` and ``metrics.``; two columns may not end up with one name."""
    names = []
    for c in df.columns:
        new = c
        for p in prefixes:
            if c.startswith(p):
                new = c[len(p) :]
                break
        names.append(new)
    clash = {n for n in names if names.count(n) > 1}
    if clash:
        raise ValueError(f"flattening would merge columns: {sorted(clash)}")
    return df.toDF(*names)


def sort_rows(df: DataFrame, column: str, keys: Sequence[str] = SERIES) -> DataFrame:
    """Ascending by ``column`` with missing values last, then by the series key, for output only."""
    return df.orderBy(F.col(column).asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
