"""Data-quality views of a table: missing values, zero-sales days, incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.values import is_missing


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column``, ``n_missing`` (null or NaN), ``n_rows``, ``n_columns``.

    A single aggregation pass computes every count, then a small unpivot
    turns the one wide row into one row per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n_rows")]
    aggs += [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("n_missing")) for i, f in enumerate(fields)])
    return wide.select(F.col("__n_rows").alias("n_rows"), F.inline(pairs)).select(
        "column",
        "n_missing",
        "n_rows",
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one null (or NaN) column; other rows are absent."""
    cond = None
    for f in df.schema.fields:
        c = is_missing(F.col(f.name), f.dataType)
        cond = c if cond is None else cond | c
    return df.where(cond)


def zero_sales_days(sales: DataFrame) -> DataFrame:
    """Sales rows whose label is exactly zero (negative zero included, null and NaN not)."""
    return sales.where(F.col("sellout_raw") == F.lit(0.0))


def price_above_list(prices: DataFrame) -> DataFrame:
    """Price rows whose selling price exceeds the list price, with the excess."""
    tp, mp = F.col("today_price"), F.col("max_price")
    ok = tp.isNotNull() & mp.isNotNull() & ~F.isnan(tp) & ~F.isnan(mp)
    return prices.where(ok & (tp > mp)).select(
        "customer_id", "store_id", "sku", "forecast_dt", "max_price", "today_price", (tp - mp).alias("excess")
    )


