"""The prepared modelling dataset.

The promotion calendar is the spine of the daily panel.  Each spine row of
the chosen tenants is left-joined to every sales row of the same series and
day (null equal to null, repeats multiplying), cut off at a date, its gaps
filled by position within the series, and given calendar parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.values import nan_to_null
from panelcast.operators.frames import filter_date_range, filter_series
from panelcast.operators.interpolate import interpolate_by_position, series_parts
from panelcast.operators.joins import left_join_null_safe
from panelcast.schemas import PRICE_COLUMNS
from panelcast.sources.tenants import TenantList, filter_tenants

JOIN_KEYS = ["sku", "store_id", "customer_id", "forecast_dt"]
SERIES = ["sku", "store_id", "customer_id"]
DEFAULT_CUTOFF = dt.date(2025, 2, 1)
FILLS = ("position", "none")
SPINE_COLUMNS = [
    "sku",
    "store_id",
    "customer_id",
    "forecast_dt",
    "promotion_target_day",
    "promotion_day_type",
    "discount_rate",
]


def scan_promotions(promotions: DataFrame, customers: TenantList, stores: TenantList) -> DataFrame:
    """Promotion calendar of the chosen tenants, seven columns unchanged."""
    return filter_tenants(promotions, customers, stores).select(*SPINE_COLUMNS)


def scan_sales(sales: DataFrame, customers: TenantList, stores: TenantList) -> DataFrame:
    """Daily sales of the chosen tenants; NaN measures become null."""
    return filter_tenants(sales, customers, stores).select(
        "sku",
        "store_id",
        "customer_id",
        nan_to_null("sellout").alias("sellout"),
        nan_to_null("sellout_raw").alias("sellout_raw"),
        "forecast_dt",
    )


def scan_prices(prices: DataFrame, customers: TenantList, stores: TenantList) -> DataFrame:
    """Daily prices of the chosen tenants; NaN becomes null."""
    return filter_tenants(prices, customers, stores).select(
        "sku",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "customer_id",
        "store_id",
        "forecast_dt",
    )


def join_promotions_sales(spine: DataFrame, sales: DataFrame) -> DataFrame:
    """Spine left-joined to sales on series and day, null equal to null; NaN sales become null."""
    right = sales.select(
        *JOIN_KEYS,
        nan_to_null("sellout").alias("sellout"),
        nan_to_null("sellout_raw").alias("sellout_raw"),
    )
    return left_join_null_safe(spine.select(*SPINE_COLUMNS), right, JOIN_KEYS)


def interpolation_order(extra: list[str] | None = None, with_promotions: bool = True):
    """Row order within a series: date, then label, then cleaned units, ascending, nulls last.

    Further columns only break ties between rows that agree on those three,
    which keeps the numbering, and so the fill, deterministic.
    """
    cols = ["forecast_dt", "sellout_raw", "sellout"] + list(extra or [])
    if with_promotions:
        cols += ["promotion_target_day", "promotion_day_type", "discount_rate"]
    return [F.col(c).asc_nulls_last() for c in cols]


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add a value column and a null flag per key, so plain equality on them is null-safe equality."""
    names = []
    for k in keys:
        dtype = dict(df.dtypes)[k]
        default = F.lit(dt.date(1970, 1, 1)) if dtype == "date" else F.lit("")
        df = df.withColumn(f"__v_{k}", F.coalesce(F.col(k), default)).withColumn(f"__n_{k}", F.col(k).isNull())
        names += [f"__v_{k}", f"__n_{k}"]
    return df, names


def prepare_frame(
    promotions: DataFrame,
    sales: DataFrame,
    customers: TenantList,
    stores: TenantList,
    cutoff: dt.date | None = DEFAULT_CUTOFF,
    prices: DataFrame | None = None,
    series: DataFrame | None = None,
    join: str = "left",
    fill: str = "position",
    recorded: bool = False,
) -> DataFrame:
    """Build the 14-column prepared dataset (plus the six price columns when ``prices`` is given).

    The cutoff is applied to both scans before the join: a sales row at or
    after the cutoff can only match a spine row that the cutoff removes, so
    filtering early is exact and lets the date predicate reach the scans.
    Interpolation runs after the cutoff, so later rows never fill earlier gaps.
    With ``series`` only the listed series are prepared; gaps are filled within
    a series, so their rows are the same as in the whole dataset.
    ``join`` is ``left`` or, to keep only days with a sales row, ``inner``;
    ``fill`` is ``position`` or ``none``.  ``recorded`` adds the column
    ``label_recorded``, false where a label was missing before gaps were filled.

    The join runs on plain key columns that encode null-safe equality, and
    the spine is clustered by the series part of the key.  When the session
    allows co-partitioning on a subset of join keys
    (``spark.sql.requireAllClusterKeysForCoPartition=false``) the sales side
    is shuffled to match, the join and the per-series windows share that one
    partitioning, and the joined rows are not shuffled again.  A small sales
    side is broadcast instead and only the spine moves.
    """
    spine = scan_promotions(promotions, customers, stores)
    sold = scan_sales(sales, customers, stores)
    if cutoff is not None:
        spine = filter_date_range(spine, "forecast_dt", end=cutoff)
        sold = filter_date_range(sold, "forecast_dt", end=cutoff)
    if series is not None:
        spine, sold = filter_series(spine, series), filter_series(sold, series)
    parts = series_parts(spine)
    spine, key_cols = _keyed(spine, JOIN_KEYS)
    sold, _ = _keyed(sold.select(*JOIN_KEYS, "sellout", "sellout_raw"), JOIN_KEYS)
    series_cols = key_cols[:6]
    # A task sorts its rows of both sides, so many rows need more tasks here too.
    spread = spine.repartition(*series_cols) if parts is None else spine.repartition(parts, *key_cols)
    joined = spread.join(sold.drop(*JOIN_KEYS), key_cols, join)
    extra_order: list[str] = []
    if prices is not None:
        priced = scan_prices(prices, customers, stores)
        if cutoff is not None:
            priced = filter_date_range(priced, "forecast_dt", end=cutoff)
        priced, _ = _keyed(priced.select(*JOIN_KEYS, *PRICE_COLUMNS), JOIN_KEYS)
        joined = joined.join(priced.drop(*JOIN_KEYS), key_cols, "left")
        extra_order = list(PRICE_COLUMNS)
    if recorded:
        joined = joined.withColumn("label_recorded", F.col("sellout_raw").isNotNull())
    if fill not in FILLS:
        raise ValueError(f"unknown way to fill gaps: {fill!r}")
    gaps = ["sellout", "sellout_raw"]
    filled = joined
    if fill == "position":
        filled = interpolate_by_position(joined, series_cols, interpolation_order(extra_order), gaps, parts)
    cols = [F.col(c) for c in SPINE_COLUMNS] + [F.col("sellout"), F.col("sellout_raw")]
    cols += calendar_columns("forecast_dt")
    cols += [F.col(c) for c in extra_order] + [F.col("label_recorded")] * recorded
    return filled.select(*cols)


def interpolate_sales(sales: DataFrame) -> DataFrame:
    """Per-series positional fill of ``sellout`` and ``sellout_raw`` over the sales table itself.

    Rows with a null date are left out; NaN counts as null.  Adds
    ``sellout_raw_imputed``, true exactly where a missing label was filled.
    """
    rows = sales.where(F.col("forecast_dt").isNotNull()).select(
        "sku",
        "store_id",
        "customer_id",
        "forecast_dt",
        nan_to_null("sellout").alias("sellout"),
        nan_to_null("sellout_raw").alias("sellout_raw"),
        (F.col("sellout_raw").isNull() | F.isnan("sellout_raw")).alias("__was_missing"),
    )
    filled = interpolate_by_position(rows, SERIES, interpolation_order(with_promotions=False), ["sellout", "sellout_raw"], series_parts(rows))
    return filled.select(
        "sku",
        "store_id",
        "customer_id",
        "forecast_dt",
        "sellout",
        "sellout_raw",
        (F.col("__was_missing") & F.col("sellout_raw").isNotNull()).alias("sellout_raw_imputed"),
    )

