"""Audits of the daily source tables, run before modelling.

A series is (customer_id, store_id, sku) with null equal to null; codes are
compared exactly.  Every audit first reduces rows to one per series and day
with an aggregation that combines map-side, so repeated rows and hot keys
shrink before any exchange; per-series windows then only ever see one row
per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.values import is_valid_number
from panelcast.operators.joins import join_null_safe, semi_join_null_safe

SERIES = ["customer_id", "store_id", "sku"]
DAY_KEY = SERIES + ["forecast_dt"]


def duplicate_keys(df: DataFrame, source: str) -> DataFrame:
    """Series-day keys occurring in two or more rows of ``df``.

    ``n_rows`` counts the rows of the key and ``n_distinct`` the distinct
    whole rows among them (NaN equal to NaN, null equal to null), so 1 means
    exact repeats and more means conflicting versions.  Exact repeats are
    counted map-side first, so even a key repeated a huge number of times
    crosses the network as one row per distinct version.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*DAY_KEY)
        .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(source).alias("source"), *DAY_KEY, "n_rows", "n_distinct")
    )


def duplicate_key_audit(promotions: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    return (
        duplicate_keys(promotions, "sellout_timeseries")
        .unionByName(duplicate_keys(sales, "sellout_derived"))
        .unionByName(duplicate_keys(prices, "sellout_raw"))
    )


def unmatched_sales_rows(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales rows that no spine row matches on series and day (null equal to null)."""
    keys = promotions.select(*DAY_KEY)
    return semi_join_null_safe(sales, keys, DAY_KEY, how="left_anti")


def spine_date_gaps(promotions: DataFrame) -> DataFrame:
    """Runs of missing days strictly inside each series' promotion calendar."""
    days = promotions.select(*SERIES, "forecast_dt").where(F.col("forecast_dt").isNotNull()).distinct()
    w = Window.partitionBy(*SERIES).orderBy("forecast_dt")
    prev = F.lag("forecast_dt").over(w)
    return (
        days.withColumn("__prev", prev)
        .where(F.datediff("forecast_dt", "__prev") > 1)
        .select(
            *SERIES,
            F.date_add("__prev", 1).alias("gap_start"),
            F.date_sub("forecast_dt", 1).alias("gap_end"),
            (F.datediff("forecast_dt", "__prev") - 1).cast("int").alias("missing_days"),
        )
    )


def store_sku_overlap(promotions: DataFrame) -> DataFrame:
    """Product codes of one seller found in two or more stores, with the sorted store list.

    Distinct (seller, code, store) triples are formed first, so each group
    only ever holds one entry per store.
    """
    triples = promotions.where(F.col("sku").isNotNull()).select("customer_id", "sku", "store_id").distinct()
    return (
        triples.groupBy("customer_id", "sku")
        .agg(F.array_sort(F.collect_list("store_id")).alias("stores"))
        .select("customer_id", "sku", F.size("stores").cast("int").alias("n_stores"), "stores")
        .where(F.col("n_stores") >= 2)
    )


def series_quality_summary(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per spine series: calendar span and coverage, and label gaps in the sales table.

    Spine days and sales rows are tagged, unioned and reduced to one row per
    series and day (combined map-side); the span window and the per-series
    counts then run on that one partitioning by series.
    """
    spine = promotions.select(
        *DAY_KEY,
        F.lit(True).alias("in_spine"),
        F.lit(0).alias("n_sales"),
        F.lit(False).alias("has_label"),
        F.lit(False).alias("has_zero"),
    ).where(F.col("forecast_dt").isNotNull())
    sold = sales.select(
        *DAY_KEY,
        F.lit(False).alias("in_spine"),
        F.lit(1).alias("n_sales"),
        is_valid_number("sellout_raw").alias("has_label"),
        F.coalesce(F.col("sellout_raw") == 0.0, F.lit(False)).alias("has_zero"),
    )
    days = (
        spine.unionByName(sold)
        .groupBy(*DAY_KEY)
        .agg(
            F.max("in_spine").alias("in_spine"),
            F.sum("n_sales").alias("n_sales"),
            F.max("has_label").alias("has_label"),
            F.max("has_zero").alias("has_zero"),
        )
    )
    span = Window.partitionBy(*SERIES)
    spine_dt = F.when(F.col("in_spine"), F.col("forecast_dt"))
    days = days.withColumn("first_dt", F.min(spine_dt).over(span)).withColumn("last_dt", F.max(spine_dt).over(span))
    on_spine = F.col("in_spine")
    out = (
        days.groupBy(*SERIES)
        .agg(
            F.first("first_dt").alias("first_dt"),
            F.first("last_dt").alias("last_dt"),
            F.count_if(on_spine).alias("spine_days"),
            F.count_if(
                (F.col("n_sales") > 0) & F.col("forecast_dt").isNotNull() & F.col("forecast_dt").between(F.col("first_dt"), F.col("last_dt"))
            ).alias("sales_days"),
            F.count_if(on_spine & F.col("has_label")).alias("label_days"),
            F.count_if(on_spine & F.col("has_zero")).alias("zero_days"),
            F.count_if(on_spine & (F.col("n_sales") >= 2)).alias("repeated_days"),
        )
        .where(F.col("spine_days") > 0)
    )
    return out.select(
        *SERIES,
        "first_dt",
        "last_dt",
        "spine_days",
        (F.datediff("last_dt", "first_dt") + 1 - F.col("spine_days")).cast("bigint").alias("missing_spine_days"),
        "sales_days",
        "label_days",
        "zero_days",
        "repeated_days",
    )


def promotion_lift(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean recorded units on promoted versus normal days, per series.

    Spine rows are joined to sales rows of the same series and day (null
    equal to null, repeats multiplying, as in preparation); rows without a
    real label are left out.  ``lift`` is the promoted mean over the normal
    mean, null when the normal mean is missing or zero.
    """
    labelled = sales.where(is_valid_number("sellout_raw")).select(*DAY_KEY, "sellout_raw")
    spine = promotions.select(*DAY_KEY, "promotion_target_day").where(F.col("promotion_target_day").isNotNull())
    j = join_null_safe(spine, labelled, DAY_KEY, "inner")
    promo = F.col("promotion_target_day") == 1
    base = F.col("promotion_target_day") == 0
    out = j.groupBy(*SERIES).agg(
        F.count_if(promo).alias("n_promo_rows"),
        F.count_if(base).alias("n_base_rows"),
        F.avg(F.when(promo, F.col("sellout_raw"))).alias("avg_promo_units"),
        F.avg(F.when(base, F.col("sellout_raw"))).alias("avg_base_units"),
    )
    return out.withColumn(
        "lift",
        F.when(F.col("avg_base_units") != 0, F.col("avg_promo_units") / F.col("avg_base_units")),
    )


def stockout_runs(sales: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose recorded units are all zero, per series.

    A day is a zero day when it has a real label and every real label of
    the day is 0.  Consecutive zero days share ``day - row number``, the
    usual gaps-and-islands key, computed over one row per series and day.
    """
    days = (
        sales.where(F.col("forecast_dt").isNotNull() & is_valid_number("sellout_raw"))
        .select(*DAY_KEY, "sellout_raw")
        .groupBy(*DAY_KEY)
        .agg(F.max(F.abs("sellout_raw")).alias("__peak"))
        .where(F.col("__peak") == 0.0)
    )
    w = Window.partitionBy(*SERIES).orderBy("forecast_dt")
    island = F.date_sub(F.col("forecast_dt"), F.row_number().over(w))
    return (
        days.withColumn("__island", island)
        .groupBy(*SERIES, "__island")
        .agg(F.min("forecast_dt").alias("run_start"), F.max("forecast_dt").alias("run_end"), F.count(F.lit(1)).cast("int").alias("n_days"))
        .where(F.col("n_days") >= min_days)
        .drop("__island")
    )


def discount_rate_anomalies(promotions: DataFrame) -> DataFrame:
    """Promotion rows whose discount rate is not a fraction in [0, 1].

    Rates above 1 and up to 100 were most likely entered as percent; they
    get ``corrected_rate`` = rate / 100.  Other values are out of range.
    """
    r = F.col("discount_rate")
    problem = (
        F.when(F.isnan(r), F.lit("nan"))
        .when((r > 1) & (r <= 100), F.lit("percent_scale"))
        .when((r < 0) | (r > 100), F.lit("out_of_range"))
    )
    return promotions.where(r.isNotNull()).select(
        *SERIES,
        "forecast_dt",
        "discount_rate",
        F.when((r > 1) & (r <= 100), r / 100.0).alias("corrected_rate"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def units_by_day_type(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean recorded units per series and promotion day type, and its ratio to the series' normal days.

    Day types: 0 normal, 1 campaign, 2 site-wide event, 3 eve of an event.
    The join is the preparation join (null keys equal, repeats multiply);
    rows without a real label or a day type are left out.  The ratio uses
    the type-0 mean of the same series and is null when that mean is
    missing or zero.
    """
    labelled = sales.where(is_valid_number("sellout_raw")).select(*DAY_KEY, "sellout_raw")
    spine = promotions.select(*DAY_KEY, "promotion_day_type").where(F.col("promotion_day_type").isNotNull())
    per_type = (
        join_null_safe(spine, labelled, DAY_KEY, "inner")
        .groupBy(*SERIES, "promotion_day_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sellout_raw").alias("avg_units"))
    )
    normal = F.max(F.when(F.col("promotion_day_type") == 0, F.col("avg_units"))).over(Window.partitionBy(*SERIES))
    return per_type.withColumn("__normal", normal).select(
        *SERIES,
        "promotion_day_type",
        "n_rows",
        "avg_units",
        F.when(F.col("__normal") != 0, F.col("avg_units") / F.col("__normal")).alias("ratio_to_normal"),
    )
