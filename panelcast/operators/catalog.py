"""Model catalog and backtest selection.

The catalog lists, per series, the model types to try.  The selection is a
small hand-written table naming (customer, store) pairs, optional product
code lists and validation windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.values import is_valid_number
from panelcast.sources.tenants import TenantList, filter_tenants

SERIES = ["customer_id", "store_id", "sku"]
DEFAULT_MODELS = ["random_forest"]
DEFAULT_PREPROCESSING = "pre_processing.py"


def distinct_store_items(items: DataFrame, customers: TenantList, stores: TenantList) -> DataFrame:
    """Distinct (customer_id, store_id, ssku) listed by the chosen tenants; null ssku is one value."""
    return filter_tenants(items, customers, stores).select("customer_id", "store_id", "ssku").distinct()


def build_catalog(store_items: DataFrame, preprocessing: str = DEFAULT_PREPROCESSING, models: list[str] | None = None) -> DataFrame:
    """One catalog entry per distinct listed product with the default model list."""
    models = models or DEFAULT_MODELS
    return store_items.select(
        "customer_id",
        "store_id",
        F.col("ssku").alias("sku"),
        F.array(*[F.lit(m) for m in models]).alias("model_type"),
        F.lit(preprocessing).alias("dat_preprocessing"),
    )


def catalog_coverage(catalog: DataFrame, promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per distinct catalog series: spine rows, labelled sales rows and distinct models asked for."""
    models = (
        catalog.select(*SERIES, F.explode_outer("model_type").alias("m"))
        .groupBy(*SERIES)
        .agg(F.count_distinct("m").cast("int").alias("n_models"))
    )
    spine = promotions.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("spine_rows"))
    labels = sales.where(is_valid_number("sellout_raw")).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("label_rows"))
    return (
        models.join(spine, SERIES, "left")
        .join(labels, SERIES, "left")
        .select(
            *SERIES,
            F.coalesce("spine_rows", F.lit(0)).cast("bigint").alias("spine_rows"),
            F.coalesce("label_rows", F.lit(0)).cast("bigint").alias("label_rows"),
            "n_models",
            (F.col("n_models") == 0).alias("no_models"),
        )
    )


def selection_validation(selection: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per problem found in the selection (see the module docstring of the job)."""
    pairs = catalog.select("customer_id", "store_id").distinct()
    cat_skus = catalog.select("customer_id", "store_id", "sku").distinct()
    sel = selection.withColumn("__sel_id", F.monotonically_increasing_id())
    not_all = ~F.coalesce(F.col("all"), F.lit(False))

    def problem(df: DataFrame, name: str, sku=None, ws=None, we=None) -> DataFrame:
        return df.select(
            "customer_id",
            "store_id",
            F.lit(name).alias("problem"),
            (sku if sku is not None else F.lit(None).cast("string")).alias("sku"),
            (ws if ws is not None else F.lit(None).cast("date")).alias("window_start"),
            (we if we is not None else F.lit(None).cast("date")).alias("window_end"),
        )

    windows = sel.select("customer_id", "store_id", F.explode("validation_windows").alias("w"))
    empty_window = problem(
        windows.where(~(F.col("w.end") > F.col("w.start"))), "empty_window", ws=F.col("w.start"), we=F.col("w.end")
    )
    no_windows = problem(sel.where(F.size("validation_windows") == 0), "no_windows")
    unknown_pair = problem(sel.join(pairs, ["customer_id", "store_id"], "left_anti"), "unknown_pair")
    no_skus = problem(
        sel.where(not_all & (F.col("sku_list").isNull() | (F.size("sku_list") == 0))), "no_skus"
    )
    listed = (
        sel.where(not_all)
        .select("__sel_id", "customer_id", "store_id", F.explode("sku_list").alias("sku"))
        .distinct()
    )
    unknown = listed.alias("a").join(
        cat_skus.alias("b"),
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.store_id") == F.col("b.store_id"))
        & (F.col("a.sku") == F.col("b.sku")),
        "left_anti",
    )
    unknown_sku = problem(unknown, "unknown_sku", sku=F.col("sku"))
    return empty_window.unionByName(no_windows).unionByName(unknown_pair).unionByName(no_skus).unionByName(unknown_sku)


def select_series(catalog: DataFrame, selection: DataFrame) -> DataFrame:
    """Catalog rows named by a selection row: its pair matches and, unless ``all``, its code is listed.

    One row per (catalog row, selecting row) pair with the catalog's model
    list and the selecting row's validation windows.  The selection is a
    small hand-written table.
    """
    sel = selection.select("customer_id", "store_id", "all", "sku_list", "validation_windows")
    picked = F.coalesce(F.col("all"), F.lit(False)) | F.coalesce(F.array_contains(F.col("sku_list"), F.col("sku")), F.lit(False))
    return catalog.join(sel, ["customer_id", "store_id"], "inner").where(picked).select(
        *SERIES, "model_type", "validation_windows"
    )
