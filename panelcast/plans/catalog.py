"""Catalog jobs: store listings to the model catalog, catalog checks and the selection check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import catalog as cat
from panelcast.schemas import CATALOG_OUT, MODEL_CATALOG
from panelcast.session import new_work_dir
from panelcast.sources import files
from panelcast.sources.tables import Tables
from panelcast.sources.tenants import TenantList, tenant_lists


def _tenants(t: Tables, customers: TenantList | None, stores: TenantList | None):
    c, s = tenant_lists(t.selection)
    return (customers if customers is not None else c, stores if stores is not None else s)


def distinct_store_items(spark: SparkSession, data_dir: str, customers: TenantList | None = None, stores: TenantList | None = None) -> DataFrame:
    """Distinct product codes listed by the chosen tenants (null code kept as one value)."""
    t = Tables(spark, data_dir)
    c, s = _tenants(t, customers, stores)
    return cat.distinct_store_items(t.products_store_item, c, s)


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    preprocessing: str = cat.DEFAULT_PREPROCESSING,
    out_path: str | None = None,
) -> DataFrame:
    """Generate the catalog from store listings and write it as JSON records; returns it as read back."""
    catalog = cat.build_catalog(distinct_store_items(spark, data_dir), preprocessing)
    out_path = out_path or new_work_dir(spark, "catalog")
    files.write_json(catalog, out_path)
    return files.read_json(spark, out_path, CATALOG_OUT)


def catalog_json_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the model catalog as JSON and read it back with its declared schema."""
    out_path = out_path or new_work_dir(spark, "catalog-json")
    files.write_json(Tables(spark, data_dir).model_catalog, out_path)
    return files.read_json(spark, out_path, MODEL_CATALOG)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog entry: calendar rows, labelled sales rows and distinct models asked for."""
    t = Tables(spark, data_dir)
    return cat.catalog_coverage(t.model_catalog, t.sellout_timeseries, t.sellout_derived)


def selection_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per problem in the hand-written selection (empty windows, unknown pairs or codes, missing lists)."""
    t = Tables(spark, data_dir)
    return cat.selection_validation(t.selection, t.model_catalog)


# Distinct listed codes of the selection's tenants.
DISTINCT_STORE_ITEMS_SQL = """
SELECT DISTINCT customer_id, store_id, ssku FROM products_store_item
WHERE customer_id IN (SELECT customer_id FROM selection) AND store_id IN (SELECT store_id FROM selection)
"""

# Catalog generated from the listings with the default model list.
BUILD_CATALOG_SQL = f"""
SELECT customer_id, store_id, ssku AS sku, ['random_forest'] AS model_type, 'pre_processing.py' AS dat_preprocessing
FROM ({DISTINCT_STORE_ITEMS_SQL})
"""

# Rows available and models asked for per catalog series.
CATALOG_COVERAGE_SQL = """
WITH m AS (
  SELECT customer_id, store_id, sku, CAST(count(DISTINCT mt) AS INTEGER) AS n_models
  FROM (SELECT customer_id, store_id, sku, unnest(CASE WHEN len(model_type) = 0 THEN [NULL] ELSE model_type END) AS mt FROM model_catalog)
  GROUP BY ALL
), sp AS (SELECT customer_id, store_id, sku, count(*) AS spine_rows FROM sellout_timeseries GROUP BY ALL),
lb AS (SELECT customer_id, store_id, sku, count(*) AS label_rows FROM sellout_derived
       WHERE sellout_raw IS NOT NULL AND NOT isnan(sellout_raw) GROUP BY ALL)
SELECT m.customer_id, m.store_id, m.sku, coalesce(sp.spine_rows, 0) AS spine_rows, coalesce(lb.label_rows, 0) AS label_rows,
       m.n_models, m.n_models = 0 AS no_models
FROM m LEFT JOIN sp USING (customer_id, store_id, sku) LEFT JOIN lb USING (customer_id, store_id, sku)
"""

# Catalog rows named by the selection, one per selecting row.
SELECT_SERIES_SQL = """
SELECT c.customer_id, c.store_id, c.sku, c.model_type, s.validation_windows
FROM model_catalog c JOIN selection s ON c.customer_id = s.customer_id AND c.store_id = s.store_id
WHERE coalesce(s."all", false) OR coalesce(list_contains(s.sku_list, c.sku), false)
"""

# Problems found in the hand-written selection.
SELECTION_VALIDATION_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS sel_id FROM selection),
pairs AS (SELECT DISTINCT customer_id, store_id FROM model_catalog)
SELECT customer_id, store_id, 'empty_window' AS problem, NULL::VARCHAR AS sku,
       struct_extract(w, 'start') AS window_start, struct_extract(w, 'end') AS window_end
FROM (SELECT customer_id, store_id, unnest(validation_windows) AS w FROM s)
WHERE NOT (struct_extract(w, 'end') > struct_extract(w, 'start'))
UNION ALL
SELECT customer_id, store_id, 'no_windows', NULL, NULL, NULL FROM s WHERE len(validation_windows) = 0
UNION ALL
SELECT customer_id, store_id, 'unknown_pair', NULL, NULL, NULL FROM s
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.customer_id = s.customer_id AND p.store_id = s.store_id)
UNION ALL
SELECT customer_id, store_id, 'no_skus', NULL, NULL, NULL FROM s
WHERE NOT coalesce("all", false) AND (sku_list IS NULL OR len(sku_list) = 0)
UNION ALL
SELECT customer_id, store_id, 'unknown_sku', sku, NULL, NULL FROM (
  SELECT DISTINCT sel_id, customer_id, store_id, sku FROM (
    SELECT sel_id, customer_id, store_id, unnest(sku_list) AS sku FROM s WHERE NOT coalesce("all", false))
) l
WHERE NOT EXISTS (SELECT 1 FROM model_catalog c WHERE c.customer_id = l.customer_id AND c.store_id = l.store_id AND c.sku = l.sku)
"""

# The catalog read back from JSON equals the catalog.
CATALOG_ROUNDTRIP_SQL = """
SELECT customer_id, store_id, sku, model_type, dat_preprocessing, custom_module_path FROM model_catalog
"""
