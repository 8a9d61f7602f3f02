"""Preparation jobs: from promotion and sales tables to the modelling dataset.

``prepare_dataset`` is the main job.  The other jobs expose its stages
(tenant scans, the spine join, interpolation, calendar parts) and the
checks run on its output (missing values, fingerprint, file round trips).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.operators import prepare as prep
from panelcast.operators.fingerprint import dataset_fingerprint as fingerprint_rows
from panelcast.operators.frames import filter_date_range
from panelcast.operators.profile import incomplete_rows as rows_with_missing
from panelcast.operators.profile import null_profile as missing_per_column
from panelcast.operators.profile import zero_sales_days as zero_label_rows
from panelcast.schemas import PREPARED
from panelcast.session import new_work_dir
from panelcast.sources import files
from panelcast.sources.tables import Tables
from panelcast.sources.tenants import TenantList, tenant_lists


def _tenants(tables: Tables, customers: TenantList | None, stores: TenantList | None) -> tuple[TenantList, TenantList]:
    if customers is not None and stores is not None:
        return customers, stores
    c, s = tenant_lists(tables.selection)
    return (customers if customers is not None else c, stores if stores is not None else s)


def prepared_frame(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date | None = prep.DEFAULT_CUTOFF,
    customers: TenantList | None = None,
    stores: TenantList | None = None,
    with_prices: bool = False,
    series: DataFrame | None = None,
    recorded: bool = False,
) -> DataFrame:
    """The prepared dataset, or only the listed series of it, as a lazy plan (nothing written)."""
    t = Tables(spark, data_dir)
    c, s = _tenants(t, customers, stores)
    return prep.prepare_frame(
        t.sellout_timeseries, t.sellout_derived, c, s, cutoff, prices=t.sellout_raw if with_prices else None, series=series, recorded=recorded
    )


def preparation_settings(customers: TenantList, stores: TenantList, cutoff: dt.date | None = prep.DEFAULT_CUTOFF) -> str:
    """What a dataset was prepared with, as the text that is kept with the models trained on it."""
    settings = {"customers": customers, "stores": stores, "cutoff": cutoff and cutoff.isoformat(), "join": "left", "fill": "position"}
    return json.dumps(settings, ensure_ascii=False, sort_keys=True)


def replay_preparation(tables: Tables, settings: str) -> DataFrame:
    """Prepare the rows that arrived since a model's dataset was cut off, the way its settings say.

    Older rows are not read, so they never fill a gap of newer ones.
    """
    kept = json.loads(settings)
    new_from = kept["cutoff"] and dt.date.fromisoformat(kept["cutoff"])
    promotions, sales = (filter_date_range(df, "forecast_dt", start=new_from) for df in (tables.sellout_timeseries, tables.sellout_derived))
    return prep.prepare_frame(promotions, sales, kept["customers"], kept["stores"], cutoff=None, join=kept["join"], fill=kept["fill"])


def default_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    version: str | None = None,
    out_dir: str | None = None,
    cutoff: dt.date | None = prep.DEFAULT_CUTOFF,
    export_csv: bool = True,
) -> DataFrame:
    """Build the prepared dataset, store it as snapshot ``version`` and export it as CSV.

    Returns the snapshot read back, so later stages start from the written
    table instead of replaying the joins and windows.
    """
    out_dir = out_dir or new_work_dir(spark, "prepared")
    version = version or default_version()
    df = prepared_frame(spark, data_dir, cutoff)
    path = files.write_snapshot(df, f"{out_dir}/snapshots", version)
    snap = spark.read.schema(PREPARED).parquet(path)
    if export_csv:
        files.write_csv(snap, f"{out_dir}/export/version={version}")
    return snap


def compare_versions(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per series, the rows that only one of two dataset versions has, counting repeats.

    Both versions are summed as +1 and -1 per distinct row, so equal rows cancel
    out before anything is compared.
    """
    signed = new.withColumn("balance", F.lit(1)).unionByName(old.withColumn("balance", F.lit(-1)))
    rest = signed.groupBy(*PREPARED.names).agg(F.sum("balance").alias("balance")).where("balance != 0")
    return rest.groupBy("customer_id", "store_id", "sku").agg(
        F.sum(F.greatest("balance", F.lit(0))).alias("added"),
        F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("removed"),
        F.min("forecast_dt").alias("first_dt"),
    )


def dataset_version_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What another month of data changed in the prepared dataset, per series.

    Stores the dataset up to two cutoffs as two labelled versions and compares them.
    """
    out_dir = out_dir or new_work_dir(spark, "versions")
    cutoffs = {"new": prep.DEFAULT_CUTOFF, "old": dt.date(2025, 1, 1)}
    new, old = (prepare_dataset(spark, data_dir, label, out_dir, cutoff, export_csv=False) for label, cutoff in cutoffs.items())
    return compare_versions(new, old)


def prepare_dataset_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared dataset widened with the six daily price columns."""
    return prepared_frame(spark, data_dir, with_prices=True)


def scan_promotions(spark: SparkSession, data_dir: str, customers: TenantList | None = None, stores: TenantList | None = None) -> DataFrame:
    """Promotion calendar rows of the chosen tenants (default: the selection's lists)."""
    t = Tables(spark, data_dir)
    c, s = _tenants(t, customers, stores)
    return prep.scan_promotions(t.sellout_timeseries, c, s)


def scan_sales(spark: SparkSession, data_dir: str, customers: TenantList | None = None, stores: TenantList | None = None) -> DataFrame:
    """Daily sales rows of the chosen tenants, NaN measures as null."""
    t = Tables(spark, data_dir)
    c, s = _tenants(t, customers, stores)
    return prep.scan_sales(t.sellout_derived, c, s)


def scan_prices(spark: SparkSession, data_dir: str, customers: TenantList | None = None, stores: TenantList | None = None) -> DataFrame:
    """Daily price rows of the chosen tenants, NaN as null."""
    t = Tables(spark, data_dir)
    c, s = _tenants(t, customers, stores)
    return prep.scan_prices(t.sellout_raw, c, s)


def join_promotions_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole promotion calendar left-joined to daily sales; no tenant filter, no cutoff."""
    t = Tables(spark, data_dir)
    return prep.join_promotions_sales(t.sellout_timeseries, t.sellout_derived)


def interpolate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table filled by position per series, with a flag on imputed labels."""
    return prep.interpolate_sales(Tables(spark, data_dir).sellout_derived)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every distinct day of the promotion calendar."""
    days = Tables(spark, data_dir).sellout_timeseries.select("forecast_dt").where(F.col("forecast_dt").isNotNull()).distinct()
    return days.select("forecast_dt", *calendar_columns("forecast_dt"))


def zero_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose recorded units are exactly zero."""
    return zero_label_rows(Tables(spark, data_dir).sellout_derived)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows that still miss a value in any column."""
    return rows_with_missing(prepared_frame(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the prepared dataset, with the row count."""
    return missing_per_column(prepared_frame(spark, data_dir))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprint and row count of the prepared dataset."""
    return fingerprint_rows(prepared_frame(spark, data_dir))


def dataset_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared dataset as CSV (header, no index) and read it back with declared types."""
    path = new_work_dir(spark, "csv-export")
    files.write_csv(prepared_frame(spark, data_dir), path)
    return files.read_csv(spark, path, PREPARED)


def dataset_snapshot_read(
    spark: SparkSession,
    data_dir: str,
    version: str = "v1",
    working_copy: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the prepared dataset as snapshot ``version``, then load it for training.

    The load prefers the working copy and falls back to the snapshot only
    when the working copy is missing.
    """
    out_dir = out_dir or new_work_dir(spark, "prepared")
    files.write_snapshot(prepared_frame(spark, data_dir), f"{out_dir}/snapshots", version)
    working_copy = working_copy or f"{out_dir}/working"
    return files.read_dataset_version(spark, PREPARED, f"{out_dir}/snapshots", version, working_copy)


_PRICES = [
    "max_price",
    "today_price",
    "discount_value_skudiscount",
    "discount_rate_skudiscount",
    "discount_value_alldiscount",
    "gift_price",
]


def _nan_null(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {alias or c.split('.')[-1]}"


def _fill(v: str, t: str) -> str:
    return (
        f"CASE WHEN {v} IS NOT NULL THEN {v} WHEN p_{t} IS NULL THEN NULL WHEN n_{t} IS NULL THEN pv_{t} "
        f"ELSE pv_{t} + (nv_{t} - pv_{t}) * (pos - p_{t}) / (n_{t} - p_{t}) END AS {v}"
    )


def _same_day(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in ("sku", "store_id", "customer_id", "forecast_dt"))


def prepared_dataset_sql(with_prices: bool = False) -> str:
    """DuckDB SQL stating the prepared dataset (optionally with prices) over the source tables."""
    tenant = "customer_id IN (SELECT customer_id FROM selection) AND store_id IN (SELECT store_id FROM selection)"
    price_cte = price_join = price_cols = price_order = price_out = ""
    if with_prices:
        price_cte = f""", prices AS (
  SELECT sku, customer_id, store_id, forecast_dt, {", ".join(_nan_null(c) for c in _PRICES)}
  FROM sellout_raw WHERE {tenant}
)"""
        price_join = f" LEFT JOIN prices pr ON {_same_day('sp', 'pr')}"
        price_cols = ", " + ", ".join(f"pr.{c}" for c in _PRICES)
        price_order = ", " + ", ".join(f"{c} ASC NULLS LAST" for c in _PRICES)
        price_out = ", " + ", ".join(_PRICES)
    return f"""
WITH spine AS (
  SELECT sku, store_id, customer_id, forecast_dt, promotion_target_day, promotion_day_type, discount_rate
  FROM sellout_timeseries WHERE {tenant}
), sales AS (
  SELECT sku, store_id, customer_id, forecast_dt, {_nan_null("sellout")}, {_nan_null("sellout_raw")}
  FROM sellout_derived WHERE {tenant}
){price_cte}, j AS (
  SELECT sp.*, sa.sellout, sa.sellout_raw{price_cols}
  FROM spine sp LEFT JOIN sales sa ON {_same_day('sp', 'sa')}{price_join}
  WHERE sp.forecast_dt < DATE '2025-02-01'
), n AS (
  SELECT *, row_number() OVER (PARTITION BY sku, store_id, customer_id
      ORDER BY forecast_dt, sellout_raw ASC NULLS LAST, sellout ASC NULLS LAST{price_order},
               promotion_target_day ASC NULLS LAST, promotion_day_type ASC NULLS LAST, discount_rate ASC NULLS LAST) AS pos
  FROM j
), w AS (
  SELECT *,
    max(CASE WHEN sellout IS NOT NULL THEN pos END) OVER f AS p_s,
    last_value(sellout IGNORE NULLS) OVER f AS pv_s,
    min(CASE WHEN sellout IS NOT NULL THEN pos END) OVER b AS n_s,
    first_value(sellout IGNORE NULLS) OVER b AS nv_s,
    max(CASE WHEN sellout_raw IS NOT NULL THEN pos END) OVER f AS p_r,
    last_value(sellout_raw IGNORE NULLS) OVER f AS pv_r,
    min(CASE WHEN sellout_raw IS NOT NULL THEN pos END) OVER b AS n_r,
    first_value(sellout_raw IGNORE NULLS) OVER b AS nv_r
  FROM n
  WINDOW f AS (PARTITION BY sku, store_id, customer_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY sku, store_id, customer_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sku, store_id, customer_id, forecast_dt, promotion_target_day, promotion_day_type, discount_rate,
  {_fill("sellout", "s")},
  {_fill("sellout_raw", "r")},
  CAST(year(forecast_dt) AS INTEGER) AS year, CAST(month(forecast_dt) AS INTEGER) AS month,
  CAST(weekofyear(forecast_dt) AS INTEGER) AS week, CAST(day(forecast_dt) AS INTEGER) AS day,
  CAST(isodow(forecast_dt) - 1 AS INTEGER) AS weekday{price_out}
FROM w
"""


# The prepared dataset, and the same widened with daily prices.
PREPARED_DATASET_SQL = prepared_dataset_sql()
PREPARED_WITH_PRICES_SQL = prepared_dataset_sql(with_prices=True)

# Sales filled by position per series, with the imputed-label flag.
INTERPOLATED_SALES_SQL = """
WITH j AS (
  SELECT sku, store_id, customer_id, forecast_dt,
         CASE WHEN isnan(sellout) THEN NULL ELSE sellout END AS sellout,
         CASE WHEN isnan(sellout_raw) THEN NULL ELSE sellout_raw END AS sellout_raw
  FROM sellout_derived WHERE forecast_dt IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY sku, store_id, customer_id
      ORDER BY forecast_dt, sellout_raw ASC NULLS LAST, sellout ASC NULLS LAST) AS pos
  FROM j
), w AS (
  SELECT *,
    max(CASE WHEN sellout IS NOT NULL THEN pos END) OVER f AS p_s,
    last_value(sellout IGNORE NULLS) OVER f AS pv_s,
    min(CASE WHEN sellout IS NOT NULL THEN pos END) OVER b AS n_s,
    first_value(sellout IGNORE NULLS) OVER b AS nv_s,
    max(CASE WHEN sellout_raw IS NOT NULL THEN pos END) OVER f AS p_r,
    last_value(sellout_raw IGNORE NULLS) OVER f AS pv_r,
    min(CASE WHEN sellout_raw IS NOT NULL THEN pos END) OVER b AS n_r,
    first_value(sellout_raw IGNORE NULLS) OVER b AS nv_r
  FROM n
  WINDOW f AS (PARTITION BY sku, store_id, customer_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY sku, store_id, customer_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sku, store_id, customer_id, forecast_dt, s AS sellout, r AS sellout_raw,
       (sellout_raw IS NULL AND r IS NOT NULL) AS sellout_raw_imputed
FROM (
  SELECT *,
    CASE WHEN sellout IS NOT NULL THEN sellout WHEN p_s IS NULL THEN NULL WHEN n_s IS NULL THEN pv_s
         ELSE pv_s + (nv_s - pv_s) * (pos - p_s) / (n_s - p_s) END AS s,
    CASE WHEN sellout_raw IS NOT NULL THEN sellout_raw WHEN p_r IS NULL THEN NULL WHEN n_r IS NULL THEN pv_r
         ELSE pv_r + (nv_r - pv_r) * (pos - p_r) / (n_r - p_r) END AS r
  FROM w
)
"""

# Calendar parts of each distinct spine day.
CALENDAR_FEATURES_SQL = """
SELECT forecast_dt, CAST(year(forecast_dt) AS INTEGER) AS year, CAST(month(forecast_dt) AS INTEGER) AS month,
       CAST(weekofyear(forecast_dt) AS INTEGER) AS week, CAST(day(forecast_dt) AS INTEGER) AS day,
       CAST(isodow(forecast_dt) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT forecast_dt FROM sellout_timeseries WHERE forecast_dt IS NOT NULL)
"""

_TENANT_FILTER = "customer_id IN (SELECT customer_id FROM selection) AND store_id IN (SELECT store_id FROM selection)"

# Promotion calendar of the selection's tenants.
SCAN_PROMOTIONS_SQL = f"""
SELECT sku, store_id, customer_id, forecast_dt, promotion_target_day, promotion_day_type, discount_rate
FROM sellout_timeseries WHERE {_TENANT_FILTER}
"""

# Daily sales of the selection's tenants, NaN as null.
SCAN_SALES_SQL = f"""
SELECT sku, store_id, customer_id,
       CASE WHEN isnan(sellout) THEN NULL ELSE sellout END AS sellout,
       CASE WHEN isnan(sellout_raw) THEN NULL ELSE sellout_raw END AS sellout_raw,
       forecast_dt
FROM sellout_derived WHERE {_TENANT_FILTER}
"""

# Daily prices of the selection's tenants, NaN as null.
SCAN_PRICES_SQL = f"""
SELECT sku,
  CASE WHEN isnan(max_price) THEN NULL ELSE max_price END AS max_price,
  CASE WHEN isnan(today_price) THEN NULL ELSE today_price END AS today_price,
  CASE WHEN isnan(discount_value_skudiscount) THEN NULL ELSE discount_value_skudiscount END AS discount_value_skudiscount,
  CASE WHEN isnan(discount_rate_skudiscount) THEN NULL ELSE discount_rate_skudiscount END AS discount_rate_skudiscount,
  CASE WHEN isnan(discount_value_alldiscount) THEN NULL ELSE discount_value_alldiscount END AS discount_value_alldiscount,
  CASE WHEN isnan(gift_price) THEN NULL ELSE gift_price END AS gift_price,
  customer_id, store_id, forecast_dt
FROM sellout_raw WHERE {_TENANT_FILTER}
"""

# Whole promotion calendar left-joined to sales, null keys equal.
JOIN_PROMOTIONS_SALES_SQL = """
SELECT sp.sku, sp.store_id, sp.customer_id, sp.forecast_dt, sp.promotion_target_day, sp.promotion_day_type, sp.discount_rate,
       CASE WHEN isnan(sa.sellout) THEN NULL ELSE sa.sellout END AS sellout,
       CASE WHEN isnan(sa.sellout_raw) THEN NULL ELSE sa.sellout_raw END AS sellout_raw
FROM sellout_timeseries sp LEFT JOIN sellout_derived sa
  ON sp.sku IS NOT DISTINCT FROM sa.sku AND sp.store_id IS NOT DISTINCT FROM sa.store_id
 AND sp.customer_id IS NOT DISTINCT FROM sa.customer_id AND sp.forecast_dt IS NOT DISTINCT FROM sa.forecast_dt
"""

# Sales rows whose label is exactly zero.
ZERO_SALES_DAYS_SQL = """
SELECT sku, store_id, customer_id, sellout, sellout_raw, forecast_dt
FROM sellout_derived WHERE sellout_raw = 0 AND NOT isnan(sellout_raw)
"""

# Prepared rows with any missing value.
INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM ({PREPARED_DATASET_SQL}) p
WHERE sku IS NULL OR store_id IS NULL OR customer_id IS NULL OR forecast_dt IS NULL
   OR promotion_target_day IS NULL OR promotion_day_type IS NULL OR discount_rate IS NULL OR isnan(discount_rate)
   OR sellout IS NULL OR isnan(sellout) OR sellout_raw IS NULL OR isnan(sellout_raw)
   OR year IS NULL OR month IS NULL OR week IS NULL OR day IS NULL OR weekday IS NULL
"""

# Missing values per prepared column.
NULL_PROFILE_SQL = f"""
WITH p AS ({PREPARED_DATASET_SQL}), t AS (SELECT count(*) AS n FROM p)
SELECT c.column, c.n_missing, t.n AS n_rows, 14 AS n_columns FROM (
  SELECT 'sku' AS column, count(*) FILTER (WHERE sku IS NULL) AS n_missing FROM p
  UNION ALL SELECT 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM p
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM p
  UNION ALL SELECT 'forecast_dt', count(*) FILTER (WHERE forecast_dt IS NULL) FROM p
  UNION ALL SELECT 'promotion_target_day', count(*) FILTER (WHERE promotion_target_day IS NULL) FROM p
  UNION ALL SELECT 'promotion_day_type', count(*) FILTER (WHERE promotion_day_type IS NULL) FROM p
  UNION ALL SELECT 'discount_rate', count(*) FILTER (WHERE discount_rate IS NULL OR isnan(discount_rate)) FROM p
  UNION ALL SELECT 'sellout', count(*) FILTER (WHERE sellout IS NULL OR isnan(sellout)) FROM p
  UNION ALL SELECT 'sellout_raw', count(*) FILTER (WHERE sellout_raw IS NULL OR isnan(sellout_raw)) FROM p
  UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM p
  UNION ALL SELECT 'month', count(*) FILTER (WHERE month IS NULL) FROM p
  UNION ALL SELECT 'week', count(*) FILTER (WHERE week IS NULL) FROM p
  UNION ALL SELECT 'day', count(*) FILTER (WHERE day IS NULL) FROM p
  UNION ALL SELECT 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM p
) c CROSS JOIN t
"""
