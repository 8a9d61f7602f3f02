"""Data-quality jobs over the daily source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import audits
from panelcast.operators.profile import price_above_list
from panelcast.sources.tables import Tables


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-day keys repeated in any of the three daily tables, exact or conflicting."""
    t = Tables(spark, data_dir)
    return audits.duplicate_key_audit(t.sellout_timeseries, t.sellout_derived, t.sellout_raw)


def unmatched_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows that no promotion calendar row matches on series and day."""
    t = Tables(spark, data_dir)
    return audits.unmatched_sales_rows(t.sellout_timeseries, t.sellout_derived)


def spine_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each series' promotion calendar."""
    return audits.spine_date_gaps(Tables(spark, data_dir).sellout_timeseries)


def store_sku_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes one seller uses in several stores."""
    return audits.store_sku_overlap(Tables(spark, data_dir).sellout_timeseries)


def series_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar series: span, coverage, label days, zero days and repeated days."""
    t = Tables(spark, data_dir)
    return audits.series_quality_summary(t.sellout_timeseries, t.sellout_derived)


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows whose selling price exceeds the list price, with the excess."""
    return price_above_list(Tables(spark, data_dir).sellout_raw)


def _dup_sql(table: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS source, customer_id, store_id, sku, forecast_dt, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL)
GROUP BY customer_id, store_id, sku, forecast_dt HAVING sum(n) >= 2
"""


# Series-day keys repeated in any of the three daily tables.
DUPLICATE_KEY_AUDIT_SQL = (
    _dup_sql("sellout_timeseries", "sku, store_id, customer_id, forecast_dt, promotion_target_day, promotion_day_type, discount_rate")
    + " UNION ALL "
    + _dup_sql("sellout_derived", "sku, store_id, customer_id, sellout, sellout_raw, forecast_dt")
    + " UNION ALL "
    + _dup_sql(
        "sellout_raw",
        "sku, max_price, today_price, discount_value_skudiscount, discount_rate_skudiscount, discount_value_alldiscount, gift_price, customer_id, store_id, forecast_dt",
    )
)

# Sales rows without a spine row on the same series and day.
UNMATCHED_SALES_ROWS_SQL = """
SELECT d.* FROM sellout_derived d
WHERE NOT EXISTS (
  SELECT 1 FROM sellout_timeseries t
  WHERE t.sku IS NOT DISTINCT FROM d.sku AND t.store_id IS NOT DISTINCT FROM d.store_id
    AND t.customer_id IS NOT DISTINCT FROM d.customer_id AND t.forecast_dt IS NOT DISTINCT FROM d.forecast_dt)
"""

# Missing-day runs inside each series' calendar.
SPINE_DATE_GAPS_SQL = """
SELECT customer_id, store_id, sku, prev + 1 AS gap_start, forecast_dt - 1 AS gap_end,
       CAST(forecast_dt - prev - 1 AS INTEGER) AS missing_days
FROM (
  SELECT *, lag(forecast_dt) OVER (PARTITION BY customer_id, store_id, sku ORDER BY forecast_dt) AS prev
  FROM (SELECT DISTINCT customer_id, store_id, sku, forecast_dt FROM sellout_timeseries WHERE forecast_dt IS NOT NULL)
) WHERE forecast_dt - prev > 1
"""

# Codes of one seller found in several stores.
STORE_SKU_OVERLAP_SQL = """
SELECT customer_id, sku, CAST(count(DISTINCT store_id) AS INTEGER) AS n_stores, list_sort(list(DISTINCT store_id)) AS stores
FROM sellout_timeseries WHERE sku IS NOT NULL GROUP BY customer_id, sku HAVING count(DISTINCT store_id) >= 2
"""

# Price rows selling above the list price.
PRICE_CONSISTENCY_CHECK_SQL = """
SELECT customer_id, store_id, sku, forecast_dt, max_price, today_price, today_price - max_price AS excess
FROM sellout_raw
WHERE today_price IS NOT NULL AND max_price IS NOT NULL AND NOT isnan(today_price) AND NOT isnan(max_price)
  AND today_price > max_price
"""

# Calendar coverage and label gaps per spine series.
SERIES_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT customer_id, store_id, sku, forecast_dt FROM sellout_timeseries WHERE forecast_dt IS NOT NULL),
b AS (SELECT customer_id, store_id, sku, min(forecast_dt) AS first_dt, max(forecast_dt) AS last_dt, count(*) AS spine_days FROM d GROUP BY ALL),
s AS (SELECT customer_id, store_id, sku, forecast_dt, count(*) AS n_sales,
             bool_or(sellout_raw IS NOT NULL AND NOT isnan(sellout_raw)) AS has_label,
             bool_or(sellout_raw = 0 AND NOT isnan(sellout_raw)) AS has_zero
      FROM sellout_derived GROUP BY ALL),
o AS (SELECT d.customer_id, d.store_id, d.sku,
             count(*) FILTER (WHERE s.has_label) AS label_days,
             count(*) FILTER (WHERE s.has_zero) AS zero_days,
             count(*) FILTER (WHERE s.n_sales >= 2) AS repeated_days
      FROM d LEFT JOIN s ON d.customer_id IS NOT DISTINCT FROM s.customer_id AND d.store_id IS NOT DISTINCT FROM s.store_id
           AND d.sku IS NOT DISTINCT FROM s.sku AND d.forecast_dt = s.forecast_dt
      GROUP BY ALL),
sd AS (SELECT b.customer_id, b.store_id, b.sku, count(*) AS sales_days
       FROM b JOIN s ON b.customer_id IS NOT DISTINCT FROM s.customer_id AND b.store_id IS NOT DISTINCT FROM s.store_id
            AND b.sku IS NOT DISTINCT FROM s.sku AND s.forecast_dt BETWEEN b.first_dt AND b.last_dt
       GROUP BY ALL)
SELECT b.customer_id, b.store_id, b.sku, b.first_dt, b.last_dt, b.spine_days,
       CAST(b.last_dt - b.first_dt + 1 - b.spine_days AS BIGINT) AS missing_spine_days,
       coalesce(sd.sales_days, 0) AS sales_days, coalesce(o.label_days, 0) AS label_days,
       coalesce(o.zero_days, 0) AS zero_days, coalesce(o.repeated_days, 0) AS repeated_days
FROM b
LEFT JOIN o ON b.customer_id IS NOT DISTINCT FROM o.customer_id AND b.store_id IS NOT DISTINCT FROM o.store_id AND b.sku IS NOT DISTINCT FROM o.sku
LEFT JOIN sd ON b.customer_id IS NOT DISTINCT FROM sd.customer_id AND b.store_id IS NOT DISTINCT FROM sd.store_id AND b.sku IS NOT DISTINCT FROM sd.sku
"""


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, mean units on promoted days against normal days."""
    t = Tables(spark, data_dir)
    return audits.promotion_lift(t.sellout_timeseries, t.sellout_derived)


def stockout_runs(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Runs of consecutive all-zero sales days per series (at least ``min_days`` long)."""
    return audits.stockout_runs(Tables(spark, data_dir).sellout_derived, min_days)


def discount_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion rows whose discount rate is not a fraction, with a percent-scale correction."""
    return audits.discount_rate_anomalies(Tables(spark, data_dir).sellout_timeseries)


# Promoted against normal mean units per series.
PROMOTION_LIFT_SQL = """
SELECT customer_id, store_id, sku,
  count(*) FILTER (WHERE promotion_target_day = 1) AS n_promo_rows,
  count(*) FILTER (WHERE promotion_target_day = 0) AS n_base_rows,
  avg(sellout_raw) FILTER (WHERE promotion_target_day = 1) AS avg_promo_units,
  avg(sellout_raw) FILTER (WHERE promotion_target_day = 0) AS avg_base_units,
  CASE WHEN avg(sellout_raw) FILTER (WHERE promotion_target_day = 0) <> 0
       THEN avg(sellout_raw) FILTER (WHERE promotion_target_day = 1) / avg(sellout_raw) FILTER (WHERE promotion_target_day = 0) END AS lift
FROM (
  SELECT t.customer_id, t.store_id, t.sku, t.promotion_target_day, d.sellout_raw
  FROM sellout_timeseries t JOIN sellout_derived d
    ON t.customer_id IS NOT DISTINCT FROM d.customer_id AND t.store_id IS NOT DISTINCT FROM d.store_id
   AND t.sku IS NOT DISTINCT FROM d.sku AND t.forecast_dt IS NOT DISTINCT FROM d.forecast_dt
  WHERE t.promotion_target_day IS NOT NULL AND d.sellout_raw IS NOT NULL AND NOT isnan(d.sellout_raw)
) GROUP BY customer_id, store_id, sku
"""

# Runs of two or more consecutive all-zero sales days per series.
STOCKOUT_RUNS_SQL = """
WITH z AS (
  SELECT customer_id, store_id, sku, forecast_dt FROM sellout_derived
  WHERE forecast_dt IS NOT NULL AND sellout_raw IS NOT NULL AND NOT isnan(sellout_raw)
  GROUP BY ALL HAVING max(abs(sellout_raw)) = 0
), g AS (
  SELECT *, forecast_dt - CAST(row_number() OVER (PARTITION BY customer_id, store_id, sku ORDER BY forecast_dt) AS INTEGER) AS island FROM z
)
SELECT customer_id, store_id, sku, min(forecast_dt) AS run_start, max(forecast_dt) AS run_end, CAST(count(*) AS INTEGER) AS n_days
FROM g GROUP BY customer_id, store_id, sku, island HAVING count(*) >= 2
"""

# Promotion rows whose discount rate is not a fraction.
DISCOUNT_RATE_ANOMALIES_SQL = """
SELECT customer_id, store_id, sku, forecast_dt, discount_rate,
  CASE WHEN discount_rate > 1 AND discount_rate <= 100 THEN discount_rate / 100 END AS corrected_rate,
  CASE WHEN isnan(discount_rate) THEN 'nan' WHEN discount_rate > 1 AND discount_rate <= 100 THEN 'percent_scale'
       ELSE 'out_of_range' END AS problem
FROM sellout_timeseries
WHERE discount_rate IS NOT NULL AND (isnan(discount_rate) OR discount_rate < 0 OR discount_rate > 1)
"""


def promotion_day_type_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per series and promotion day type, against the series' normal days."""
    t = Tables(spark, data_dir)
    return audits.units_by_day_type(t.sellout_timeseries, t.sellout_derived)


# Mean units per series and promotion day type, with the ratio to normal days.
PROMOTION_DAY_TYPE_UNITS_SQL = """
WITH j AS (
  SELECT t.customer_id, t.store_id, t.sku, t.promotion_day_type, d.sellout_raw
  FROM sellout_timeseries t JOIN sellout_derived d
    ON t.customer_id IS NOT DISTINCT FROM d.customer_id AND t.store_id IS NOT DISTINCT FROM d.store_id
   AND t.sku IS NOT DISTINCT FROM d.sku AND t.forecast_dt IS NOT DISTINCT FROM d.forecast_dt
  WHERE t.promotion_day_type IS NOT NULL AND d.sellout_raw IS NOT NULL AND NOT isnan(d.sellout_raw)
), g AS (
  SELECT customer_id, store_id, sku, promotion_day_type, count(*) AS n_rows, avg(sellout_raw) AS avg_units
  FROM j GROUP BY ALL
)
SELECT g.*, CASE WHEN n.avg_units <> 0 THEN g.avg_units / n.avg_units END AS ratio_to_normal
FROM g LEFT JOIN g n
  ON n.promotion_day_type = 0 AND g.customer_id IS NOT DISTINCT FROM n.customer_id
 AND g.store_id IS NOT DISTINCT FROM n.store_id AND g.sku IS NOT DISTINCT FROM n.sku
"""
