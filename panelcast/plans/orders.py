"""Order-line jobs: tenant scans, daily counts, partition audit, reconciliation with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import orders as O
from panelcast.session import new_work_dir
from panelcast.sources.tables import Tables
from panelcast.sources.tenants import TenantList, tenant_lists


def scan_order_lines(
    spark: SparkSession,
    data_dir: str,
    customers: TenantList | None = None,
    stores: TenantList | None = None,
    first_month: str = O.DEFAULT_FIRST_MONTH,
) -> DataFrame:
    t = Tables(spark, data_dir)
    c, s = tenant_lists(t.selection)
    return O.scan_order_lines(
        t.integrated_orders_item, customers if customers is not None else c, stores if stores is not None else s, first_month
    )


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per order day and product code from March 2025, pooled over the chosen tenants."""
    return O.daily_order_counts(scan_order_lines(spark, data_dir))


def daily_sales_from_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sales per series rebuilt from the order lines, written as a table.

    Lines that can't be placed go to the table ``quarantine`` beside it, with the reason.
    """
    out_dir = out_dir or new_work_dir(spark, "daily-sales")
    lines = O.checked_lines(Tables(spark, data_dir).integrated_orders_item)
    lines.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    O.daily_sales(lines.where(F.col("reason").isNull())).write.parquet(f"{out_dir}/daily_sales")
    return spark.read.parquet(f"{out_dir}/daily_sales")


def order_month_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded into a month partition other than their order month, per pair of months."""
    return O.order_month_partition_audit(Tables(spark, data_dir).integrated_orders_item)


def orders_vs_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and units beside recorded units per series and day of the shared period."""
    t = Tables(spark, data_dir)
    return O.orders_vs_sales(t.integrated_orders_item, t.sellout_derived)


_ORDER_MS = "TRY_CAST(order_created_at AS BIGINT)"

# Order lines of the selection's tenants from month 202503 on.
SCAN_ORDER_LINES_SQL = f"""
SELECT CAST(make_timestamp({_ORDER_MS} * 1000) AS TIMESTAMP) AS order_ts,
       CAST(make_timestamp({_ORDER_MS} * 1000) AS DATE) AS order_date,
       item.sku AS sku
FROM integrated_orders_item
WHERE customer_id IN (SELECT customer_id FROM selection) AND store_id IN (SELECT store_id FROM selection)
  AND created_at_ym >= '202503'
"""

# Order lines per order day and code from 2025-03-01.
DAILY_ORDER_COUNTS_SQL = f"""
SELECT order_date, sku, count(*) AS count FROM ({SCAN_ORDER_LINES_SQL})
WHERE order_date >= DATE '2025-03-01' GROUP BY order_date, sku
"""

# Lines loaded into a month partition other than their order month.
ORDER_MONTH_PARTITION_AUDIT_SQL = """
SELECT created_at_ym, order_ym, count(*) AS lines FROM (
  SELECT created_at_ym, strftime(CAST(make_timestamp(TRY_CAST(order_created_at AS BIGINT) * 1000) AS DATE), '%Y%m') AS order_ym
  FROM integrated_orders_item
) WHERE order_ym IS NOT NULL AND created_at_ym <> order_ym GROUP BY ALL
"""

# Order lines and units beside recorded units per series and day.
ORDERS_VS_SALES_RECONCILIATION_SQL = """
WITH o AS (
  SELECT customer_id, store_id, item.sku AS sku, CAST(make_timestamp(TRY_CAST(order_created_at AS BIGINT) * 1000) AS DATE) AS day,
         item.quantity AS q
  FROM integrated_orders_item
), oa AS (
  SELECT customer_id, store_id, sku, day, count(*) AS order_lines, coalesce(sum(q), 0) AS order_units FROM o
  WHERE sku IS NOT NULL AND day BETWEEN DATE '2024-07-01' AND DATE '2025-04-30' GROUP BY ALL
), sa AS (
  SELECT customer_id, store_id, sku, forecast_dt AS day,
         sum(CASE WHEN sellout_raw IS NULL OR isnan(sellout_raw) THEN NULL ELSE sellout_raw END) AS sales_units
  FROM sellout_derived WHERE sku IS NOT NULL AND forecast_dt BETWEEN DATE '2024-07-01' AND DATE '2025-04-30' GROUP BY ALL
)
SELECT coalesce(oa.customer_id, sa.customer_id) AS customer_id, coalesce(oa.store_id, sa.store_id) AS store_id,
       coalesce(oa.sku, sa.sku) AS sku, coalesce(oa.day, sa.day) AS day,
       coalesce(oa.order_lines, 0) AS order_lines, CAST(coalesce(oa.order_units, 0) AS BIGINT) AS order_units, sa.sales_units
FROM oa FULL OUTER JOIN sa ON oa.customer_id = sa.customer_id AND oa.store_id = sa.store_id AND oa.sku = sa.sku AND oa.day = sa.day
"""
