"""Order-line operators.

Order lines carry their time as text epoch milliseconds and were loaded
into month partitions (``created_at_ym``).  Order dates are UTC days.
The hot product of a store can hold a large share of all lines, so every
count here is a grouped aggregation with map-side partial counts; no
group is ever collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.epoch import epoch_ms, epoch_ms_to_date, epoch_ms_to_timestamp, year_month_text
from panelcast.functions.values import is_valid_number
from panelcast.sources.tenants import TenantList, filter_tenants

DEFAULT_FIRST_MONTH = "202503"
DEFAULT_FIRST_DAY = dt.date(2025, 3, 1)


def with_order_time(lines: DataFrame) -> DataFrame:
    ms = epoch_ms("order_created_at")
    return lines.withColumn("__ms", ms).withColumn("order_ts", epoch_ms_to_timestamp(F.col("__ms"))).withColumn(
        "order_date", epoch_ms_to_date(F.col("__ms"))
    )


def scan_order_lines(
    lines: DataFrame,
    customers: TenantList,
    stores: TenantList,
    first_month: str = DEFAULT_FIRST_MONTH,
    store_col: str = "store_id",
) -> DataFrame:
    """Lines of the chosen tenants loaded in month partitions from ``first_month`` on.

    The month predicate is on the partition column, so a month-partitioned
    table is pruned at planning time.
    """
    kept = filter_tenants(lines, customers, stores, store_col=store_col).where(F.col("created_at_ym") >= F.lit(first_month))
    ms = epoch_ms("order_created_at")
    return kept.select(
        epoch_ms_to_timestamp(ms).alias("order_ts"),
        epoch_ms_to_date(ms).alias("order_date"),
        F.col("item.sku").alias("sku"),
    )


def daily_order_counts(scanned: DataFrame, first_day: dt.date = DEFAULT_FIRST_DAY) -> DataFrame:
    """Order lines (not units) per order day and product code, from ``first_day`` on."""
    return (
        scanned.where(F.col("order_date") >= F.lit(first_day))
        .groupBy("order_date", "sku")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def order_month_partition_audit(lines: DataFrame) -> DataFrame:
    """Lines whose month partition differs from their order month, counted per pair."""
    ms = epoch_ms("order_created_at")
    order_ym = year_month_text(epoch_ms_to_date(ms))
    return (
        lines.select("created_at_ym", order_ym.alias("order_ym"))
        .where(F.col("order_ym").isNotNull() & (F.col("created_at_ym") != F.col("order_ym")))
        .groupBy("created_at_ym", "order_ym")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def orders_vs_sales(
    lines: DataFrame,
    sales: DataFrame,
    first_day: dt.date = dt.date(2024, 7, 1),
    last_day: dt.date = dt.date(2025, 4, 30),
) -> DataFrame:
    """Order lines and units beside recorded daily units, per series and day of the period.

    Both sides are reduced to one row per (series, day) before the full
    outer join, so the join sees at most one row per key on each side.
    """
    ms = epoch_ms("order_created_at")
    orders = (
        lines.select("customer_id", "store_id", F.col("item.sku").alias("sku"), epoch_ms_to_date(ms).alias("day"), F.col("item.quantity").alias("q"))
        .where(F.col("sku").isNotNull() & F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("customer_id", "store_id", "sku", "day")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("q").alias("order_units"))
    )
    sold = (
        sales.where(F.col("sku").isNotNull() & F.col("forecast_dt").between(F.lit(first_day), F.lit(last_day)))
        .select("customer_id", "store_id", "sku", F.col("forecast_dt").alias("day"), F.when(is_valid_number("sellout_raw"), F.col("sellout_raw")).alias("u"))
        .groupBy("customer_id", "store_id", "sku", "day")
        .agg(F.sum("u").alias("sales_units"))
    )
    keys = ["customer_id", "store_id", "sku", "day"]
    return orders.join(sold, keys, "full_outer").select(
        *keys,
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        F.coalesce("order_units", F.lit(0)).cast("bigint").alias("order_units"),
        F.col("sales_units"),
    )


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, line_no); redelivered copies are dropped."""
    return lines.dropDuplicates(["order_id", "line_no"])


#: Order times below this number are seconds, not milliseconds.
FIRST_MILLISECONDS = 100_000_000_000
LAST_MILLISECONDS = 253_402_300_799_999


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines with their ``sale_date`` and, for unusable lines, the ``reason``."""
    number = F.when(F.col("order_created_at").rlike(r"^[0-9]+\z"), F.col("order_created_at").try_cast("bigint"))
    ms = F.when(number < FIRST_MILLISECONDS, number * 1000).otherwise(number)
    good = ms <= LAST_MILLISECONDS
    reason = (
        F.when(~F.coalesce(good, F.lit(False)), "unreadable order time")
        .when(F.col("item").isNull(), "no item")
        .when(F.col("item.sku").isNull(), "no product code")
        .when(F.col("item.quantity").isNull(), "no quantity")
    )
    return lines.distinct().withColumn("sale_date", epoch_ms_to_date(F.when(good, ms))).withColumn("reason", reason)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and amounts per series, currency and day; missing amounts count as 0.

    Lines are first summed per order, which combines before the shuffle, so a
    hot product's lines are not gathered to count its orders.
    """
    amount = lambda c: F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))
    key = ["customer_id", "store_id", F.col("item.sku").alias("sku"), "currency", "sale_date"]
    per_order = lines.groupBy(*key, "order_id").agg(
        F.sum(F.col("item.quantity").cast("bigint")).alias("units"),
        F.sum(amount(F.col("item.quantity") * F.col("item.unit_price"))).alias("gross"),
        F.sum(amount(F.col("discount_amount"))).alias("discounts"),
    )
    return per_order.groupBy("customer_id", "store_id", "sku", "currency", "sale_date").agg(
        F.count("order_id").alias("orders"), *[F.sum(c).alias(c) for c in ("units", "gross", "discounts")]
    )
