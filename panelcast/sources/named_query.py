"""Named, parameterized SQL over the source tables.

Each template selects from tables registered as temporary views and takes
named parameters.  A list or tuple argument becomes an ``IN`` list with one
bound marker per element, so values are never spliced into the SQL text
(codes such as ``O'X-01`` need no escaping); an empty list matches nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import read_table

# The named queries: projections of the daily tables, store listings and
# order lines for chosen tenants.
TEMPLATES: dict[str, str] = {
    "promotions": (
        "SELECT sku, store_id, customer_id, forecast_dt, promotion_target_day, promotion_day_type, discount_rate "
        "FROM sellout_timeseries WHERE customer_id IN {customer_id} AND store_id IN {store_id}"
    ),
    "sales": (
        "SELECT sku, store_id, customer_id, sellout, sellout_raw, forecast_dt "
        "FROM sellout_derived WHERE customer_id IN {customer_id} AND store_id IN {store_id}"
    ),
    "prices": (
        "SELECT sku, max_price, today_price, discount_value_skudiscount, discount_rate_skudiscount, "
        "discount_value_alldiscount, gift_price, customer_id, store_id, forecast_dt "
        "FROM sellout_raw WHERE customer_id IN {customer_id} AND store_id IN {store_id}"
    ),
    "store_items": (
        "SELECT DISTINCT customer_id, store_id, ssku FROM products_store_item "
        "WHERE customer_id IN {customer_id} AND store_id IN {store_id}"
    ),
    "daily_orders": (
        "SELECT date_from_unix_date(CAST(floor(try_cast(order_created_at AS BIGINT) / 86400000) AS INT)) AS order_date, "
        "item.sku AS sku, count(*) AS count FROM integrated_orders_item "
        "WHERE customer_id IN {customer_id} AND created_at_ym >= '202503' AND store_id IN {store_id} "
        "GROUP BY 1, 2 HAVING order_date >= DATE'2025-03-01'"
    ),
}

TEMPLATE_TABLES = {
    "promotions": ["sellout_timeseries"],
    "sales": ["sellout_derived"],
    "prices": ["sellout_raw"],
    "store_items": ["products_store_item"],
    "daily_orders": ["integrated_orders_item"],
}

_SLOT = re.compile(r"\{(\w+)\}")


def bind(template: str, params: Mapping[str, object]) -> tuple[str, dict[str, object]]:
    """Replace ``{name}`` slots by bound markers; lists expand to one marker per element."""
    args: dict[str, object] = {}

    def repl(m: re.Match) -> str:
        name = m.group(1)
        if name not in params:
            raise KeyError(f"missing parameter {name!r}")
        value = params[name]
        if isinstance(value, (list, tuple, set, frozenset)):
            values = sorted(value) if isinstance(value, (set, frozenset)) else list(value)
            if not values:
                return "(NULL)"
            markers = []
            for i, v in enumerate(values):
                key = f"{name}_{i}"
                args[key] = v
                markers.append(f":{key}")
            return "(" + ", ".join(markers) + ")"
        if isinstance(value, str):
            args[name] = value
            return f"(:{name})"
        raise TypeError(f"parameter {name!r} must be a string or a list of strings")

    return _SLOT.sub(repl, template), args


def named_query(spark: SparkSession, data_dir: str, name: str, **params: Iterable[str] | str) -> DataFrame:
    """Run template ``name`` over the tables of ``data_dir`` with bound parameters."""
    for table in TEMPLATE_TABLES[name]:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    text, args = bind(TEMPLATES[name], params)
    return spark.sql(text, args=args)
