"""Declared schemas and shared column names.

Every source is read with an explicit schema so product codes such as
``007`` or ``NA`` stay text and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEY = ["customer_id", "store_id", "sku"]
DATE_COL = "forecast_dt"
LABEL = "sellout_raw"
# The nine model features, in the order the models see them.
FEATURES = [
    "promotion_target_day",
    "promotion_day_type",
    "discount_rate",
    "sellout",
    "year",
    "month",
    "week",
    "day",
    "weekday",
]
PRICE_COLUMNS = [
    "max_price",
    "today_price",
    "discount_value_skudiscount",
    "discount_rate_skudiscount",
    "discount_value_alldiscount",
    "gift_price",
]

_s = T.StringType()
_d = T.DoubleType()
_i = T.IntegerType()
_l = T.LongType()
_dt = T.DateType()
_ts = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SELLOUT_TIMESERIES = _struct(
    ("sku", _s),
    ("store_id", _s),
    ("customer_id", _s),
    ("forecast_dt", _dt),
    ("promotion_target_day", _i),
    ("promotion_day_type", _i),
    ("discount_rate", _d),
)

SELLOUT_DERIVED = _struct(
    ("sku", _s),
    ("store_id", _s),
    ("customer_id", _s),
    ("sellout", _d),
    ("sellout_raw", _d),
    ("forecast_dt", _dt),
)

SELLOUT_PRICES = _struct(
    ("sku", _s),
    *[(c, _d) for c in PRICE_COLUMNS],
    ("customer_id", _s),
    ("store_id", _s),
    ("forecast_dt", _dt),
)

ORDER_ITEM = _struct(
    ("sku", _s),
    ("title", _s),
    ("quantity", _i),
    ("unit_price", _d),
)

INTEGRATED_ORDERS_ITEM = _struct(
    ("order_id", _l),
    ("line_no", _i),
    ("customer_id", _s),
    ("store_id", _s),
    ("created_at_ym", _s),
    ("order_created_at", _s),
    ("buyer_ref", _s),
    ("currency", _s),
    ("item", ORDER_ITEM),
    ("discount_amount", _d),
)

PRODUCTS_STORE_ITEM = _struct(
    ("customer_id", _s),
    ("store_id", _s),
    ("ssku", _s),
    ("variant_id", _s),
    ("title", _s),
    ("updated_at", _ts),
)

MODEL_CATALOG = _struct(
    ("customer_id", _s),
    ("store_id", _s),
    ("sku", _s),
    ("model_type", T.ArrayType(_s, True)),
    ("dat_preprocessing", _s),
    ("custom_module_path", _s),
)

WINDOW = _struct(("start", _dt), ("end", _dt))

SELECTION = _struct(
    ("customer_id", _s),
    ("store_id", _s),
    ("all", T.BooleanType()),
    ("sku_list", T.ArrayType(_s, True)),
    ("validation_windows", T.ArrayType(WINDOW, True)),
)

RUN_HISTORY = _struct(
    ("run_id", _s),
    ("experiment", _s),
    ("status", _s),
    ("start_time", _ts),
    ("end_time", _ts),
    ("customer_id", _s),
    ("store_id", _s),
    ("sku", _s),
    ("model_type", _s),
    ("train_start_dt", _s),
    ("train_end_dt", _s),
    ("test_start_dt", _s),
    ("test_end_dt", _s),
    ("dataset_md5", _s),
    ("avg_mape", _s),
    ("mape", _d),
)

MODEL_REGISTRY = _struct(
    ("name", _s),
    ("version", _i),
    ("run_id", _s),
    ("source", _s),
    ("tag_customer_id", _s),
    ("tag_store_id", _s),
    ("tag_sku", _s),
    ("creation_time", _ts),
)

_array = lambda t: T.ArrayType(t, True)
_node = _struct(("feature", _i), ("threshold", _d), ("left", _i), ("right", _i), ("value", _d))

# Models of finished runs; only the columns of a row's family are filled.
FITTED_MODELS = _struct(
    ("run_id", _s),
    ("family", _s),
    ("intercept", _d),
    ("coefficients", _array(_d)),
    ("origin_dt", _dt),
    ("slope", _d),
    ("weekday_effects", _array(_d)),
    ("month_effects", _array(_d)),
    ("roots", _array(_i)),
    ("nodes", _array(_node)),
)

# Models that backtests store: the same columns and some for what else they fit.
# ``span_days`` belongs to a trend with seasons, ``payload`` to a plug-in, and
# ``preparation`` holds the settings that the training rows were prepared with.
STORED_MODELS = T.StructType([*FITTED_MODELS.fields, *_struct(("span_days", _d), ("payload", T.BinaryType()), ("preparation", _s)).fields])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sellout_timeseries": SELLOUT_TIMESERIES,
    "sellout_derived": SELLOUT_DERIVED,
    "sellout_raw": SELLOUT_PRICES,
    "integrated_orders_item": INTEGRATED_ORDERS_ITEM,
    "products_store_item": PRODUCTS_STORE_ITEM,
    "model_catalog": MODEL_CATALOG,
    "selection": SELECTION,
    "run_history": RUN_HISTORY,
    "model_registry": MODEL_REGISTRY,
    "fitted_models": FITTED_MODELS,
}

# The prepared modelling dataset: 14 columns in this order.
PREPARED = _struct(
    ("sku", _s),
    ("store_id", _s),
    ("customer_id", _s),
    ("forecast_dt", _dt),
    ("promotion_target_day", _i),
    ("promotion_day_type", _i),
    ("discount_rate", _d),
    ("sellout", _d),
    ("sellout_raw", _d),
    ("year", _i),
    ("month", _i),
    ("week", _i),
    ("day", _i),
    ("weekday", _i),
)
PREPARED_COLUMNS = [f.name for f in PREPARED.fields]

PREPARED_WITH_PRICES = T.StructType(
    PREPARED.fields + [T.StructField(c, _d, True) for c in PRICE_COLUMNS]
)

CATALOG_OUT = _struct(
    ("customer_id", _s),
    ("store_id", _s),
    ("sku", _s),
    ("model_type", T.ArrayType(_s, True)),
    ("dat_preprocessing", _s),
)
