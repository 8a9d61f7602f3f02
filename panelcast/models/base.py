"""Output schema shared by the families fitted one task per pandas group."""

from __future__ import annotations

from pyspark.sql import types as T

TRAIN = "train"

#: Arrays that together are the nodes of a forest, one element for each node.
NODE_ARRAYS = {"feature": T.IntegerType(), "threshold": T.DoubleType(), "left": T.IntegerType(), "right": T.IntegerType(), "value": T.DoubleType()}

#: What a fitted model consists of; a family fills its own columns only.
MODEL_PARTS = [
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("origin_dt", T.DateType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("roots", T.ArrayType(T.IntegerType())),
    *[T.StructField(name, T.ArrayType(kind)) for name, kind in NODE_ARRAYS.items()],
    T.StructField("payload", T.BinaryType()),
]

# Output of a grouped fit: prediction rows (kind 'pred') and one model row
# per task (kind 'model') carrying the model, status and error.
GROUP_RESULT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("forecast_dt", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    *MODEL_PARTS,
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
]


def group_result_schema(key_schema: T.StructType) -> T.StructType:
    return T.StructType(list(key_schema.fields) + GROUP_RESULT_FIELDS)
