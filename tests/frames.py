"""Helpers that compare a Spark result with a pandas or DuckDB result as multisets of rows."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import types as T


def _norm(v, dtype):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None if not isinstance(dtype, (T.DoubleType, T.FloatType)) else "NaN"
    if v is pd.NaT:
        return None
    if isinstance(dtype, T.DateType):
        return pd.Timestamp(v).strftime("%Y-%m-%d")
    if isinstance(dtype, T.TimestampType):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = float(v)
        if math.isinf(x):
            return "inf" if x > 0 else "-inf"
        return float(f"{x:.9g}")
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(e, dtype.elementType) for e in list(v))
    if isinstance(dtype, T.StructType):
        d = v.asDict() if hasattr(v, "asDict") else dict(v)
        return tuple(_norm(d.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    return v


def rows_of(pdf: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    cols = [f.name for f in schema.fields]
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(r[f.name], f.dataType) for f in df.schema.fields) for r in df.collect()), key=repr
    )


def duck_rows(con, sql: str, schema: T.StructType) -> list[tuple]:
    """Rows of a DuckDB query, keeping NULL apart from NaN (pandas would merge them)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(f.name) for f in schema.fields]
    out = [tuple(_norm(rec[i], f.dataType) for i, f in zip(idx, schema.fields)) for rec in cur.fetchall()]
    return sorted(out, key=repr)


def assert_same_rows(df, expected) -> None:
    """``expected`` is a pandas frame or a list of already-normalized rows."""
    got = spark_rows(df)
    want = expected if isinstance(expected, list) else rows_of(expected, df.schema)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
