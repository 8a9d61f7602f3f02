"""Missing-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_valid_number(c: Column | str) -> Column:
    """Neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)
