"""Join helpers: null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null equals null; right columns other than the keys are added.

    Repeated keys multiply rows on both sides, the way a relational left join does.
    """
    r = right.alias("_r")
    l = left.alias("_l")
    extra = [c for c in right.columns if c not in keys]
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    return l.join(r, cond, "left").select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_r.{c}").alias(c) for c in extra],
    )


def semi_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``keys`` with null equal to null."""
    r = right.select(*keys).alias("_r")
    l = left.alias("_l")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}").alias(c) for c in left.columns])


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null equal to null, keeping one copy of each key.

    For a full outer join the key columns are coalesced from both sides.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    return joined.select(
        *key_cols,
        *[F.col(f"_l.{c}").alias(c) for c in left.columns if c not in keys],
        *[F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys],
    )
