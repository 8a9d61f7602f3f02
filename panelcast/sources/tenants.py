"""Tenant filters.

A run is limited to the (customer, store) pairs of the backtest selection.
Like the original SQL templates, the filter tests the customer list and the
store list independently (``customer_id IN C AND store_id IN S``), so an
unselected pair of a selected customer and a selected store also passes;
the exact pairs are narrowed later, when series are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TenantList = Sequence[str] | None


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """The distinct non-null values of a column of a small table."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def tenant_lists(selection: DataFrame) -> tuple[list[str], list[str]]:
    """Customer and store lists named by the selection, a hand-written table that does not grow.

    They become literal ``IN`` lists, which reach the Parquet scan as pushed filters.
    """
    return distinct_values(selection, "customer_id"), distinct_values(selection, "store_id")


def _membership(column: str, values: TenantList) -> Column:
    if values is None:
        return F.lit(True)
    return F.col(column).isin(list(values)) if values else F.lit(False)


def filter_tenants(
    df: DataFrame,
    customers: TenantList,
    stores: TenantList,
    customer_col: str = "customer_id",
    store_col: str = "store_id",
) -> DataFrame:
    """Keep rows whose customer is in ``customers`` and whose store is in ``stores``.

    ``None`` means no restriction on that column; an empty list passes nothing.
    """
    return df.where(_membership(customer_col, customers) & _membership(store_col, stores))
