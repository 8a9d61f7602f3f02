"""Linear interpolation by row position within each series.

For every null at position ``i`` of a series (rows numbered in a fixed
order), the filled value is ``v0 + (v1 - v0) * (i - i0) / (i1 - i0)`` from
the nearest non-null values before (``i0``) and after (``i1``).  Positions
count rows, not days.  Nulls after the last value repeat it; nulls before
the first value stay null.

The plan is one hash exchange on the series key followed by three window
passes (number the rows, scan forward, scan backward) over two sorts, as the
first two share their order.  Each pass uses a running frame, so the work per
series is linear; a frame that runs from the current row to the end would be
recomputed for every row.

A task sorts all rows of its series at once, so many rows need more tasks than
the session's number of shuffle partitions: see ``series_parts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "__pos"
#: Rows that a task should hold at most, unless a single series has more.
TASK_ROWS = 250_000


def series_parts(rows: DataFrame) -> int | None:
    """How many partitions the series of ``rows`` need; none where the session's own number is enough."""
    parts = -(-rows.count() // TASK_ROWS)
    return parts if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def interpolate_by_position(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    parts: int | None = None,
) -> DataFrame:
    """Fill nulls of ``value_cols`` per partition by position; other columns pass unchanged.

    ``parts`` deals the rows to that many tasks instead of the session's number.
    """
    if parts is not None:
        df = df.repartition(parts, *partition_cols)
    in_order = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    numbered = df.withColumn(_POS, F.row_number().over(in_order))
    # Rows that tie keep their places, because the sorted rows are not sorted again.
    fwd = in_order.rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*partition_cols).orderBy(F.col(_POS).desc()).rowsBetween(Window.unboundedPreceding, 0)

    out = numbered
    for v in value_cols:
        known = F.col(v).isNotNull()
        out = out.withColumn(f"__p_{v}", F.max(F.when(known, F.col(_POS))).over(fwd)).withColumn(
            f"__pv_{v}", F.last(F.col(v), ignorenulls=True).over(fwd)
        )
    for v in value_cols:
        known = F.col(v).isNotNull()
        out = out.withColumn(f"__n_{v}", F.min(F.when(known, F.col(_POS))).over(bwd)).withColumn(
            f"__nv_{v}", F.last(F.col(v), ignorenulls=True).over(bwd)
        )

    fills = {}
    for v in value_cols:
        p, pv, n, nv = (F.col(f"__p_{v}"), F.col(f"__pv_{v}"), F.col(f"__n_{v}"), F.col(f"__nv_{v}"))
        fills[v] = (
            F.when(F.col(v).isNotNull(), F.col(v))
            .when(p.isNull(), F.lit(None))
            .when(n.isNull(), pv)
            .otherwise(pv + (nv - pv) * (F.col(_POS) - p) / (n - p))
        )
    return out.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns])
