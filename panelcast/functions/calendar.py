"""Calendar parts of a date.

``year``, ``month`` and ``day`` are calendar parts; ``week`` is the ISO 8601
week number while ``year`` stays the calendar year (2024-12-30 is year 2024,
week 1); ``weekday`` counts Monday as 0 through Sunday as 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["year", "month", "week", "day", "weekday"]


def calendar_columns(dt: Column | str) -> list[Column]:
    dt = F.col(dt) if isinstance(dt, str) else dt
    return [
        F.year(dt).alias("year"),
        F.month(dt).alias("month"),
        F.weekofyear(dt).alias("week"),
        F.dayofmonth(dt).alias("day"),
        F.weekday(dt).alias("weekday"),
    ]
