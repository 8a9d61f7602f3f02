"""Order times held as text epoch milliseconds.

Days are UTC calendar days computed without the session time zone, so the
result does not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Instants beyond this many milliseconds don't fit a timestamp and give null.
MAX_MS = 9_000_000_000_000_000


def epoch_ms(text: Column | str) -> Column:
    """Integer milliseconds from text; null or non-integer text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("bigint")


def _in_range(ms: Column) -> Column:
    return F.when(ms.between(-MAX_MS, MAX_MS), ms)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(_in_range(ms))


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant (floor division, so pre-1970 works)."""
    return F.date_from_unix_date(F.floor(_in_range(ms) / F.lit(MS_PER_DAY)).cast("int"))


def year_month_text(d: Column) -> Column:
    """``yyyyMM`` text of a date."""
    return F.when(d.isNotNull(), F.format_string("%04d%02d", F.year(d), F.month(d)))
