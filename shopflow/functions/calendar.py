"""UTC calendar fields computed from epoch seconds.

Dates come from integer arithmetic on the epoch second, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first, matching day_of_week 1-7.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second (floored, so negative seconds
    fall on the previous day)."""
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def day_name(date: Column) -> Column:
    """English name of the date's weekday."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.when(date.isNotNull(), F.element_at(names, F.dayofweek(date)))


def date_text(date: Column) -> Column:
    """The date as ``yyyy-MM-dd`` text, NULL kept."""
    return date.cast("string")
