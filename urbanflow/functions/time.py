"""Calendar and clock expressions on zone-less timestamps.

All of them work on wall-clock values, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_hour(c) -> Column:
    """Truncate a zone-less timestamp to its hour."""
    c = col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def epoch_to_ntz(seconds) -> Column:
    """Epoch seconds read as a zone-less UTC wall-clock timestamp."""
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col(seconds), base)


def weekday0(c) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(F.to_date(col(c)))


def is_weekend(c) -> Column:
    return weekday0(c) >= 5


def rush_hour(hour) -> Column:
    """Rush hours 7-9 and 16-18, both ranges inclusive."""
    h = col(hour)
    return h.between(7, 9) | h.between(16, 18)


def demand_day_part(hour) -> Column:
    """Late_Night 0-5, Morning 6-11, Midday 12-16, Evening 17-20, Night 21-23."""
    h = col(hour)
    return (F.when(h <= 5, "Late_Night").when(h <= 11, "Morning").when(h <= 16, "Midday")
            .when(h <= 20, "Evening").otherwise("Night"))


def traffic_day_part(hour) -> Column:
    """Traffic day parts: morning 6-11, afternoon 12-17, night otherwise."""
    h = col(hour)
    return F.when(h.between(6, 11), "morning").when(h.between(12, 17), "afternoon").otherwise("night")


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end as a double (fractions kept)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1e6)


def year_month(c) -> Column:
    """'YYYY-MM' label of a timestamp or date."""
    return F.date_format(col(c), "yyyy-MM")


def calendar_columns(c, prefix: str = "") -> list[Column]:
    """Year, month, day, hour, weekday (Monday 0), weekend flag of a timestamp."""
    c = col(c)
    return [
        F.year(c).alias(f"{prefix}year"),
        F.month(c).alias(f"{prefix}month"),
        F.dayofmonth(c).alias(f"{prefix}day"),
        F.hour(c).alias(f"{prefix}hour_of_day"),
        weekday0(c).alias(f"{prefix}weekday"),
        is_weekend(c).alias(f"{prefix}is_weekend"),
    ]
