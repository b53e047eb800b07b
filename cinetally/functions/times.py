"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# The last second of the year 9999.
MAX_CALENDAR_SECOND = 253_402_300_799


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return a timestamp's period index using exact floor division, including before 1970."""
    truncated_quotient = F.call_function("div", seconds, F.lit(period_seconds))
    return truncated_quotient - (seconds % period_seconds < 0).cast("long")


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date, or null if outside the date type's range."""
    return F.date_from_unix_date(epoch_day.try_cast("int"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(period_number(seconds, DAY))


def utc_month(seconds: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(seconds), "month")


def is_in_calendar_range(seconds: Column) -> Column:
    """Return whether the timestamp falls within the years 1970 to 9999."""
    return seconds.between(0, MAX_CALENDAR_SECOND)


def month_label(seconds: Column) -> Column:
    """Format the UTC month as 'yyyy-MM', or 'unknown' if the timestamp is null or out of range."""
    label = F.substring(utc_date(seconds).cast("string"), 1, len("yyyy-MM"))
    return F.when(is_in_calendar_range(seconds), label).otherwise("unknown")
