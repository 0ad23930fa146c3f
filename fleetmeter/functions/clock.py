"""Arithmetic on wall-clock timestamps.

Spark's timestamp_diff() and date_trunc() convert a timestamp_ntz using the session time zone, so daylight
saving transitions can shift the result. These helpers use intervals and are independent of the time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR


def whole_minutes_sql(start: str, end: str) -> str:
    """Build SQL for the minutes between two timestamp columns, truncated toward zero."""
    return f"bigint(CAST({end} - {start} AS INTERVAL MINUTE))"


def whole_minutes(start: str, end: str) -> Column:
    """Return the minutes between two timestamp columns, truncated toward zero."""
    return F.expr(whole_minutes_sql(start, end))


def whole_seconds(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, truncated toward zero."""
    return F.expr(f"bigint({end} - {start})")


def fraction_of_day(column: str) -> Column:
    """Return the fraction of the day elapsed since midnight, in [0, 1)."""
    return (
        whole_seconds(f"CAST(date({column}) AS TIMESTAMP_NTZ)", column)
        / SECONDS_PER_DAY
    )


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr(f"INTERVAL {count} MINUTES")


def hours_to_minutes(hours: str) -> Column:
    """Convert fractional hours back to whole minutes so they can be summed exactly."""
    return F.expr(f"bigint(rint({hours} * 60))")


def timestamp_at(day: Column, hour: Column, minute: Column | None = None) -> Column:
    """Build a timestamp_ntz from a date, an hour and an optional minute."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute)


def date_of(column: str) -> Column:
    """Return the calendar date of a timestamp or date column."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(date_of(column), "month")


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of type date if `day` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a date or timestamp column falls on one of the given dates."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"date({column}) IN ({literals})") if dates else F.lit(False)
