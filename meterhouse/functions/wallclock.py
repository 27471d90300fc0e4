"""Calendar arithmetic on wall-clock timestamps.

Meters record local time without a time zone. Spark's ``date_trunc`` and ``timestamp_diff`` interpret such values in
the session time zone, which shifts results around DST transitions. These functions do not depend on that time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    weekday,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def timestamp_ntz_lit(moment: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would produce a time-zone-aware timestamp."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def day_of(moment: Column) -> Column:
    """Return the date of a timestamp."""
    return moment.cast("date")


def month_of(moment: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(moment), "month")


def hour_of(moment: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(moment).cast("bigint")


def hour_of_week(moment: Column) -> Column:
    """Return the number of whole hours since Monday 00:00, from 0 to 167."""
    return weekday(moment) * HOURS_PER_DAY + hour_of(moment)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(day_of(moment).cast("timestamp_ntz"), hour(moment))


def add_hours(moment: Column, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return moment + make_dt_interval(hours=hours.cast("int"))


def hours_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed."""
    return datediff(day_of(end), day_of(start)).cast("bigint") * HOURS_PER_DAY + (
        hour(end) - hour(start)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:01 gives 1, and 10:00:01 to 10:00:59 gives 0."""
    return hours_between(start, end) * 60 + (minute(end) - minute(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return (end - start).cast("bigint")


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return date_format(day_of(day), "EEEE")


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def period_start(period: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` period, or null if the period is invalid."""
    return period.try_cast("date")


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year.cast("bigint") * 12 + month - 1


def months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed."""
    return month_index(F.year(end), F.month(end)) - month_index(
        F.year(start), F.month(start)
    )
