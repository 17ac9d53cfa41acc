"""Date labels and durations for timestamps without a time zone.

`date_format` and `timestamp_diff` first convert these timestamps to the session time zone, so
daylight saving transitions affect their results. These expressions read the fields directly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    element_at,
    get,
    lit,
    lpad,
    to_date,
    trunc,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SECONDS_PER_DAY = 86_400


def weekday_number(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(to_date(timestamp))


def weekday_name(weekday: Column | str) -> Column:
    """Return the full English name for a `weekday_number`."""
    return get(lit(list(WEEKDAYS)), weekday)


def hour_label(hour: Column) -> Column:
    """Format an hour in 24-hour notation, such as '06:00'."""
    return concat(lpad(hour.cast("string"), 2, "0"), lit(":00"))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def date_label(timestamp: Column | str) -> Column:
    """Format a date for reports, such as '3 March 2024'."""
    day = to_date(timestamp)
    month = element_at(lit(list(MONTHS)), F.month(day))
    return concat(
        dayofmonth(day).cast("string"),
        lit(" "),
        month,
        lit(" "),
        year(day).cast("string"),
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (col(end) - col(start)).cast("long")


def days_between(start: str, end: str) -> Column:
    """Return the fractional days from `start` to `end`, with one-second precision."""
    return seconds_between(start, end) / _SECONDS_PER_DAY


def on_or_after(timestamp: Column | str, iso_date: str) -> Column:
    """Check whether the timestamp is on or after `iso_date`. False for a null timestamp."""
    return coalesce(to_date(timestamp) >= lit(iso_date).cast("date"), lit(False))
