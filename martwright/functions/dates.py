"""Date keys, weekday and month names, and calendar period indexes.

All expressions use arithmetic on DATE and TIMESTAMP_NTZ values, so results are independent of the
session time zone and locale.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    expr,
    extract,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from martwright.functions.columns import ColumnOrName, as_column

# Sentinel end date for open-ended ranges.
OPEN_END_DATE = datetime.date(9999, 12, 31)
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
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
]
# 1970-01-01 was a Thursday, three days into its ISO week.
_EPOCH_WEEKDAY = 3


def day_of(moment: ColumnOrName) -> Column:
    """Return the date part of a TIMESTAMP_NTZ."""
    return as_column(moment).cast("date")


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(date) * 100 + dayofmonth(date)


def month_key(date: ColumnOrName) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(date) * 100 + F.month(date)


def week_key(date: ColumnOrName) -> Column:
    """Return the ISO week as a yyyyww integer. The ISO year can differ from the calendar year around New Year."""
    return extract(lit("YEAROFWEEK"), date) * 100 + weekofyear(date)


def month_of_date_key(key: ColumnOrName) -> Column:
    """Return the yyyymm part of a yyyymmdd key."""
    return floor(as_column(key) / 100).cast("int")


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a :func:`date_key` back to a date, or null if the key is invalid."""
    key = as_column(key)
    zero = lit(0)
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    return day_of(try_make_timestamp_ntz(year, month, key % 100, zero, zero, zero))


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse an external key with :func:`date_from_key`, requiring eight digits so 260617 is not read as year 26."""
    return when(as_column(key).between(10000101, 99991231), date_from_key(key))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the English weekday name."""
    return get(lit(WEEKDAY_NAMES), weekday(date))


def month_name(date: ColumnOrName) -> Column:
    """Return the English month name."""
    return get(lit(MONTH_NAMES), F.month(date) - 1)


def minute_of_day(moment: ColumnOrName) -> Column:
    """Return the time-of-day key: whole minutes since midnight, 0 to 1439."""
    return hour(moment) * 60 + minute(moment)


def truncate_to_hour(moment: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of the hour."""
    return day_of(moment).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(moment))


def epoch_second(moment: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since the Unix epoch, rounded down."""
    return (
        unix_date(day_of(moment)).cast("long") * 86400
        + minute_of_day(moment) * 60
        + second(moment)
    )


def from_epoch_second(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ. This is the inverse of :func:`epoch_second`."""
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + make_dt_interval(
        secs=as_column(seconds)
    )


@dataclass(frozen=True)
class Period:
    """A calendar grain with consecutively indexed periods, so gaps and ranges reduce to integer arithmetic.

    ``number`` maps a date to its period index, and ``first_day`` maps an index to the period's start date.
    """

    number: Callable[[ColumnOrName], Column]
    first_day: Callable[[ColumnOrName], Column]

    def start(self, date: ColumnOrName) -> Column:
        """Return the first day of the period containing ``date``."""
        return self.first_day(self.number(date))

    def last_day(self, index: ColumnOrName) -> Column:
        """Return the last day of the period with the given index."""
        return date_sub(self.first_day(as_column(index) + 1), 1)


def _period_of_days(length: int, offset: int = 0) -> Period:
    return Period(
        number=lambda date: floor((unix_date(day_of(date)) + offset) / length).cast(
            "int"
        ),
        first_day=lambda index: date_from_unix_date(as_column(index) * length - offset),
    )


def _period_of_months(length: int) -> Period:
    return Period(
        number=lambda date: floor(
            ((F.year(date) - 1970) * 12 + F.month(date) - 1) / length
        ).cast("int"),
        first_day=lambda index: add_months(
            date_from_unix_date(lit(0)), as_column(index) * length
        ),
    )


DAY = _period_of_days(1)
WEEK = _period_of_days(7, _EPOCH_WEEKDAY)
MONTH = _period_of_months(1)
QUARTER = _period_of_months(3)
YEAR = _period_of_months(12)
