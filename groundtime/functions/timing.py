"""Column expressions for parsing dates, times and durations from trimmed cells.

Times are wall-clock values. They are never cast to a time-zone-aware type, so results do not depend on the
session time zone or its daylight-saving gaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    trunc,
    when,
    year,
)

from groundtime.functions.numbers import plain_number
from groundtime.functions.text import first_match

_YEAR = r"((?!0000)\d{4})"
_DAY_OR_MONTH = r"(\d\d?)"
# Matches year-first (groups 1-3) or year-last (groups 4-6) dates; any other text leaves all groups empty.
_DATE_PATTERN = rf"(?s)\A(?:{_YEAR}[/-]{_DAY_OR_MONTH}[/-]{_DAY_OR_MONTH}|{_DAY_OR_MONTH}[/-]{_DAY_OR_MONTH}[/-]{_YEAR}|.+)\z"
_TIME_PATTERN = r"\d\d?:\d\d?(?::\d\d?)?"
_STORED_TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_DURATION_PATTERN = r"\A\d+:\d\d?(:\d\d?)?\z"
# Spreadsheets render durations of a day or more as datetimes in early 1900.
_DURATION_AS_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_HOURS_PER_ELAPSED_MONTH = 31 * 24


def parse_date(text: Column, month_first: bool = False) -> Column:
    """Parse the text before the first space as year-month-day or day-month-year, separated by ``/`` or ``-``.

    With ``month_first``, year-last dates are parsed as month-day-year. Invalid dates return null.
    """
    iso_order = "$1$6-$2$4-$3$5" if month_first else "$1$6-$2$5-$3$4"
    return regexp_replace(
        substring_index(text, " ", 1), _DATE_PATTERN, iso_order
    ).try_cast("date")


def time_part(text: Column) -> Column:
    """Return the text after the first space in a datetime cell, or null if there is no space."""
    return get(split(text, " ", 2), 1)


def combine_date_time(date: Column, time_text: Column) -> Column:
    """Build a timestamp from a date and the first ``H:M[:S]`` in a time cell.

    A null time defaults to midnight; an invalid time returns null.
    """
    time_of_day = first_match(coalesce(time_text, lit("0:0")), _TIME_PATTERN)
    return _to_timestamp(date, time_of_day)


def parse_stored_timestamp(date: Column, time_text: Column) -> Column:
    """Parse a stored start or release timestamp. Return null unless the time is a valid ``HH:mm:ss``."""
    return _to_timestamp(date, when(time_text.rlike(_STORED_TIME_PATTERN), time_text))


def _to_timestamp(date: Column, time_of_day: Column) -> Column:
    return concat(date.cast("string"), lit(" "), time_of_day).try_cast("timestamp_ntz")


def split_timestamp(timestamp: Column) -> tuple[Column, Column]:
    """Split a timestamp into the store's format: a date and an ``HH:mm:ss`` string."""
    return timestamp.cast("date"), substring(timestamp.cast("string"), 12, 8)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def duration_hours(text: Column) -> Column:
    """Decimal hours from ``26.5``, ``26:30[:00]`` or ``1900-01-01 02:30:00``. Seconds are ignored."""
    month, day, hour, minute = (
        substring(text, start, 2).try_cast("int") for start in (6, 9, 12, 15)
    )
    elapsed_hours, elapsed_minutes = (
        get(split(text, ":"), index).try_cast("double") for index in (0, 1)
    )
    return (
        when(text.rlike(_DURATION_PATTERN), elapsed_hours + elapsed_minutes / 60)
        .when(
            text.rlike(_DURATION_AS_DATE_PATTERN),
            (month - 1) * _HOURS_PER_ELAPSED_MONTH + day * 24 + hour + minute / 60,
        )
        .otherwise(plain_number(text))
    )


def month_start(date: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date.cast("date"), "month")


def month_index(date: Column) -> Column:
    """Return a sequential calendar month index for computing month differences and ranges."""
    return year(date) * 12 + F.month(date)


def month_spine(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` to ``end`` inclusive, or null if the months are reversed."""
    start_month = month_start(start)
    month_diff = month_index(end.cast("date")) - month_index(start_month)
    return transform(
        sequence(lit(0), when(month_diff >= 0, month_diff)),
        lambda offset: add_months(start_month, offset),
    )
