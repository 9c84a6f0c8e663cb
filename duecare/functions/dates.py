"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIRST_SUNDAY_OF_EPOCH = 3


def parse_date(date_str: Column) -> Column:
    """Parse a strict year-month-day string with optional zero padding, returning null if invalid.

    A plain cast would also accept a time component, whitespace or a missing day.
    """
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))


def date_text_sort_key(date_str: Column) -> Column:
    """Return a numeric key that preserves the lexicographic order of date strings, with ``''`` lowest.

    Each of the ten positions is encoded as a base-12 digit: padding, then the hyphen, then 0 to 9.
    """
    digits = F.rpad(F.translate(date_str, "-0123456789", "123456789AB"), 10, "0")
    return F.conv(digits, 12, 10).cast("long")


def days_between(end: Column, start: Column) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def week_number(date_col: Column) -> Column:
    """Return a sequential week index, with weeks starting on Sunday."""
    return F.floor((F.unix_date(date_col) - _FIRST_SUNDAY_OF_EPOCH) / 7)


def weeks_between(end: Column, start: Column) -> Column:
    """Return the signed number of Sunday boundaries crossed; Saturday to the next day is one week."""
    return week_number(end) - week_number(start)


def utc_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def local_to_instant(local_time: Column, time_zone: str) -> Column:
    """Convert a local datetime in ``time_zone`` to an absolute timestamp."""
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute)
    seconds = F.extract(F.lit("SECOND"), local_time)
    return F.make_timestamp(
        *(extract(local_time) for extract in extractors), seconds, F.lit(time_zone)
    )


def timestamp_ntz_literal(naive_datetime: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(naive_datetime.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_date_prefix(timestamp_str: Column) -> Column:
    """Return a string's ``yyyy-MM-dd`` prefix without validating the date, or null if it has none."""
    return F.when(
        timestamp_str.rlike(_DATE_PREFIX_PATTERN), F.substring(timestamp_str, 1, 10)
    )
