"""Column expressions for wall-clock time and time keys.

A time key encodes a minute as the integer yyyyMMddHHmm. Calendar fields are derived from the key
arithmetically, which avoids joins to the time dimension. Nothing here depends on the session time
zone: every day has 1,440 minutes, and 02:30 is valid on the day daylight saving time starts.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    dayofweek,
    expr,
    format_string,
    hour,
    isnotnull,
    lit,
    make_date,
    minute,
    month,
    quarter,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    weekofyear,
    when,
    year,
)

from spokehouse.functions.arithmetic import as_column, quotient

# Place values within a time key.
HOUR = 10**2
DAY = 10**4
MONTH = 10**6
YEAR = 10**8

SECONDS_PER_DAY = 86_400
SUNDAY, SATURDAY = 1, 7


def date_key(date_col: Column | str) -> Column:
    """Return the time key for 00:00 on the given date."""
    return (
        year(date_col).cast("long") * YEAR
        + month(date_col) * MONTH
        + dayofmonth(date_col) * DAY
    )


def time_key(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to a time key."""
    return date_key(timestamp) + hour(timestamp) * HOUR + minute(timestamp)


def midnight_key(day: date) -> int:
    """Return the equivalent of :func:`date_key` for a Python date."""
    return day.year * YEAR + day.month * MONTH + day.day * DAY


def truncate_key(key: Column | str, place_value: int) -> Column:
    """Truncate a key by setting all digits below ``place_value`` to zero."""
    return quotient(key, place_value) * place_value


def _extract_two_digits(key: Column | str, place_value: int) -> Column:
    return (quotient(key, place_value) % 100).cast("int")


def key_year(key: Column | str) -> Column:
    return quotient(key, YEAR).cast("int")


def key_month(key: Column | str) -> Column:
    return _extract_two_digits(key, MONTH)


def key_day(key: Column | str) -> Column:
    return _extract_two_digits(key, DAY)


def key_hour(key: Column | str) -> Column:
    return _extract_two_digits(key, HOUR)


def key_minute(key: Column | str) -> Column:
    return _extract_two_digits(key, 1)


def key_to_date(key: Column | str) -> Column:
    return make_date(key_year(key), key_month(key), key_day(key))


def is_valid_time_key(key: Column | str) -> Column:
    """Check whether the key encodes a valid date in years 1 to 9999 and a time from 00:00 to 23:59."""
    parts = (
        extract(key) for extract in (key_year, key_month, key_day, key_hour, key_minute)
    )
    is_valid_timestamp = isnotnull(try_make_timestamp_ntz(*parts, lit(0)))
    return when(
        as_column(key).between(YEAR, 10_000 * YEAR - 1), is_valid_timestamp
    ).otherwise(False)


def key_quarter(key: Column | str) -> Column:
    return quarter(key_to_date(key))


def key_week(key: Column | str) -> Column:
    """Return the ISO week, which may belong to an adjacent year: 30 December 2019 is in week 1."""
    return weekofyear(key_to_date(key))


def key_weekday(key: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(key_to_date(key))


_CALENDAR_PARTS = {
    "year": key_year,
    "quarter": key_quarter,
    "month": key_month,
    "day": key_day,
    "week": key_week,
    "weekday": key_weekday,
    "hour": key_hour,
    "minute": key_minute,
}


def calendar_parts(key: Column | str, *parts: str, prefix: str = "") -> list[Column]:
    """Extract the given calendar fields (all eight by default), each aliased as ``prefix + part``."""
    return [
        _CALENDAR_PARTS[part](key).alias(prefix + part)
        for part in parts or _CALENDAR_PARTS
    ]


def date_to_seconds(date_col: Column | str) -> Column:
    """Wall-clock seconds from 1970-01-01 00:00 to the start of a date."""
    return unix_date(date_col).cast("long") * SECONDS_PER_DAY


def key_to_seconds(key: Column | str) -> Column:
    """Wall-clock seconds from 1970-01-01 00:00 to the minute of a key."""
    return (
        date_to_seconds(key_to_date(key)) + key_hour(key) * 3600 + key_minute(key) * 60
    )


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    return as_column(timestamp) + expr("INTERVAL '1' SECOND") * as_column(seconds)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """The TIMESTAMP_NTZ that lies ``seconds`` after 1970-01-01 00:00."""
    return add_seconds(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), seconds)


def key_to_timestamp(key: Column | str) -> Column:
    return seconds_to_timestamp(key_to_seconds(key))


def format_time_key(key: Column | str) -> Column:
    """Format a time key as MM/dd/yyyy HH:mm, matching the source files."""
    extractors = (key_month, key_day, key_year, key_hour, key_minute)
    return format_string(
        "%02d/%02d/%04d %02d:%02d", *(extract(key) for extract in extractors)
    )


# Label for the rollup across all periods.
ALL_PERIODS = "all"

_PERIOD_FORMATS = {
    YEAR: "%04d",
    MONTH: "%04d-%02d",
    DAY: "%04d-%02d-%02d",
    HOUR: "%04d-%02d-%02d %02d",
}


def period_label(key: Column | str, place_value: int) -> Column:
    """Format a time key at year, month, day or hour grain, e.g. 2021-03-14 02."""
    extractors = (key_year, key_month, key_day, key_hour)
    return format_string(
        _PERIOD_FORMATS[place_value], *(extract(key) for extract in extractors)
    )


def is_weekend(date_col: Column | str) -> Column:
    return dayofweek(date_col).isin(SATURDAY, SUNDAY)


def season_start(date_col: Column | str) -> Column:
    """Return the start of the date's meteorological season: 1 March, June, September or December."""
    return add_months(trunc(date_col, "month"), -(month(date_col) % 3))
