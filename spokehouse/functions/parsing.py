"""Parse source text into numbers and timestamps. Invalid input returns null instead of raising.

Patterns are anchored with ``\\A`` and ``\\z``, since ``$`` would accept a trailing line break.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

from spokehouse.functions.arithmetic import as_column

# Patterns for source IDs and durations.
DIGITS = r"[0-9]+"
DECIMAL = r"[0-9]+(?:\.[0-9]+)?"


class TimeFormat(NamedTuple):
    """A timestamp regex and the replacement that reorders its groups as ``year-month-day hour:minute``."""

    pattern: str
    iso_order: str


_YEAR = r"((?!0000)[0-9]{4})"
_SECONDS = r"(?::[0-5][0-9])?"
_MONTH_FIRST = "$3-$1-$2 $4:$5"

PADDED = TimeFormat(
    rf"([0-9]{{2}})/([0-9]{{2}})/{_YEAR} ([0-9]{{2}}):([0-9]{{2}})", _MONTH_FIRST
)
UNPADDED = TimeFormat(
    rf"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR} ([0-9]{{1,2}}):([0-9]{{2}})", _MONTH_FIRST
)
YEAR_FIRST = TimeFormat(
    rf"{_YEAR}-([0-9]{{2}})-([0-9]{{2}}) ([0-9]{{2}}):([0-9]{{2}})", "$1-$2-$3 $4:$5"
)

# All timestamp formats seen in the feed. Seconds, if present, are truncated.
MIXED_FORMATS = tuple(
    TimeFormat(fmt.pattern + _SECONDS, fmt.iso_order) for fmt in (UNPADDED, YEAR_FIRST)
)


def empty_as_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column | str, max_digits: int) -> Column:
    """Parse ASCII digits as an integer of at most ``max_digits`` digits, ignoring leading zeros."""
    return when(
        matches(text, rf"0*[0-9]{{1,{max_digits}}}"), as_column(text).try_cast("long")
    )


def parse_duration(text: Column | str, max_digits: int) -> Column:
    """Parse unsigned decimal seconds, rounding half up to an integer of at most ``max_digits`` digits.

    Rounding depends only on the first decimal digit, so it is exact for fractions of any length.
    """
    text = as_column(text)
    integer_pattern = rf"0*[0-9]{{1,{max_digits}}}"
    rounded = substring_index(text, ".", 1).try_cast("int") + text.rlike(
        r"\.[5-9]"
    ).cast("int")
    overflow_pattern = rf"0*9{{{max_digits}}}\.[5-9]"
    return when(matches(text, integer_pattern), text.try_cast("int")).when(
        matches(text, rf"(?!{overflow_pattern}){integer_pattern}\.[0-9]+"), rounded
    )


def is_positive_decimal(decimal_text: Column | str) -> Column:
    """Check whether an unsigned decimal is greater than 0 before rounding."""
    return as_column(decimal_text).rlike("[1-9]")


def parse_minute(
    text: Column | str, formats: Sequence[TimeFormat] = (PADDED,)
) -> Column:
    """Parse a minute-precision TIMESTAMP_NTZ using ``formats``; invalid values (30 February, 24:00) return null."""
    iso_candidates = [
        when(
            matches(text, fmt.pattern),
            regexp_replace(text, rf"\A{fmt.pattern}\z", fmt.iso_order),
        )
        for fmt in formats
    ]
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")
