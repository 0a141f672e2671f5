"""Split CSV lines with strict quote validation.

A field must either contain no double quotes or be fully quoted, with inner quotes escaped by
doubling. Spark's CSV reader tolerates malformed quoting and drops lines that appear blank, so it
can neither identify the lines for the bad-records file nor account for every input line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from spokehouse.functions.arithmetic import as_column
from spokehouse.functions.parsing import empty_as_null, matches

# Possessive quantifiers keep matching linear in time and constant in stack depth for any line length.
_FIELD_PATTERN = r'(?>"((?:[^"]++|"")*+)"|([^",]*+))'


def strip_carriage_return(line: Column | str) -> Column:
    """Remove a single trailing carriage return, if present."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Split a line into unquoted field values, or return null if it is malformed."""
    line = as_column(line)
    # Lines never contain a line feed, so it is a safe temporary delimiter while unquoting.
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2")
    unquoted = split(replace(substr(delimited, lit(2)), lit('""'), lit('"')), "\n")
    is_well_formed = matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, unquoted)


def field_value(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is missing or empty."""
    return empty_as_null(get(fields, index))
