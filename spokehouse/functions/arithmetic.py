"""Column arithmetic that avoids floating-point error in keys and means."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, nullif, when


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quotient(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))


def _rounded_scaled_quotient(
    total: Column | str, count: Column | str, scale: int
) -> Column:
    total = as_column(total).cast("decimal(30,0)")
    count = nullif(as_column(count), lit(0))
    rounding_offset = when(total < 0, -count).otherwise(count)
    return quotient(total * (2 * scale) + rounding_offset, count * 2)


def mean_rounded_to_integer(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded half away from zero to an integer, or null if count is 0."""
    return _rounded_scaled_quotient(total, count, 1)


def mean_rounded_to_two_places(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded exactly to two decimal places, e.g. 201 / 200 gives 1.01."""
    return _rounded_scaled_quotient(total, count, 100) / 100.0


def weighted_sum(terms: Iterable[Column | str], weights: Iterable[float]) -> Column:
    return sum(
        as_column(term) * float(weight)
        for term, weight in zip(terms, weights, strict=True)
    )
