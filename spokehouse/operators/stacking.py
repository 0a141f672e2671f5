"""Helpers to union DataFrames and stack values into rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def stack(**columns: Sequence[Column | str | int]) -> Column:
    """Return a generator column that emits one row per index of the equal-length ``columns``.

    Strings are treated as literals, not column names.
    """
    row_structs = (
        struct(*(lit(value).alias(name) for name, value in zip(columns, values)))
        for values in zip(*columns.values(), strict=True)
    )
    return inline(array(*row_structs))
