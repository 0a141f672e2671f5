"""Data quality checks that count violations of constraints Parquet cannot enforce."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.clock import (
    YEAR,
    is_valid_time_key,
    key_day,
    key_hour,
    key_minute,
    key_month,
)
from spokehouse.model.star import CALENDAR_RANGES, DIGIT_LIMITS, FOREIGN_KEYS
from spokehouse.model.table import Table
from spokehouse.operators.stacking import stack, union_all
from spokehouse.runtime.scratch import materialize

# Maps (column name, rule name) to a condition that is true when a row violates the rule.
RowRules = dict[tuple[str, str], Column]

_KEY_PARTS = {
    "month": key_month,
    "day": key_day,
    "hour": key_hour,
    "minute": key_minute,
}


class ConstraintViolation(Exception):
    """Raised when rows violate a warehouse constraint."""


def not_null_rules(columns: Iterable[str]) -> RowRules:
    return {(name, "not_null"): isnull(name) for name in columns}


def digit_rules(limits: Mapping[str, int] = DIGIT_LIMITS) -> RowRules:
    return {
        (name, "digits"): ~col(name).between(1 - 10**digits, 10**digits - 1)
        for name, digits in limits.items()
    }


def range_rules(bounds: Mapping[str, tuple[int, int]]) -> RowRules:
    return {
        (name, "range"): ~col(name).between(*bound) for name, bound in bounds.items()
    }


def time_key_rules(keys: Iterable[str] = ("start_time_id", "end_time_id")) -> RowRules:
    """Build independent range checks for each key's month, day, hour and minute. 30 February passes."""
    return {
        (key, part): ~extract_part(F.abs(col(key) % YEAR)).between(
            *CALENDAR_RANGES[part]
        )
        for key in keys
        for part, extract_part in _KEY_PARTS.items()
    }


def real_minute_rules(
    keys: Iterable[str] = ("start_time_id", "end_time_id")
) -> RowRules:
    return {(key, "calendar"): ~is_valid_time_key(key) for key in keys}


def check_rows(df: DataFrame, rules: RowRules) -> DataFrame:
    """Return ``column_name``, ``rule`` and ``violations`` for every rule, using a single scan."""
    counts_df = df.agg(array(*map(count_if, rules.values())).alias("counts"))
    column_names, rule_names = zip(*rules)
    violations = [col("counts")[index] for index in range(len(rules))]
    return counts_df.select(
        stack(column_name=column_names, rule=rule_names, violations=violations)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``count``."""
    return df.filter(isnotnull(column)).groupBy(column).count().filter(col("count") > 1)


def check_unique_key(df: DataFrame, column: str) -> DataFrame:
    """Count duplicates beyond the first row per key, as one row in the :func:`check_rows` schema."""
    duplicate_count_df = find_duplicate_values(df, column).agg(
        F.sum(col("count") - 1).alias("surplus")
    )
    return duplicate_count_df.select(
        lit(column).alias("column_name"),
        lit("unique").alias("rule"),
        zeroifnull("surplus").alias("violations"),
    )


def summarize_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Count duplicated keys, their surplus rows and the keys with conflicting rows.

    With few duplicated keys, Spark pushes the semi-join down to the scan, so only the key column is
    shuffled in full. Otherwise the aggregations run first, so a skewed key cannot overload a task.
    """
    key_stats_df = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(column)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
        .join(materialize(find_duplicate_values(df, column)), column, "left_semi")
    )
    return key_stats_df.agg(
        count("*").alias("repeated_keys"),
        zeroifnull(F.sum(col("rows") - 1)).alias("surplus_rows"),
        count_if(col("versions") > 1).alias("conflicting_keys"),
    )


def check_foreign_keys(
    keyed_trips: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count orphaned rows and distinct missing values for each foreign key into ``dimensions``.

    All keys are counted in one scan, so only their distinct values are joined to the dimensions.
    """
    foreign_keys = {
        column: table for column, table in FOREIGN_KEYS.items() if table in dimensions
    }
    unpivoted_keys = stack(
        column_name=list(foreign_keys),
        dimension=[table.name for table in foreign_keys.values()],
        value=[col(column) for column in foreign_keys],
    )
    references_df = keyed_trips.select(unpivoted_keys).filter(isnotnull("value"))
    dim_keys_df = union_all(
        dim_df.select(
            lit(table.name).alias("dimension"), col(table.key[0]).alias("value")
        )
        for table, dim_df in dimensions.items()
    )
    orphans_df = (
        references_df.groupBy(*references_df.columns)
        .count()
        .join(dim_keys_df, ["dimension", "value"], "left_anti")
    )

    def count_violations(column: str) -> Column:
        row_count = when(col("column_name") == column, col("count"))
        return struct(
            lit(column).alias("column_name"),
            zeroifnull(F.sum(row_count)).alias("violations"),
            count(row_count).alias("missing_keys"),
        )

    return orphans_df.agg(
        array(*map(count_violations, foreign_keys)).alias("totals")
    ).select(inline("totals"))


def check_references(
    keyed_trips: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return foreign key violation counts in the :func:`check_rows` schema."""
    rule = lit("foreign_key").alias("rule")
    return check_foreign_keys(keyed_trips, dimensions).select(
        "column_name", rule, "violations"
    )


def enforce_constraints(checks_df: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any check failed. Expects one row per constraint."""
    if failed_checks := checks_df.filter(col("violations") > 0).collect():
        messages = sorted(
            " ".join(str(value) for value in row) for row in failed_checks
        )
        raise ConstraintViolation("; ".join(messages))
