"""Distributed, skew-resistant row numbers, cumulative sums, ranks and lags.

A standard window function processes each group in one task, which fails when a group is heavily
skewed or the window is unpartitioned. These operators instead range-partition the rows evenly by
sort order, regardless of group boundaries. Each partition is processed independently, and one row
per partition carries state across boundaries, so the data collected or broadcast is bounded by the
number of shuffle partitions. Grouping columns must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from spokehouse.runtime.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_PLACE = "_place"
_CARRY = "_carry"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# The lower 33 bits of a monotonically increasing ID hold the row's position within its partition.
_IDS_PER_PARTITION = 1 << 33


def _with_partition_positions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's range partition ID and position, materialized so retries cannot change them."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id() % _IDS_PER_PARTITION
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _PLACE: position})
    )


def _preceding_partitions_total(partitioned_df: DataFrame, agg_expr: Column) -> Column:
    """Return a column that sums ``agg_expr`` over all partitions preceding the row's partition."""
    if len(partitioned_df.inputFiles()) == 1:
        return lit(0).cast("long")
    totals = dict(partitioned_df.groupBy(_SLICE).agg(zeroifnull(agg_expr)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]")


def _with_partition_carry(
    partitioned_df: DataFrame, carry_expr: Column, within: Sequence[str]
) -> DataFrame:
    """Add ``carry_expr``, an aggregate per partition and group that is null in a group's first partition.

    Only a partition's first group can continue from an earlier partition, so at most one row per
    partition is broadcast.
    """
    carry_df = (
        partitioned_df.groupBy(_SLICE, *within)
        .agg(carry_expr.alias(_CARRY))
        .filter(isnotnull(_CARRY))
    )
    return partitioned_df.join(broadcast(carry_df), [_SLICE, *within], "left")


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order`` should have no ties."""
    partitioned_df = _with_partition_positions(df, order)
    row_number = (
        _preceding_partitions_total(partitioned_df, count("*"))
        + col(_PLACE)
        + (after + 1)
    )
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def with_exclusive_cumsum(
    df: DataFrame,
    value_col: str,
    order: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the per-group cumulative sum of the integer column ``value_col``, excluding the current row."""
    partitioned_df = _with_partition_positions(df, [*within, *order])
    if within:
        carry_window = (
            Window.partitionBy(*within)
            .orderBy(_SLICE)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        partitioned_df = _with_partition_carry(
            partitioned_df, F.sum(F.sum(value_col)).over(carry_window), within
        )
    else:
        partitioned_df = partitioned_df.withColumn(
            _CARRY, _preceding_partitions_total(partitioned_df, F.sum(value_col))
        )
    local_window = (
        Window.partitionBy(_SLICE, *within)
        .orderBy(_PLACE)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    cumsum = zeroifnull(F.sum(value_col).over(local_window)) + zeroifnull(_CARRY)
    return partitioned_df.select(*df.columns, cumsum.alias(output_col))


def with_rank(
    df: DataFrame,
    rank_by: str,
    output_col: str,
    within: Sequence[str] = (),
    order: SortOrder | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group. As in SQL ``RANK``, ties share a rank and leave gaps.

    ``rank_by`` must not be null. ``order`` sorts its values and defaults to descending. Ties are
    aggregated before sorting, so even a heavily skewed value contributes only one row to the sort.
    """
    tie_counts_df = df.groupBy(*within, rank_by).agg(count("*").alias("_ties"))
    cumsum_df = with_exclusive_cumsum(
        tie_counts_df, "_ties", order or [desc(rank_by)], output_col, within
    )
    ranks_df = cumsum_df.select(
        *within, rank_by, (col(output_col) + 1).alias(output_col)
    )
    return df.join(ranks_df, [*within, rank_by]).select(*df.columns, output_col)


def with_lag(
    df: DataFrame,
    value: Column,
    order: SortOrder,
    output_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Add ``value`` from the previous row in the same group, or null for the group's first row.

    ``value`` must not be null; wrap nullable values in a struct.
    """
    partitioned_df = _with_partition_positions(df, [*within, *order])
    prev_partition_last = lag(max_by(value, _PLACE)).over(
        Window.partitionBy(*within).orderBy(_SLICE)
    )
    local_lag = lag(value).over(Window.partitionBy(_SLICE, *within).orderBy(_PLACE))
    with_carry_df = _with_partition_carry(partitioned_df, prev_partition_last, within)
    return with_carry_df.select(
        *df.columns, coalesce(local_lag, col(_CARRY)).alias(output_col)
    )
