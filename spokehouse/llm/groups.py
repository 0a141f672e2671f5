"""Detect groups that are too large for one task, and build keys for joining results to their input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from spokehouse.runtime.scratch import materialize


def with_part_count(
    df: DataFrame, group_cols: Sequence[str], max_rows: int, output_col: str
) -> DataFrame:
    """Add the number of splits of at most ``max_rows`` rows each group needs. Keys must not be null.

    Only oversized groups are joined back. They are materialized first, so Spark broadcasts them
    when there are few and otherwise splits the skewed join. ``df`` is read twice.
    """
    counts_df = df.groupBy(*group_cols).agg(
        ceil(count("*") / max_rows).alias(output_col)
    )
    oversized_df = materialize(counts_df.filter(col(output_col) > 1))
    return df.join(oversized_df, list(group_cols), "left").withColumn(
        output_col, coalesce(output_col, lit(1))
    )


def identity_key(*columns: str) -> Column:
    """Build a non-null join key that distinguishes documents with the same ID but different ``columns``."""
    hash_inputs = [expr for column in columns for expr in (isnull(column), column)]
    # Use nullable fields to match the schema read from Parquet; otherwise joins add a cast and a shuffle.
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )
