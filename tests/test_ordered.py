"""Compare the distributed window operators with Spark's built-in window functions on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, rank, row_number

from spokehouse.operators.ordered import (
    with_lag,
    with_rank,
    with_row_number,
    with_exclusive_cumsum,
)
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    values = [
        (row_id, rng.choice([5, 5, rng.randrange(12)]), rng.randrange(-3, 9))
        for row_id in range(500)
    ]
    rng.shuffle(values)
    return make_df(spark, "id long, team long, points long", values)


def test_row_numbers_have_no_gaps(rows):
    order_by = [desc("points"), "id"]
    expected = rows.withColumn(
        "place", row_number().over(Window.orderBy(*order_by)) + 2**40
    )
    assert collect_sorted_rows(
        with_row_number(rows, order_by, "place", after=2**40)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_exclusive_cumsum_accumulates_across_partitions(rows, within):
    running_total = F.sum("points").over(Window.partitionBy(*within).orderBy("id"))
    expected = rows.withColumn("before", running_total - col("points"))
    assert collect_sorted_rows(
        with_exclusive_cumsum(rows, "points", ["id"], "before", within)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_ties_share_a_rank(rows, within):
    expected = rows.withColumn(
        "rank", rank().over(Window.partitionBy(*within).orderBy(desc("points")))
    )
    assert collect_sorted_rows(
        with_rank(rows, "points", "rank", within)
    ) == collect_sorted_rows(expected)


def test_lag_crosses_partition_boundaries_but_not_groups(rows):
    expected = rows.withColumn(
        "last", lag("points").over(Window.partitionBy("team").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_lag(rows, col("points"), ["id"], "last", ["team"])
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_empty_output(rows):
    assert with_row_number(rows.limit(0), ["id"], "place").isEmpty()
    assert with_lag(rows.limit(0), col("points"), ["id"], "last", ["team"]).isEmpty()
