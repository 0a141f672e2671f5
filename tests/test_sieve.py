"""Check that the Bloom filter has no false negatives, and few false positives when within capacity."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from spokehouse.runtime.sieve import split_by_bloom_filter


@pytest.mark.parametrize(
    "key_count, most_passed", [(200, 400), (0, 10_001)], ids=["roomy", "overfull"]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, key_count, most_passed
):
    df = spark.range(-1, 10_000).select(nullif("id", lit(-1)).alias("id"))
    keys = spark.range(0, 10_000, 50).select(col("id").cast("int"))
    candidates, unmatched = (
        [row_id for (row_id,) in split.collect()]
        for split in split_by_bloom_filter(df, keys, key_count)
    )
    assert (
        set(candidates) >= set(range(0, 10_000, 50)) and len(candidates) <= most_passed
    )
    assert len(candidates + unmatched) == 10_001 and set(candidates + unmatched) == {
        None,
        *range(10_000),
    }


def test_empty_key_set_matches_no_rows(spark):
    assert [
        split.count()
        for split in split_by_bloom_filter(spark.range(5), spark.range(0), 0)
    ] == [0, 5]
