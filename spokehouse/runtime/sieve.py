"""Use a Bloom filter to prune non-matching rows before a shuffle, for key sets of any size.

The filter is a broadcast table of 64-bit words with a bounded size. It has no false negatives, but
its false positive rate grows as it saturates, so it must be followed by an exact join or
comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 19
MAX_BROADCAST_KEYS = 10_000

_WORD, _BITS = "_sieve_word", "_sieve_bits"


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and definite non-matches, without shuffling it.

    Every column of ``keys_df`` must also exist in ``df``. ``key_count`` is only used to size the filter.
    """
    num_words = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    # Cast to a common type, since equal values of different types can hash differently.
    common_schema = df.select(*keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias(_WORD)).agg(bit_or(bitmask).alias(_BITS))
    )
    might_contain = (word_index == col(_WORD)) & (
        col(_BITS).bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def split_by_bloom_filter_if_large(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`split_by_bloom_filter` before a join with a large, materialized ``keys_df``.

    Spark broadcasts small key sets automatically, so in that case all rows are returned as possible matches.
    """
    return (
        split_by_bloom_filter(df, keys_df, key_count)
        if key_count > MAX_BROADCAST_KEYS
        else (df, df.limit(0))
    )
