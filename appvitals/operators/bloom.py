"""Bloom filter for dropping rows with no join match before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter: 32 MB including their indices, regardless of the number of keys.
_WORDS = 1 << 21


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key occurs in ``keys_df``, plus some false positives, using a broadcast Bloom filter.

    Each key sets two bits in one word. The false positive rate is about 2% with ten million keys and 60% with a
    hundred million, so an exact join must follow.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.shiftrightunsigned(key_hash, 12) % _WORDS
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        F.col("bloom_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
