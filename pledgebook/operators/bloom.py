"""A DataFrame-backed Bloom filter that is built, stored and probed in parallel at any scale.

Each key sets a few bits in a single 64-bit word (a blocked Bloom filter; Putze, Sanders and
Singler, 2007). Building is a grouped bitwise OR, and probing is one equi-join on the word index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word and its index take 16 bytes, or 3.2 bytes per key. The false positive rate is under 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 6


def build_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter on ``key``, sized for up to ``capacity`` distinct values."""
    num_words = capacity // KEYS_PER_WORD + 1
    return (
        df.groupBy(_word(key, num_words).alias("word"))
        .agg(F.bit_or(_bit_mask(key)).alias("bits"))
        .withMetadata("word", {"words": num_words})
    )


def screen(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` may be in the filter. There are no false negatives."""
    return _probe_filter(df, key, bloom_filter).select(df.columns)


def aggregate_matching_keys(
    df: DataFrame, key: str, bloom_filter: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the rows that pass ``screen`` by ``key``, shuffling them at most once.

    Each key maps to one word, so rows partitioned by word are already co-located by key.
    """
    return (
        _probe_filter(df, key, bloom_filter)
        .groupBy("_word", key)
        .agg(*agg_exprs)
        .drop("_word")
    )


def _probe_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    num_words = bloom_filter.schema["word"].metadata["words"]
    joined_df = df.withColumn("_word", _word(key, num_words)).join(
        bloom_filter.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")),
        "_word",
    )
    return joined_df.filter(_bit_mask(key).bitwiseAND(F.bitwise_not("_bits")) == 0)


def _word(key: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
