"""Compact, mergeable sketches of large key sets. Each sketch is represented as a table."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# About 21 bits per key, with 7 set for each, give a false positive rate of 1 in 500.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def distinct_sketch(key: str) -> Column:
    """Return a HyperLogLog aggregate. Keys are hashed because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(key), _REGISTER_BITS)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter over the keys, with one row per 64-bit ``word``.

    All bits of a key are in one word, so a lookup is an equi-join. The filter is built, stored and
    probed in parallel, and never has to fit on one machine.
    """
    key_count = df.agg(F.hll_sketch_estimate(distinct_sketch(key))).first()[0]
    word_count = F.lit(math.ceil(max(key_count, 1) / _KEYS_PER_WORD)).cast("bigint")
    bloom_filter = df.groupBy(_bloom_word_index(key, word_count).alias("word")).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("bits")
    )
    return bloom_filter.withColumn("words", word_count)


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name``, which is false only if the key is definitely not in the filter."""
    size_row = bloom_filter.select("words").first()
    mask = _bloom_bit_mask(key)
    return (
        df.withColumn(
            "word", _bloom_word_index(key, F.lit(size_row.words if size_row else 1))
        )
        .join(bloom_filter.select("word", "bits"), "word", "left")
        .select(
            *df.columns, F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(name)
        )
    )


def key_counts(df: DataFrame, group: str, key: str) -> DataFrame:
    """Build the input for ``merge_frequency_summaries``.

    Each row counts once for its key and once for the group total, stored under the null key.
    """
    return df.select(
        group,
        F.explode(F.array(key, F.lit(None))).alias(key),
        F.lit(1).cast("bigint").alias("count"),
    )


def merge_frequency_summaries(
    counts: DataFrame, group: str, key: str, capacity: int
) -> DataFrame:
    """Merge counts and summaries into a Misra-Gries summary of up to ``capacity`` keys per group.

    The largest evicted count is subtracted from the remaining counts (Agarwal et al.,
    "Mergeable Summaries", 2012). The total under the null key stays exact.
    """
    window = Window.partitionBy(group)
    rank = F.row_number().over(window.orderBy(F.desc("count"), key))
    cutoff_rank = capacity + 2
    cutoff = F.max(
        F.when(F.col("place") == cutoff_rank, F.col("count")).otherwise(0)
    ).over(window)
    return (
        counts.groupBy(group, key)
        .agg(F.sum("count").alias("count"))
        .withColumn("place", rank)
        .filter(F.col("place") <= cutoff_rank)
        .select(
            group, key, (F.col("count") - F.nvl2(key, cutoff, F.lit(0))).alias("count")
        )
        .filter(F.col("count") > 0)
    )


def frequent_keys(
    summary: DataFrame, group: str, key: str, min_share: float
) -> DataFrame:
    """Return the summary's keys whose count is at least ``min_share`` of their group's total."""
    total = F.max("count").over(Window.partitionBy(group))
    is_frequent = F.isnotnull(key) & (F.col("count") >= total * min_share)
    return (
        summary.withColumn("frequent", is_frequent).filter("frequent").drop("frequent")
    )


def _bloom_word_index(key: str, word_count: Column) -> Column:
    return F.pmod(F.xxhash64(key), word_count)


def _bloom_bit_mask(key: str) -> Column:
    """Build the key's bit mask. Each 6-bit slice of a second hash selects one bit of the word."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    shifts = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
