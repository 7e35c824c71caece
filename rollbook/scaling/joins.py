"""Joins and scans that stay parallel on skewed input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 2**20

_BLOOM_BITS_PER_KEY = 4


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next operator
    doesn't rely on the join's partitioning. An aggregation on the same keys before or after the join prevents
    this. Adding a hash of the keys as an extra join key restores both conditions. The left side can always be
    split; the right side only in an inner join.
    """
    key_hash = F.xxhash64(*keys)
    hashed_left, hashed_right = (
        side.withColumn("_key_hash", key_hash) for side in (left, right)
    )
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join two DataFrames, handling skewed keys on either side.

    Spark cannot split the right side of a left outer join, so matched and unmatched rows are computed separately.
    """
    matched_df = splittable_join(left, right, keys)
    unmatched_df = splittable_join(
        left, right.select(*keys).distinct(), keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def apply_bloom_filter(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows of ``df`` whose keys may be in ``build_df``, using a blocked Bloom filter.

    The filter is a table of at most ``num_words`` 64-bit words, so it can be broadcast regardless of key count.
    At eight keys per word the false positive rate is about 1 in 30, and there are no false negatives.
    With ``left_anti``, return the rows that the filter rejects instead.
    """
    key_hash = F.xxhash64(*keys)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, position: acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        ),
        bit_positions,
        F.lit(0),
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), F.lit(num_words)
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing this explicitly to ``repartition`` prevents AQE from coalescing partitions that are small but
    expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(
    df: DataFrame, key: str, splits_per_core: int = 2
) -> DataFrame:
    """Repartition a small scan with expensive rows evenly across cores. Large and streaming scans are not shuffled.

    Spark reads a small input as at most about one split per core, and most of the data is often in one split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= splits_per_core * num_cores:
        return df
    return df.repartition(num_cores, key)
