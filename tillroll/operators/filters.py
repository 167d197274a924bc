"""Filters for columns that are expensive to compute and key sets that are too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2^18 64-bit words, giving a false positive rate of about 2% with a million keys.
_FILTER_WORD_BITS = 18


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown.

    Spark would push a plain filter below the projection, and so parse a text again for each reference to its value.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    The keys are broadcast as a Bloom filter of bounded size, so more keys only raise the false positive rate. The
    ``on`` columns must have the same types on both sides; matching is null-safe. Each output rescans ``df``.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(may_match).select(df.columns), probed.filter(
        ~may_match
    ).select(df.columns)
