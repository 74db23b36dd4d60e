"""Bloom filtering to separate rows that cannot match a join, without shuffling the large side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_NUMBER_BITS = 20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `table` and rows whose key is definitely absent.

    The table's keys are broadcast as a Bloom filter of up to about a million 64-bit words. Beyond
    roughly ten million keys the false positive rate climbs, but there are never false negatives.
    Join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS).alias("_word")
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = table.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
