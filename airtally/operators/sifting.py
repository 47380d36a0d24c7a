"""Pre-filter a large table with a Bloom filter to avoid shuffling rows that a join cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.broadcasts import max_broadcast_rows
from airtally.workspace import materialize

_BITS_PER_ID = 4


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and materialized candidate matches for ``lookup``.

    The integer ``key`` values in ``lookup`` are aggregated into a Bloom filter, stored as a table
    of 64-bit words that fits the broadcast limit regardless of the number of keys. The candidates
    include every match plus false positives, which increase as the filter saturates, so an exact
    join is still required.
    """
    num_words = max_broadcast_rows(df.sparkSession, fields=2)
    if num_words < 1:
        return df.limit(0), df
    hashed = F.xxhash64(F.col(key).cast("bigint"))
    index = F.shiftrightunsigned(hashed, 6 * _BITS_PER_ID) % num_words
    mask = _bloom_bitmask(hashed)
    bloom = lookup.groupBy(index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    bloom = F.broadcast(materialize(bloom))
    may_match = (index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(bloom, may_match, "left_anti"), materialize(
        df.join(bloom, may_match, "left_semi")
    )


def _bloom_bitmask(hashed: Column) -> Column:
    """Build a 64-bit mask using the hash's lowest six-bit fields as bit positions."""
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ID)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
