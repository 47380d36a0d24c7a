"""Skew-resistant joins and running totals for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.broadcasts import fits_broadcast

SALT_BUCKETS = 256


def bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Return a hash bucket in ``[0, num_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a materialized ``lookup`` table that has one row per ``join_key``.

    The lookup is broadcast if its measured size is small enough. Otherwise the join is salted: each
    key's rows are hashed on ``spread_by`` into ``SALT_BUCKETS`` buckets, and the lookup row is
    replicated only to the buckets that need it.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, "left")
    salted = df.withColumn("salt", bucket(SALT_BUCKETS, spread_by))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def exclusive_running_total(
    weight: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``weight`` over the preceding rows. Each window partition must be small."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight


def compute_block_offsets(
    df: DataFrame, partition_by: Sequence[str], block_col: str, weight: Column
) -> DataFrame:
    """Return each block's total ``block_weight`` and its ``block_start`` offset.

    The offset is the total weight of the preceding blocks in the window partition. Adding
    ``exclusive_running_total`` within a block gives a running total over a partition of any size.
    """
    blocks = df.groupBy(*partition_by, block_col).agg(
        F.sum(weight).alias("block_weight")
    )
    return blocks.withColumn(
        "block_start",
        exclusive_running_total(F.col("block_weight"), partition_by, [block_col]),
    )
