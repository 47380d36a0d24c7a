"""Pseudorandom values that are deterministic across task retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
