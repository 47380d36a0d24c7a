"""Size checks that every DataFrame must pass before it is broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_KEY = "spark.airtally.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a flat DataFrame, using actual string and binary lengths."""
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_cols]
    row_bytes = sum(lengths, F.lit(_BYTES_PER_FIELD * len(df.columns)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    return estimate_size_bytes(df) <= _get_broadcast_limit(df.sparkSession)


def max_broadcast_rows(spark: SparkSession, fields: int) -> int:
    """Return how many rows of ``fields`` numeric columns fit within the broadcast limit."""
    return _get_broadcast_limit(spark) // (_BYTES_PER_FIELD * fields)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit; otherwise fall back to a shuffle join.

    Both strategies handle hot keys: a broadcast join does not shuffle the large side, and adaptive
    query execution (AQE) splits the skewed partitions of a shuffle join. AQE can only do so when
    both sides come directly from a shuffle, so ``materialize`` aggregated input first. That also
    avoids recomputing it after the size check.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
