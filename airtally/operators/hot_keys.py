"""Hot key detection and skew-tolerant ordered window operations.

A standard window sorts an entire group in one task. Here hot groups are split into slices by sort
order, such as the hours of a day. Each slice is windowed independently, and state from preceding
slices comes from a second window over one summary row per slice. The results are exact, and other
groups cost no more than with a standard window.

The window operations require the ``is_hot`` column from ``mark_hot_keys``, and ``slice_of`` must be
non-decreasing with respect to ``order``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import materialize

HOT_KEY_THRESHOLD = 50_000

# Metadata set on the ``is_hot`` column when at least one key is hot.
_HOT_KEY_METADATA = {"any_hot": True}


def mark_hot_keys(df: DataFrame, key: str, above: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Flag keys with more than ``above`` rows as ``is_hot``. Counting scans only the key column."""
    hot_keys = materialize(
        df.groupBy(key).agg((F.count("*") > above).alias("is_hot")).filter("is_hot")
    )
    if hot_keys.isEmpty():
        return df.withColumn("is_hot", F.lit(False))
    marked = df.join(broadcast_if_small(hot_keys), key, "left")
    return marked.withColumn("is_hot", F.col("is_hot").isNotNull()).withMetadata(
        "is_hot", _HOT_KEY_METADATA
    )


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_of: Column
) -> DataFrame:
    """Pair consecutive rows per group as ``previous`` and ``current`` structs of ``order``."""
    sliced = _slice_hot_keys(df, slice_of).withColumn("current", F.struct(*order))
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    slice_pairs = sliced.select(
        *keys, F.lag("current").over(slice_window).alias("previous"), "current"
    )
    boundary_pairs = (
        sliced.filter("is_hot")
        .groupBy(*keys, "slice")
        .agg(F.min("current").alias("first"), F.max("current").alias("last"))
        .select(
            *keys,
            F.lag("last").over(Window.partitionBy(*keys).orderBy("slice")),
            "first",
        )
    )
    return slice_pairs.union(boundary_pairs).filter(F.col("previous").isNotNull())


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    **value_cols: Column,
) -> DataFrame:
    """Add a per-group running total for each named expression. Values must be non-null."""
    sliced = _slice_hot_keys(df, slice_of).withColumns(
        {**value_cols, "is_row": F.lit(True)}
    )
    group_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # One offset row per slice holds the total of preceding slices and sorts before the data rows.
    offsets = (
        sliced.filter("is_hot")
        .groupBy(*keys, "slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns({name: F.sum(name).over(preceding_window) for name in value_cols})
        .withColumn("is_row", F.lit(False))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("is_row", *order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in value_cols})
        .filter("is_row")
        .drop("slice", "is_row")
    )


def _slice_hot_keys(df: DataFrame, slice_of: Column) -> DataFrame:
    """Assign hot rows a ``slice``. Materialize if any exist, as windows and summaries reuse them."""
    sliced = df.withColumn("slice", F.when(F.col("is_hot"), slice_of))
    return (
        materialize(sliced)
        if df.schema["is_hot"].metadata == _HOT_KEY_METADATA
        else sliced
    )
