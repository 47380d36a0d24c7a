"""Row numbering and range splitting for DataFrames too large for a single task."""

from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.ranking import SortOrder
from airtally.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Sort the rows and number them from 1, without shuffling them into a single partition.

    Each range partition is numbered independently, and only the partition sizes are collected to
    compute the offsets. The result remains sorted.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {"sort_range": F.spark_partition_id(), output_col: index_in_partition()}
        )
    )
    sizes = dict(indexed.groupBy("sort_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(F.lit(np.fromiter(offsets, np.int64)), "sort_range")
    return indexed.withColumn(output_col, F.col(output_col) + offset).drop("sort_range")


def build_range_filters(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[Column]:
    """Build filters that split ``df`` into at most ``num_ranges`` ordered ranges of similar size.

    ``range_key`` must be numeric and non-null. Rows with equal keys fall in the same range.
    """
    value = range_key.cast("double")
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    quantiles = df.select(value.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    return [(value > low) & (value <= high) for low, high in pairwise(bounds)]


def split_by_range(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per range from ``build_range_filters``."""
    return [
        df.filter(condition)
        for condition in build_range_filters(df, range_key, num_ranges)
    ]
