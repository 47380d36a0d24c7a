"""Top-k and argmax operators for grouped data.

Each task reduces its own rows per group before the shuffle, so a skewed group costs no more
than reading its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def keep_max_per_group(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the row with the maximum ``by`` values per group, breaking ties on the other columns.

    If ``count_as`` is set, add a column with that name containing the group's row count.
    """
    value_cols = [*by, *(name for name in df.columns if name not in (*keys, *by))]
    count_cols = [count_as] if count_as else []
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*value_cols)).alias("greatest"),
        *(F.count("*").alias(c) for c in count_cols)
    )
    return aggregated.select(*keys, "greatest.*", *count_cols).select(
        *df.columns, *count_cols
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based rank, ``place``. Ties add no rows."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_overall(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank, ``place``, limiting before the window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def collect_by_rank(
    ranked: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect ``top_per_group`` output into a rank-ordered array of at most k structs per group."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", *fields)))
    entries = F.transform(sorted_entries, lambda entry: entry.dropFields("place"))
    return ranked.groupBy(*keys).agg(entries.alias(output_col))


def argmax(
    value: Column | str, score: Column | str, window: WindowSpec | None = None
) -> Column:
    """Return the highest-scoring non-null value in a group or window, or the smallest if tied."""
    value, score = (F.col(c) if isinstance(c, str) else c for c in (value, score))
    best = F.min(F.when(value.isNotNull(), F.struct(-score, value.alias("value"))))
    return (best.over(window) if window else best)["value"]
