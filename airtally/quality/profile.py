"""Exact profiling statistics for text columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.ranking import argmax


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's completeness, distinct count, maximum length and most frequent value.

    A single scan computes value counts for all columns; every statistic is derived from them.
    """
    value, count = F.col("value"), F.col("count")
    is_non_empty = value != ""
    value_counts = df.unpivot([], list(columns), "column_name", "value")
    value_counts = value_counts.groupBy("column_name", "value").count()
    # Add a zero count for each column so that it gets a profile even when the input is empty.
    column_names = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    zero_counts = column_names.withColumn("count", F.lit(0))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def max_over_non_empty(metric: Column) -> Column:
        return F.max(F.when(is_non_empty, metric).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(is_non_empty).alias("filled_rows"),
            F.count_if(is_non_empty).alias("distinct_values"),
            max_over_non_empty(F.length(value)).alias("max_length"),
            argmax(F.when(is_non_empty, value), count).alias("top_value"),
            max_over_non_empty(count).alias("top_rows"),
        )
    )
