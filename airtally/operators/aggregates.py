"""Aggregations shared by the reports.

Flights are pre-aggregated to counts and integer sums before any join, so only one row per key and
task is shuffled instead of one per flight, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import mean_minutes
from airtally.functions.text import or_empty
from airtally.operators.joins import (
    deduplicate_aircrafts,
    deduplicate_airlines,
    deduplicate_airline_names,
)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def count_by_airport(flights: DataFrame) -> DataFrame:
    """Count ``departures`` per origin, grouping missing origins under the empty string."""
    return flights.groupBy(or_empty("origin")).agg(F.count("*").alias("departures"))


def aggregate_delays(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``flights`` and ``timed_flights`` (non-null delay), and sum ``delay_s``, per group."""
    return flights.groupBy(*keys).agg(
        F.count("*").alias("flights"),
        F.count("delay_s").alias("timed_flights"),
        F.coalesce(F.sum("delay_s"), F.lit(0)).alias("delay_s"),
    )


def avg_delay_minutes() -> Column:
    """Return the mean delay of an ``aggregate_delays`` row, or null if it has no timed flights."""
    return mean_minutes(F.col("delay_s"), F.col("timed_flights")).alias(
        "avg_delay_minutes"
    )


def mean_exceeds(
    total: Column, count: Column, other_total: Column, other_count: Column
) -> Column:
    """Check whether the first mean exceeds the second, cross-multiplying to avoid rounding error."""
    dtype = "decimal(19, 0)"
    return total.cast(dtype) * other_count.cast(dtype) > other_total.cast(
        dtype
    ) * count.cast(dtype)


def avg_delay_by_code(carrier_totals: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return each listed carrier's mean delay, max name and count of (flight, listing) ``pairs``."""
    return _weight_by_listings(carrier_totals, deduplicate_airlines(airlines)).select(
        "carrier_code",
        "airline_name",
        F.col("timed_flights").alias("pairs"),
        avg_delay_minutes(),
    )


def avg_delay_by_name(carrier_totals: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the mean delay per airline name. A carrier listed twice under a name counts twice."""
    return (
        _weight_by_listings(carrier_totals, deduplicate_airline_names(airlines))
        .groupBy("airline_name")
        .agg(*sum_columns("timed_flights", "delay_s"))
        .select("airline_name", avg_delay_minutes())
    )


def _weight_by_listings(carrier_totals: DataFrame, listings: DataFrame) -> DataFrame:
    joined = carrier_totals.filter(F.col("timed_flights") > 0).join(
        listings, "carrier_code"
    )
    return joined.withColumns(
        {name: F.col(name) * F.col("listings") for name in ("timed_flights", "delay_s")}
    )


def count_by_carrier_and_tail(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per carrier and tail number across all dates, including cancellations."""
    grouped = flights.groupBy(or_empty("carrier_code"), or_empty("tail_number"))
    return grouped.agg(F.count("*").alias("flights"))


def usage_by_airline_name(usage: DataFrame, airlines: DataFrame) -> DataFrame:
    """Sum ``count_by_carrier_and_tail`` by airline name and tail, once per distinct carrier name."""
    joined = usage.join(deduplicate_airline_names(airlines), "carrier_code")
    return joined.groupBy("tail_number", "airline_name").agg(*sum_columns("flights"))


def count_by_tail(
    usage: DataFrame, airlines: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Count (flight, airline listing, aircraft listing) combinations per tail as ``flights``.

    A tail number shared by several airlines is attributed entirely to the name that sorts last.
    """
    weighted_flights = (F.col("flights") * F.col("listings")).alias("flights")
    tail_totals = (
        usage.join(deduplicate_airlines(airlines), "carrier_code")
        .groupBy("tail_number")
        .agg(
            F.max(F.struct("airline_name", "country")).alias("airline"),
            F.sum(weighted_flights).alias("flights"),
        )
    )
    return tail_totals.join(deduplicate_aircrafts(aircrafts), "tail_number").select(
        "airline.*", "tail_number", "manufacturer", "model", weighted_flights
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the ``observations`` count and nearest-rank percentiles ``p<percent>`` per group.

    Percentiles come from a histogram, so the cost after the first aggregation depends on the number
    of distinct values rather than the group size. Suits discrete values like whole seconds or miles.
    """
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("count").over(group_window.orderBy(value_col)),
            "observations": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("up_to_here") * 100 >= F.col("observations") * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).alias(f"p{percent}")

    return cumulative_counts.groupBy(*keys, "observations").agg(
        *map(percentile, percents)
    )
