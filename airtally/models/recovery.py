"""Regression model of each carrier's in-flight recovery from departure delays."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    wrap_clock_difference,
    arrival_difference,
    departure_difference,
    to_minutes,
)
from airtally.functions.text import all_present, miles
from airtally.operators.parsing import filter_valid_times, with_columns_once

# Departure delay (seconds), distance (miles) and arrival delay (seconds).
_VARIABLES = ("dep", "miles", "arr")
_PRODUCTS = tuple(combinations_with_replacement(_VARIABLES, 2))
# Relative tolerance below which a determinant is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-14


def fit_arrival_regression(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay and distance per carrier.

    Delays are signed, in minutes, and adjusted for midnight rollover. The coefficients are null if
    there is no unique solution, for example when all of a carrier's flights have the same distance.
    """
    flight_count = F.col("flights")
    carrier_stats = _compute_scatter_matrix(flights).filter(flight_count >= min_flights)
    dep_dep, dep_miles, dep_arr, miles_miles, miles_arr, arr_arr = (
        F.col(f"{a}_{b}") for a, b in _PRODUCTS
    )
    determinant = dep_dep * miles_miles - dep_miles * dep_miles
    safe_det = F.when(
        determinant > _SINGULARITY_TOLERANCE * dep_dep * miles_miles, determinant
    )
    dep_coef = (dep_arr * miles_miles - miles_arr * dep_miles) / safe_det
    miles_coef = (miles_arr * dep_dep - dep_arr * dep_miles) / safe_det
    intercept = (
        F.col("arr") - dep_coef * F.col("dep") - miles_coef * F.col("miles")
    ) / flight_count
    raw_error = arr_arr - dep_coef * dep_arr - miles_coef * miles_arr
    squared_error = F.when(
        raw_error <= _SINGULARITY_TOLERANCE * arr_arr, 0.0
    ).otherwise(raw_error)
    return carrier_stats.select(
        "carrier_code",
        "flights",
        to_minutes(intercept).alias("intercept"),
        dep_coef.alias("per_dep_minute"),
        to_minutes(miles_coef).alias("per_mile"),
        to_minutes(F.sqrt(squared_error) / flight_count).alias("rmse"),
    )


def _compute_scatter_matrix(flights: DataFrame) -> DataFrame:
    """Compute each carrier's variable sums, and its covariances scaled by the squared flight count.

    Uses exact integer arithmetic (64-bit within a partition, wide decimals across partitions), so
    a constant variable has a variance of exactly zero.
    """
    observations = with_columns_once(
        filter_valid_times(flights.filter(all_present("carrier_code"))),
        dep=wrap_clock_difference(departure_difference()),
        miles=miles().cast("bigint"),
        arr=wrap_clock_difference(arrival_difference()),
    ).dropna(subset="miles")
    terms = {name: F.col(name) for name in _VARIABLES}
    terms |= {f"{a}_{b}": F.col(a) * F.col(b) for a, b in _PRODUCTS}
    totals = (
        observations.groupBy("carrier_code", F.spark_partition_id())
        .agg(
            F.count("*").alias("flights"),
            *(F.sum(t).alias(name) for name, t in terms.items()),
        )
        .groupBy("carrier_code")
        .agg(
            F.sum("flights").alias("flights"),
            *(F.sum(F.col(name).cast("decimal(28, 0)")).alias(name) for name in terms),
        )
    )

    def scaled_covariance(a: str, b: str) -> Column:
        return (F.col("flights") * F.col(f"{a}_{b}") - F.col(a) * F.col(b)).cast(
            "double"
        )

    return totals.withColumns(
        {f"{a}_{b}": scaled_covariance(a, b) for a, b in _PRODUCTS}
    )
