"""Approximate aggregations using sketches whose size is bounded regardless of flight count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import to_minutes
from airtally.functions.dates import month_label, month_number
from airtally.functions.text import all_present
from airtally.operators.aggregates import sum_columns
from airtally.operators.filters import drop_cancelled
from airtally.operators.parsing import filter_valid_dates, filter_known_delay
from airtally.workspace import materialize

ALL_TIME = "all"

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KiB.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch of this size has a count error of at most 0.022% of its input rows.
_ROUTES_PER_SKETCH = 10_000
_ROUTE_SKETCHES = 32


def monthly_fleet_sketches(flights: DataFrame) -> DataFrame:
    """Return exact flight counts and HyperLogLog sketches of tail numbers per origin and month."""
    by_origin_month = filter_valid_dates(
        flights.filter(all_present("origin", "tail_number"))
    ).groupBy("origin", month_number().alias("flight_month"))
    sketches = by_origin_month.agg(
        F.count("*").alias("flights"),
        F.hll_sketch_agg("tail_number", _HLL_LOG_REGISTERS).alias("tails"),
    )
    return sketches.withColumn("flight_month", month_label(F.col("flight_month")))


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct aircraft per origin by month, year and all time."""
    periods = F.array(
        "flight_month", F.substring("flight_month", 1, 4), F.lit(ALL_TIME)
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("origin", "period")
        .agg(
            *sum_columns("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft"),
        )
    )


def delay_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 delay per origin, within the given relative rank error."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay_s", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    airport_quantiles = (
        filter_known_delay(flights.filter(all_present("origin")))
        .groupBy("origin")
        .agg(F.count("*").alias("flights"), quantiles.alias("quantiles"))
    )
    return airport_quantiles.select(
        "origin",
        "flights",
        *(
            to_minutes(F.col("quantiles")[i]).alias(f"p{p}_minutes")
            for i, p in enumerate(percentiles)
        ),
    )


def busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes with at least ``min_share`` of all departures, with estimated counts.

    The threshold is lowered to 75% of ``min_share`` to avoid false negatives. Routes are
    hash-partitioned across several sketches so that partial sketches are also merged in parallel.
    """
    if min_share < 0.001:
        raise ValueError(
            "the sketches are too coarse for shares below 0.001; count the routes"
        )
    # Length-prefix the origin so the key is unambiguous for any characters in the airport codes.
    route_key = F.concat(
        F.length("origin").cast("string"), F.lit(":"), "origin", "destination"
    )
    routes = drop_cancelled(
        flights.filter(all_present("origin", "destination"))
    ).select(route_key.alias("route"))
    top_k = F.expr(f"approx_top_k(route, {_ROUTES_PER_SKETCH}, {_ROUTES_PER_SKETCH})")
    sketches = materialize(
        routes.groupBy(F.pmod(F.hash("route"), _ROUTE_SKETCHES).alias("sketch")).agg(
            F.count("*").alias("departures"), top_k.alias("routes")
        )
    )
    total = sketches.agg(F.sum("departures")).first()[0] or 0
    heavy_hitters = sketches.select(F.inline("routes")).filter(
        F.col("count") >= 0.75 * min_share * total
    )
    parts = F.split("item", ":", 2)
    origin_length = parts[0].cast("int")
    codes = parts[1]
    return heavy_hitters.select(
        F.left(codes, origin_length).alias("origin"),
        F.substr(codes, origin_length + 1).alias("destination"),
        F.col("count").alias("departures"),
        F.lit(total).cast("bigint").alias("total_departures"),
    )
