"""Route statistics, year-over-year route changes and carrier network overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import mean_minutes
from airtally.functions.dates import flight_year
from airtally.functions.text import all_present, miles, any_missing
from airtally.operators.aggregates import aggregate_delays
from airtally.operators.filters import drop_invalid_routes
from airtally.operators.parsing import filter_valid_dates, with_delay
from airtally.operators.ranking import argmax
from airtally.workspace import materialize

ROUTE_KEYS = ("origin", "destination")


def route_statistics(flights: DataFrame) -> DataFrame:
    """Return flights, cancellations, carriers, modal distance and mean delay per directed route."""
    pre_aggregated = aggregate_delays(
        with_delay(flights.filter(all_present(*ROUTE_KEYS))),
        *ROUTE_KEYS,
        F.nullif("carrier_code", F.lit("")).alias("carrier_code"),
        miles().alias("miles"),
        any_missing("actual_dep").alias("is_cancelled"),
    )
    distance_frequency = F.sum("flights").over(Window.partitionBy(*ROUTE_KEYS, "miles"))
    # Repartition by route so the window, the distinct count and the totals share one shuffle.
    by_route = (
        pre_aggregated.repartition(*ROUTE_KEYS)
        .withColumn("filed_so", distance_frequency)
        .groupBy(*ROUTE_KEYS)
    )
    return by_route.agg(
        F.sum("flights").alias("flights"),
        F.sum(F.when(F.col("is_cancelled"), F.col("flights")).otherwise(0)).alias(
            "cancelled"
        ),
        F.count_distinct("carrier_code").alias("carriers"),
        argmax("miles", "filed_so").alias("usual_miles"),
        mean_minutes(F.sum("delay_s"), F.sum("timed_flights")).alias(
            "avg_delay_minutes"
        ),
    )


def compute_yearly_changes(flights: DataFrame) -> DataFrame:
    """Count the routes each carrier opened, kept and dropped since the previous year.

    Years at the edge of the data are not compared, as every route would look opened or dropped.
    """
    carrier_route_keys = ["carrier_code", *ROUTE_KEYS]
    yearly_routes = (
        filter_valid_dates(flights.filter(all_present(*carrier_route_keys)))
        .select(*carrier_route_keys, flight_year())
        .distinct()
    )
    in_current_year = F.col("now")
    in_previous_year = F.col("before")
    routes = (
        yearly_routes.withColumn("years_later", F.explode(F.lit([0, 1])))
        .groupBy(
            *carrier_route_keys,
            (F.col("flight_year") + F.col("years_later")).alias("flight_year"),
        )
        .agg(
            F.bool_or(F.col("years_later") == 0).alias("now"),
            F.bool_or(F.col("years_later") == 1).alias("before"),
        )
    )
    changes = routes.groupBy("carrier_code", "flight_year").agg(
        F.count_if(in_current_year & ~in_previous_year).alias("opened"),
        F.count_if(in_current_year & in_previous_year).alias("kept"),
        F.count_if(in_previous_year & ~in_current_year).alias("dropped"),
    )
    year_window = Window.partitionBy("flight_year")
    current_total = F.sum(F.col("kept") + F.col("opened")).over(year_window)
    previous_total = F.sum(F.col("kept") + F.col("dropped")).over(year_window)
    is_comparable = (current_total > 0) & (previous_total > 0)
    return (
        changes.withColumn("comparable", is_comparable)
        .filter("comparable")
        .drop("comparable")
    )


def compute_network_overlap(flights: DataFrame) -> DataFrame:
    """Compute the Jaccard index of undirected routes for each carrier pair that shares a route.

    Flights are first deduplicated to one row per carrier and route. The self-join then matches only
    carriers that share a route, and its cost per route does not depend on the number of flights.
    """
    endpoints = [
        F.least(*ROUTE_KEYS).alias("one_end"),
        F.greatest(*ROUTE_KEYS).alias("other_end"),
    ]
    valid_flights = drop_invalid_routes(flights).filter(all_present("carrier_code"))
    carrier_routes = materialize(
        valid_flights.select("carrier_code", *endpoints).distinct()
    )
    route_counts = carrier_routes.groupBy("carrier_code").count()
    carrier_pairs = (
        carrier_routes.withColumnRenamed("carrier_code", "carrier_a")
        .join(
            carrier_routes.withColumnRenamed("carrier_code", "carrier_b"),
            ["one_end", "other_end"],
        )
        .filter(F.col("carrier_a") < F.col("carrier_b"))
        .groupBy("carrier_a", "carrier_b")
        .agg(F.count("*").alias("shared_routes"))
        .join(route_counts.toDF("carrier_a", "routes_a"), "carrier_a")
        .join(route_counts.toDF("carrier_b", "routes_b"), "carrier_b")
    )
    union_size = F.col("routes_a") + F.col("routes_b") - F.col("shared_routes")
    overlap = (F.col("shared_routes") / union_size).alias("overlap")
    return carrier_pairs.select(
        "carrier_a", "carrier_b", "routes_a", "routes_b", "shared_routes", overlap
    )
