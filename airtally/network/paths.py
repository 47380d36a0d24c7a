"""Shortest paths between airports, by number of legs or by mileage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import all_present, miles
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.filters import drop_invalid_routes
from airtally.operators.shortest_paths import shortest_paths
from airtally.workspace import materialize

ROUTE_KEYS = ("origin", "destination")


def find_fewest_legs(flights: DataFrame) -> DataFrame:
    """Find the minimum number of ``legs`` between each connected airport pair, per carrier."""
    valid_flights = drop_invalid_routes(flights).filter(all_present("carrier_code"))
    edges = materialize(valid_flights.select("carrier_code", *ROUTE_KEYS).distinct())
    paths = shortest_paths(edges.withColumn("length", F.lit(1)), ["carrier_code"])
    return paths.select("carrier_code", *ROUTE_KEYS, F.col("steps").alias("legs"))


def find_shortest_miles(flights: DataFrame) -> DataFrame:
    """Find the shortest-path and direct-flight mileage for each connected airport pair.

    Each edge is weighted by the minimum valid distance recorded for its route.
    """
    route_distances = (
        drop_invalid_routes(flights)
        .groupBy(*ROUTE_KEYS)
        .agg(F.min(miles()).cast("bigint").alias("length"))
    )
    edges = materialize(route_distances.dropna(subset="length"))
    paths = shortest_paths(edges).join(
        broadcast_if_small(edges), list(ROUTE_KEYS), "left"
    )
    return paths.withColumnsRenamed(
        {"cost": "miles", "steps": "legs", "length": "direct_miles"}
    )
