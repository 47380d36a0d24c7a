"""Earliest-arrival routing over each day's timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import MINUTE, elapsed_seconds
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.filters import drop_invalid_routes
from airtally.operators.parsing import filter_valid_times, filter_valid_dates
from airtally.operators.relaxation import find_min_costs
from airtally.workspace import intermediate_tables


def find_earliest_arrivals(
    flights: DataFrame, hub: str | None = None, min_layover: int = 30 * MINUTE
) -> DataFrame:
    """Find the earliest arrival at each airport reachable from the hub, per day.

    The hub defaults to the busiest origin. A journey may change carriers, needs at least
    ``min_layover`` seconds per connection, and uses only flights dated that day. Arrival times
    are in seconds since the start of that day.

    Of flights with the same route and departure time, only the fastest is used. Each iteration
    joins the newly improved arrivals to their feasible connections, for all days at once.
    """
    if min_layover <= 0:
        raise ValueError("a change of flights must take some time")
    scheduled = filter_valid_times(
        filter_valid_dates(drop_invalid_routes(flights)), ["sched_dep", "sched_arr"]
    )
    dep_time = F.col("sched_dep_s")
    departures = scheduled.groupBy("flight_day", "origin", "destination", dep_time).agg(
        F.min(dep_time + elapsed_seconds("sched_dep_s", "sched_arr_s")).alias("cost"),
        F.count("*").alias("flights"),
    )
    with intermediate_tables(flights.sparkSession) as store:
        timetable = store(departures)
        hub = _find_busiest_origin(timetable) if hub is None else hub
        legs = timetable.filter(F.col("destination") != hub)

        def find_connections(arrivals: DataFrame) -> DataFrame:
            frontier = arrivals.select(
                "flight_day", "destination", F.col("cost") + min_layover
            )
            frontier = broadcast_if_small(
                frontier.toDF("flight_day", "origin", "ready")
            )
            return legs.join(frontier, ["flight_day", "origin"]).filter(
                dep_time >= F.col("ready")
            )

        first_legs = legs.filter(F.col("origin") == hub)
        earliest = find_min_costs(
            first_legs, ["flight_day"], "destination", find_connections
        )
    return earliest.select(
        "flight_day",
        F.col("destination").alias("airport"),
        F.lit(hub).alias("hub"),
        F.col("cost").alias("arrival_second"),
    )


def _find_busiest_origin(timetable: DataFrame) -> str:
    origin_counts = timetable.groupBy("origin").agg(F.sum("flights").alias("flights"))
    busiest = origin_counts.orderBy(F.desc("flights"), "origin").first()
    return busiest.origin if busiest else ""
