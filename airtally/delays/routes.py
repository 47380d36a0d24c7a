"""Delay per carrier and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import elapsed_seconds, mean_minutes, to_minutes
from airtally.functions.dates import flight_year, month_label, month_number
from airtally.functions.text import all_present
from airtally.operators.aggregates import (
    aggregate_delays,
    exact_percentiles,
    mean_exceeds,
)
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.parsing import (
    filter_valid_times,
    filter_valid_dates,
    filter_known_delay,
)
from airtally.workspace import materialize

CARRIER_ROUTE_KEY = ("carrier_code", "origin", "destination")


def find_chronic_late_routes(flights: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of months in which a carrier route's mean delay exceeded the network mean."""
    valid_flights = filter_known_delay(
        filter_valid_dates(flights.filter(all_present(*CARRIER_ROUTE_KEY)))
    )
    monthly_totals = materialize(
        aggregate_delays(
            valid_flights, *CARRIER_ROUTE_KEY, month_number().alias("month")
        )
    )
    network_totals = monthly_totals.groupBy("month").agg(
        F.sum("delay_s").alias("network_s"), F.sum("flights").alias("network_flights")
    )
    late_months = monthly_totals.join(
        broadcast_if_small(materialize(network_totals)), "month"
    ).filter(
        mean_exceeds(
            *map(F.col, ("delay_s", "flights", "network_s", "network_flights"))
        )
    )
    # Gaps and islands: month minus rank is constant within a streak, so it identifies the streak.
    rank = F.row_number().over(Window.partitionBy(*CARRIER_ROUTE_KEY).orderBy("month"))
    streaks = (
        late_months.withColumn("run", F.col("month") - rank)
        .groupBy(*CARRIER_ROUTE_KEY, "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("flights").alias("flights"),
            mean_minutes(F.sum("delay_s"), F.sum("flights")).alias("avg_delay_minutes"),
        )
    )
    return streaks.filter(F.col("months") >= min_months).drop("run")


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Return schedule padding (scheduled minus actual duration) per carrier, route and year.

    A carrier can look punctual by scheduling more time than it needs. The median is the typical
    padding; a non-negative p10 means at least 90% of flights took no longer than scheduled.
    """
    padding = elapsed_seconds("sched_dep_s", "sched_arr_s") - elapsed_seconds(
        "actual_dep_s", "actual_arr_s"
    )
    valid_flights = filter_valid_times(
        filter_valid_dates(flights.filter(all_present(*CARRIER_ROUTE_KEY)))
    )
    flight_padding = valid_flights.select(
        *CARRIER_ROUTE_KEY, flight_year(), padding.alias("padding_s")
    )
    return exact_percentiles(
        flight_padding, [*CARRIER_ROUTE_KEY, "flight_year"], "padding_s", [10, 50]
    ).select(
        *CARRIER_ROUTE_KEY,
        "flight_year",
        F.col("observations").alias("flights"),
        to_minutes(F.col("p50")).alias("median_padding_minutes"),
        to_minutes(F.col("p10")).alias("p10_padding_minutes"),
    )
