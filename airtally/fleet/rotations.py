"""Analyze aircraft rotations: the sequence of legs flown by each tail number.

Duplicate records count as one leg. A placeholder tail number can cause heavy skew, so tails
with more than ``hot_above`` records are sorted in hourly buckets across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    HOUR,
    LATE_SECONDS,
    MINUTE,
    wrap_clock_difference,
    clamp_early,
    departure_difference,
    elapsed_seconds,
    mean_minutes,
    to_minutes,
)
from airtally.functions.dates import epoch_period, scheduled_departure
from airtally.functions.text import all_present, or_empty
from airtally.operators.hot_keys import (
    HOT_KEY_THRESHOLD,
    pair_consecutive_rows,
    mark_hot_keys,
    with_running_totals,
)
from airtally.operators.parsing import filter_valid_times, filter_valid_dates


def turnarounds(
    flights: DataFrame,
    longest_turnaround: int = 4 * HOUR,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Count stops between consecutive legs by type and compute the mean turnaround per airport.

    A stop counts as ``overlapping`` if the leg departs before the previous one arrives, or else
    under ``breaks`` if it departs from a different airport; both indicate bad or missing records.
    Valid stops are ``turnarounds`` up to ``longest_turnaround`` seconds and ``long_stops`` beyond.
    """
    ground_seconds = F.col("current.departure") - F.col("previous.arrival")
    same_airport = F.col("current.origin") == F.col("previous.destination")
    is_turnaround = same_airport & ground_seconds.between(0, longest_turnaround)
    mean_turnaround = mean_minutes(
        F.sum(F.when(is_turnaround, ground_seconds)), F.count_if(is_turnaround)
    )
    by_airport = _pair_consecutive_legs(flights, hot_above).groupBy(
        F.col("current.origin").alias("airport")
    )
    return by_airport.agg(
        F.count_if(ground_seconds < 0).alias("overlapping"),
        F.count_if((ground_seconds >= 0) & ~same_airport).alias("breaks"),
        F.count_if(is_turnaround).alias("turnarounds"),
        F.count_if(same_airport & (ground_seconds > longest_turnaround)).alias(
            "long_stops"
        ),
        mean_turnaround.alias("avg_turnaround_minutes"),
    )


def inherited_delay(
    flights: DataFrame,
    shortest_turnaround: int = 30 * MINUTE,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute how much of each airport's departure delay is caused by late inbound aircraft.

    An aircraft is ready ``shortest_turnaround`` seconds after it arrives. Delay accrued before
    that point is inherited. Only legs that follow an arrival at the same airport are included.
    """
    actual_departure = F.col("current.departure")
    planned_departure = F.col("current.due")
    previous_arrival = F.col("previous.arrival")
    stops = _pair_consecutive_legs(
        flights, hot_above, due=scheduled_departure()
    ).filter(
        (F.col("current.origin") == F.col("previous.destination"))
        & (actual_departure >= previous_arrival)
    )
    delay = F.sum(clamp_early(actual_departure - planned_departure))
    inherited = F.sum(
        clamp_early(
            F.least(actual_departure, previous_arrival + shortest_turnaround)
            - planned_departure
        )
    )
    return stops.groupBy(F.col("current.origin").alias("airport")).agg(
        F.count("*").alias("departures"),
        to_minutes(delay).alias("delay_minutes"),
        to_minutes(inherited).alias("inherited_minutes"),
        F.try_divide(inherited, delay).alias("inherited_share"),
    )


def delay_chains(
    flights: DataFrame,
    late_seconds: int = LATE_SECONDS,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find runs of two or more consecutive late departures per tail number and day."""
    partition_cols = ["tail_number", "flight_day"]
    valid_flights = filter_valid_times(
        _prepare_tail_flights(flights, hot_above), ["sched_dep", "actual_dep"]
    )
    lateness = wrap_clock_difference(departure_difference()).alias("lateness")
    legs = valid_flights.select(
        *partition_cols, "is_hot", "sched_dep_s", or_empty("origin"), lateness
    ).distinct()
    is_late = F.col("lateness") >= late_seconds
    # Gaps and islands: late legs in the same run share a running count of on-time legs.
    numbered_legs = with_running_totals(
        legs,
        keys=partition_cols,
        order=["sched_dep_s", "origin", "lateness"],
        slice_of=epoch_period(F.col("sched_dep_s"), HOUR),
        leg=F.lit(1),
        punctual_legs=(~is_late).cast("int"),
    )
    chains = (
        numbered_legs.filter(is_late)
        .groupBy(*partition_cols, "punctual_legs")
        .agg(
            F.min(F.struct("leg", "origin", "lateness")).alias("first"),
            F.count("*").alias("legs"),
            F.sum("lateness").alias("lateness"),
        )
    )
    return chains.filter(F.col("legs") > 1).select(
        *partition_cols,
        F.col("first.leg").cast("int").alias("first_leg"),
        F.col("first.origin").alias("first_origin"),
        to_minutes(F.col("first.lateness")).alias("first_late_minutes"),
        F.col("legs").cast("int"),
        to_minutes(F.col("lateness")).alias("total_late_minutes"),
    )


def _pair_consecutive_legs(
    flights: DataFrame, hot_above: int, **extra_cols: Column
) -> DataFrame:
    """Pair each leg (``current``) after a tail's first with the preceding leg (``previous``)."""
    valid_flights = _prepare_tail_flights(flights, hot_above).filter(
        all_present("origin", "destination")
    )
    departure = scheduled_departure() + wrap_clock_difference(departure_difference())
    time_cols = {
        "departure": departure,
        "arrival": departure + elapsed_seconds("actual_dep_s", "actual_arr_s"),
    }
    order_cols = [*time_cols, "origin", "destination", *extra_cols]
    legs = filter_valid_times(
        valid_flights, ["sched_dep", "actual_dep", "actual_arr"]
    ).withColumns(time_cols | extra_cols)
    return pair_consecutive_rows(
        legs.select("tail_number", "is_hot", *order_cols).distinct(),
        keys=["tail_number"],
        order=order_cols,
        slice_of=epoch_period(F.col("departure"), HOUR),
    )


def _prepare_tail_flights(flights: DataFrame, hot_above: int) -> DataFrame:
    return filter_valid_dates(
        mark_hot_keys(
            flights.filter(all_present("tail_number")), "tail_number", hot_above
        )
    )
