"""Network-wide delay breakdowns for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    arrival_difference,
    clamp_early,
    departure_difference,
    hour_of_day,
    mean_minutes,
)
from airtally.functions.dates import flight_year
from airtally.functions.text import or_empty
from airtally.operators.aggregates import (
    avg_delay_minutes,
    aggregate_delays,
    sum_columns,
)
from airtally.operators.parsing import (
    filter_valid_dates,
    filter_known_delay,
    with_delay,
)
from airtally.session import limit_rows_per_task
from airtally.workspace import materialize

_DIMENSIONS = ("flight_year", "carrier_code", "origin")
_TOTALS = ("flights", "timed_flights", "delay_s")

# Maps each grouping level to (grouping dimensions, rolled-up dimensions). Adjacent entries use
# the same column order where possible, so the seven windows need only three sorts.
_SUBTOTALS = {
    7: ([], ["flight_year", "carrier_code", "origin"]),
    3: (["flight_year"], ["carrier_code", "origin"]),
    1: (["flight_year", "carrier_code"], ["origin"]),
    6: (["origin"], ["flight_year", "carrier_code"]),
    2: (["origin", "flight_year"], ["carrier_code"]),
    5: (["carrier_code"], ["origin", "flight_year"]),
    4: (["carrier_code", "origin"], ["flight_year"]),
}


def delay_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of flight count, mean delay and exact fleet size by year, carrier and origin.

    A rolled-up dimension is null and has its bit set in ``grouping_level``: 4 for the year, 2 for
    the carrier, 1 for the origin. Distinct tail numbers are counted first, so the cube expands
    only one row per year, carrier and origin, regardless of fleet size.
    """
    per_tail = aggregate_delays(
        with_delay(filter_valid_dates(flights)),
        flight_year(),
        or_empty("carrier_code"),
        or_empty("origin"),
        F.nullif("tail_number", F.lit("")).alias("tail_number"),
    )
    with limit_rows_per_task(flights, copies=3):
        base_totals = materialize(_count_distinct_tails(per_tail))
    aircraft_count_cols = [f"aircraft_{level}" for level in range(8)]
    cube = base_totals.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        *sum_columns(*_TOTALS, *aircraft_count_cols),
    )
    aircraft_count = F.array(*aircraft_count_cols)[F.col("grouping_level")].alias(
        "aircraft"
    )
    return cube.select(
        "grouping_level",
        *_DIMENSIONS,
        "flights",
        "timed_flights",
        avg_delay_minutes(),
        aircraft_count,
    )


def _count_distinct_tails(per_tail: DataFrame) -> DataFrame:
    """Aggregate by year, carrier and origin, with an additive ``aircraft_<level>`` per level.

    A tail number is counted only on its first row in each group of a level. It has at most one
    row per year, carrier and origin, so window partitions stay small even for the busiest aircraft.
    """
    aircraft_counts = [F.count("tail_number").alias("aircraft_0")]
    for level, (group_cols, rollup_cols) in _SUBTOTALS.items():
        tail_window = Window.partitionBy("tail_number", *group_cols).orderBy(
            *rollup_cols
        )
        per_tail = per_tail.withColumn(
            f"place_{level}", F.row_number().over(tail_window)
        )
        first_occurrence = F.when(F.col(f"place_{level}") == 1, F.col("tail_number"))
        aircraft_counts.append(F.count(first_occurrence).alias(f"aircraft_{level}"))
    return per_tail.groupBy(*_DIMENSIONS).agg(*sum_columns(*_TOTALS), *aircraft_counts)


def weekday_hour_delay(flights: DataFrame) -> DataFrame:
    """Return mean departure, arrival and total delay by weekday (Monday = 1) and scheduled hour."""
    count = F.count("*")
    departure_delay = F.sum(clamp_early(departure_difference()))
    arrival_delay = F.sum(clamp_early(arrival_difference()))
    by_weekday_hour = filter_known_delay(filter_valid_dates(flights)).groupBy(
        (F.weekday("flight_day") + 1).alias("day_of_week"),
        hour_of_day(F.col("sched_dep_s")).alias("dep_hour"),
    )
    return by_weekday_hour.agg(
        count.alias("flights"),
        F.count_if(F.col("delay_s") > 0).alias("delayed_flights"),
        mean_minutes(departure_delay, count).alias("avg_dep_minutes"),
        mean_minutes(arrival_delay, count).alias("avg_arr_minutes"),
        mean_minutes(F.sum("delay_s"), count).alias("avg_delay_minutes"),
    )
