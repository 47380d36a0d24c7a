"""Delay per departure airport over time.

Window functions run over daily or per-second aggregates rather than individual flights, so
partition size is bounded by the time range, even for hub airports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import DAY, MINUTE, mean_minutes
from airtally.functions.dates import epoch_period, scheduled_departure
from airtally.functions.text import all_present
from airtally.operators.aggregates import (
    avg_delay_minutes,
    aggregate_delays,
    mean_exceeds,
    sum_columns,
)
from airtally.operators.parsing import (
    filter_valid_dates,
    filter_known_delay,
    with_delay,
)


def daily_delay_totals(flights: DataFrame) -> DataFrame:
    """Aggregate flights with a known delay by origin and day."""
    return aggregate_delays(
        filter_known_delay(filter_valid_dates(flights.filter(all_present("origin")))),
        "origin",
        "flight_day",
    )


def rolling_delay(flights: DataFrame) -> DataFrame:
    """Return each airport's trailing 7-day mean delay by day, including days without flights."""
    origin_window = Window.partitionBy("origin").orderBy("flight_day")
    # Fill date gaps by expanding each row up to the day before the next date with flights.
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("flight_day").over(origin_window), 1), "flight_day"
    )
    expanded_days = (
        daily_delay_totals(flights)
        .withColumn("until", fill_end_date)
        .withColumn("day", F.explode(F.sequence("flight_day", "until")))
    )
    has_flights = F.col("day") == F.col("flight_day")
    gap_filled = expanded_days.select(
        "origin",
        F.col("day").alias("flight_day"),
        *(
            F.when(has_flights, F.col(name)).otherwise(0).alias(name)
            for name in ("flights", "delay_s")
        ),
    )
    week_window = origin_window.rowsBetween(-6, Window.currentRow)
    week_flights = F.sum("flights").over(week_window)
    return gap_filled.select(
        "origin",
        "flight_day",
        "flights",
        week_flights.alias("week_flights"),
        mean_minutes(F.sum("delay_s").over(week_window), week_flights).alias(
            "week_avg_minutes"
        ),
    )


def disruption_days(
    flights: DataFrame,
    factor: int = 2,
    baseline_days: int = 28,
    min_flights: int = 3,
    min_baseline_flights: int = 10,
) -> DataFrame:
    """Return days when an airport's mean delay exceeded ``factor`` times its trailing baseline."""
    origin_window = Window.partitionBy("origin").orderBy(F.unix_date("flight_day"))
    baseline_window = origin_window.rangeBetween(-baseline_days, -1)
    daily_totals = daily_delay_totals(flights).withColumns(
        {
            "baseline_flights": F.sum("flights").over(baseline_window),
            "baseline_s": F.sum("delay_s").over(baseline_window),
        }
    )
    count = F.col("flights")
    baseline_count = F.col("baseline_flights")
    is_disrupted = (
        (count >= min_flights)
        & (baseline_count >= min_baseline_flights)
        & mean_exceeds(
            F.col("delay_s"), count, F.col("baseline_s") * factor, baseline_count
        )
    )
    return daily_totals.filter(is_disrupted).select(
        "origin",
        "flight_day",
        "flights",
        avg_delay_minutes(),
        "baseline_flights",
        mean_minutes(F.col("baseline_s"), baseline_count).alias("baseline_minutes"),
    )


def delay_by_congestion(
    flights: DataFrame, radius_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Aggregate delay by airport and count of other departures within +/- ``radius_seconds``.

    The count uses scheduled times and is the difference of two running totals, which avoids a
    self-join. Windows are partitioned by airport and day, with rows near midnight replicated to
    the adjacent day, so a partition never holds much more than one row per second of a day.
    """
    departure_time = F.col("due")
    scheduled = with_delay(
        filter_valid_dates(flights.filter(all_present("origin")))
    ).dropna(subset="sched_dep_s")
    per_second = aggregate_delays(
        scheduled, "origin", scheduled_departure().alias("due")
    )
    overlapping_days = F.sequence(
        epoch_period(departure_time - radius_seconds, DAY),
        epoch_period(departure_time + radius_seconds, DAY),
    )
    day_window = Window.partitionBy("day", "origin").orderBy(departure_time)
    count_through_end = F.sum("flights").over(
        day_window.rangeBetween(Window.unboundedPreceding, radius_seconds)
    )
    count_before_start = F.sum("flights").over(
        day_window.rangeBetween(Window.unboundedPreceding, -radius_seconds - 1)
    )
    return (
        per_second.withColumn("day", F.explode(overlapping_days))
        .withColumn(
            "nearby_flights",
            count_through_end - F.coalesce(count_before_start, F.lit(0)) - 1,
        )
        .filter(F.col("day") == epoch_period(departure_time, DAY))
        .groupBy("origin", "nearby_flights")
        .agg(*sum_columns("flights", "timed_flights", "delay_s"))
        .select(
            "origin", "nearby_flights", "flights", "timed_flights", avg_delay_minutes()
        )
    )
