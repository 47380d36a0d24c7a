"""Schedule analyses: missed connections and peak concurrent flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    DAY,
    MINUTE,
    wrap_clock_difference,
    arrival_difference,
    departure_difference,
    elapsed_seconds,
)
from airtally.functions.dates import MAX_EPOCH_DAY, epoch_period, scheduled_departure
from airtally.functions.text import all_present
from airtally.operators.pair_counts import count_overtakes
from airtally.operators.parsing import (
    filter_valid_times,
    filter_valid_dates,
    with_columns_once,
)
from airtally.operators.ranking import argmax
from airtally.operators.reshaping import explode_rows
from airtally.session import limit_rows_per_task
from airtally.workspace import materialize


def missed_connections(
    flights: DataFrame, min_layover: int = 30 * MINUTE, max_layover: int = 180 * MINUTE
) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per airport and carrier.

    An arrival connects to the same carrier's departures scheduled between ``min_layover`` and
    ``max_layover`` seconds later. A connection is missed if the actual layover is below the
    minimum. Connections at a hub grow quadratically with flights, so they are counted without
    enumerating the pairs.
    """
    valid_flights = filter_valid_times(
        filter_valid_dates(
            flights.filter(all_present("carrier_code", "origin", "destination"))
        )
    )
    departure_time = scheduled_departure()
    earliest_connection = (
        departure_time + elapsed_seconds("sched_dep_s", "sched_arr_s") + min_layover
    )
    inbound = {
        "airport": F.col("destination"),
        "leads": F.lit(True),
        "planned": earliest_connection,
        "actual": earliest_connection + wrap_clock_difference(arrival_difference()),
    }
    outbound = {
        "airport": F.col("origin"),
        "leads": F.lit(False),
        "planned": departure_time,
        "actual": departure_time + wrap_clock_difference(departure_difference()),
    }
    events = valid_flights.select("carrier_code", explode_rows(inbound, outbound))
    weighted_events = events.groupBy(*events.columns).agg(F.count("*").alias("weight"))
    station_keys = ["airport", "carrier_code"]
    counts = count_overtakes(
        _assign_time_buckets(weighted_events, max_layover - min_layover + 1),
        ["cell", *station_keys],
        station_keys,
    )
    station_stats = counts.select(
        *station_keys,
        F.col("pairs").alias("connections"),
        F.col("overtaken").alias("missed"),
        (F.col("overtaken") / F.col("pairs")).alias("missed_share"),
    )
    # Each flight expands to four rows in the sort: two events, each in two buckets.
    with limit_rows_per_task(flights, copies=4):
        return materialize(station_stats)


def _assign_time_buckets(events: DataFrame, span: int) -> DataFrame:
    """Bucket events so "planned 0 to ``span - 1`` later" becomes "planned no earlier" per bucket.

    Time is split into periods of length ``span``. An outbound event in the inbound event's period
    always meets the upper bound, and one in the next period always meets the lower bound. This
    gives two buckets (``cell``) per period. The second negates the time offset, which turns the
    upper bound into a lower bound. Bucketing also reduces skew by spreading a hub over many tasks.
    """
    planned = F.col("planned")
    is_inbound = F.col("leads")
    period = epoch_period(planned, span)
    offset = F.pmod(planned, span)
    same_period = {"cell": 2 * period, "planned": offset}
    next_period = {
        "cell": 2 * period + F.when(is_inbound, 1).otherwise(-1),
        "planned": F.when(is_inbound, 1).otherwise(0) - offset,
    }
    other_columns = [name for name in events.columns if name != "planned"]
    return events.select(*other_columns, explode_rows(same_period, next_period))


def compute_daily_peaks(flights: DataFrame) -> DataFrame:
    """Compute each carrier's daily peak of concurrent scheduled flights and when it starts.

    Flights are split at midnight so each day can be processed independently. A day's window then
    holds at most one row per second. Days after the year 9999, which a very large hour value can
    produce, have no valid date and are dropped.
    """
    valid_flights = filter_valid_times(
        filter_valid_dates(flights.filter(all_present("carrier_code"))),
        ["sched_dep", "sched_arr"],
    )
    start = F.col("start")
    end = F.col("end")
    midnight = F.col("day") * DAY
    departure_time = scheduled_departure()
    daily_segments = (
        with_columns_once(
            valid_flights,
            start=departure_time,
            end=departure_time + elapsed_seconds("sched_dep_s", "sched_arr_s"),
        )
        .filter(end > start)
        .withColumn(
            "day",
            F.explode(F.sequence(epoch_period(start, DAY), epoch_period(end - 1, DAY))),
        )
    )
    start_event = {"second": F.greatest(start - midnight, F.lit(0)), "change": F.lit(1)}
    end_event = {"second": F.least(end - midnight, F.lit(DAY)), "change": F.lit(-1)}
    changes = (
        daily_segments.select(
            "carrier_code", "day", explode_rows(start_event, end_event)
        )
        .groupBy("day", "carrier_code", "second")
        .agg(F.sum("change").alias("change"))
    )
    running_window = Window.partitionBy("day", "carrier_code").orderBy("second")
    peaks = (
        changes.withColumn("under_way", F.sum("change").over(running_window))
        .groupBy("day", "carrier_code")
        .agg(
            F.max("under_way").alias("peak_flights"),
            argmax("second", "under_way").cast("int").alias("peak_second"),
        )
    )
    flight_day = F.date_from_unix_date("day").alias("flight_day")
    valid_peaks = peaks.filter(F.col("day") <= MAX_EPOCH_DAY)
    return valid_peaks.select("carrier_code", flight_day, "peak_flights", "peak_second")
