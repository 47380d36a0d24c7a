"""Convert gate events into flight records so that reports can run on the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.parsing import nulls_as_empty
from airtally.sinks.files import write_csv
from airtally.sources.layouts import FLIGHT_FIELDS
from airtally.streaming.gate_feed import (
    ARRIVAL,
    CANCELLATION,
    DEPARTURE,
    filter_by_event_type,
)

_EVENT_TYPES = (DEPARTURE, ARRIVAL, CANCELLATION)


def assemble_flights(events: DataFrame) -> DataFrame:
    """Build one record per flight that has a departure or cancellation event, with times in UTC.

    Uses the latest event of each type by event time, regardless of when it was received.
    Codes and the schedule come from the departure, falling back to the cancellation. Fields
    that no event provides are empty.
    """
    event_struct = F.struct(
        "event_time",
        "event_id",
        "scheduled_at",
        "carrier_code",
        "tail_number",
        "airport",
    )
    latest_events = (
        F.max(F.when(F.col("event_type") == event_type, event_struct)).alias(event_type)
        for event_type in _EVENT_TYPES
    )
    flights = (
        filter_by_event_type(events, *_EVENT_TYPES)
        .dropna(subset="event_time")
        .groupBy("flight_id")
        .agg(*latest_events)
        .withColumn("lead", F.coalesce(DEPARTURE, CANCELLATION))
        .filter(F.col("lead").isNotNull())
    )
    records = flights.select(
        "flight_id",
        "lead.carrier_code",
        _format_utc("lead.scheduled_at", "yyyy-MM-dd").alias("flight_date"),
        F.col("lead.airport").alias("origin"),
        F.col("arrival.airport").alias("destination"),
        "lead.tail_number",
        _format_utc("lead.scheduled_at").alias("sched_dep"),
        _format_utc("arrival.scheduled_at").alias("sched_arr"),
        _format_utc("departure.event_time").alias("actual_dep"),
        _format_utc("arrival.event_time").alias("actual_arr"),
    )
    return nulls_as_empty(records)


def write_flight_files(records: DataFrame, output_path: str) -> None:
    """Overwrite ``output_path`` with flight CSV files, leaving missing columns empty."""
    output_cols = (
        name if name in records.columns else F.lit("").alias(name)
        for name in FLIGHT_FIELDS
    )
    write_csv(records.select(*output_cols), output_path, header=True)


def _format_utc(col_name: str, pattern: str = "HH:mm:ss") -> Column:
    """Format a timestamp in UTC. Avoids ``date_format``, which uses the session time zone."""
    formatted = F.to_csv(
        F.struct(col_name), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return F.when(F.col(col_name).isNotNull(), formatted)
