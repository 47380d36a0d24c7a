"""Queries that replay stored tables in batches, restarting the streaming job for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.csv_files import stream_csv
from airtally.sources.layouts import (
    DELAY_MASK,
    DEPARTURE_MASK,
    FLIGHT_FIELDS,
    TAIL_MASK,
    ColumnMask,
)
from airtally.sources.line_tables import split_by_file, unpack_lines
from airtally.sources.tables import Tables
from airtally.streaming.departures import DelayAlerts, HourlyDepartures
from airtally.streaming.duty_sessions import DutySessions
from airtally.streaming.flights import ArrivalMatches, FlightStatus
from airtally.streaming.job import StreamingJob, estimate_state_partitions
from airtally.streaming.reports import AirlineDelays, AirportRanking, PopularAircraft
from airtally.workspace import new_scratch_folder

_REPLAY_BATCHES = 3


def stream_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the airport ranking for the report year as raw flight files arrive."""
    job = AirportRanking(spark, new_scratch_folder(spark, "airport-ranking"))
    lines = Tables(spark, data_dir).flight_lines
    input_dir = f"{job.folder}/inbox"
    state_partitions = estimate_state_partitions(lines)
    for batch_lines in split_by_file(lines, _REPLAY_BATCHES):
        unpack_lines(batch_lines, input_dir, FLIGHT_FIELDS)
        job.catch_up(stream_csv(spark, input_dir, DEPARTURE_MASK), state_partitions)
    return job.result()


def stream_airline_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each US carrier's mean delay for the report year as flight records arrive."""
    tables = Tables(spark, data_dir)
    job = AirlineDelays(tables.airlines, new_scratch_folder(spark, "airline-delays"))
    return _replay_flights(job, tables, DELAY_MASK)


def stream_popular_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each US airline's five most used aircraft models as flight records arrive."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_folder(spark, "popular-aircraft")
    job = PopularAircraft(tables.airlines, tables.aircrafts, folder)
    return _replay_flights(job, tables, TAIL_MASK)


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest status from the gate events."""
    return _replay_gate_feed(
        FlightStatus(spark, new_scratch_folder(spark, "status")), data_dir
    )


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and delayed departures per airport and hour from the gate events."""
    return _replay_gate_feed(
        HourlyDepartures(spark, new_scratch_folder(spark, "hourly")), data_dir
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-hour sliding windows per carrier, flagged where most departures are delayed."""
    return _replay_gate_feed(
        DelayAlerts(spark, new_scratch_folder(spark, "alerts")), data_dir
    )


def stream_match_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join departures to arrivals and compute gate-to-gate times, keeping unmatched departures."""
    return _replay_gate_feed(
        ArrivalMatches(spark, new_scratch_folder(spark, "matches")), data_dir
    )


def stream_aircraft_duty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's gate events into duty sessions."""
    return _replay_gate_feed(
        DutySessions(spark, new_scratch_folder(spark, "sessions")), data_dir
    )


def _replay_flights(job: StreamingJob, tables: Tables, mask: ColumnMask) -> DataFrame:
    flights = tables.flights.select("flight_id", *mask.positions)
    return job.backfill(
        flights, F.col("flight_id"), _REPLAY_BATCHES, estimate_state_partitions(flights)
    )


def _replay_gate_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    events = Tables(job.spark, data_dir).gate_events
    received_micros = F.unix_micros("received_at")
    return job.backfill(
        events, received_micros, _REPLAY_BATCHES, estimate_state_partitions(events)
    )
