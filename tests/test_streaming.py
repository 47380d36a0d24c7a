"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airtally.session import temporary_settings
from airtally.sources.csv_files import stream_csv
from airtally.sources.layouts import DEPARTURE_MASK, FLIGHT_FIELDS
from airtally.sources.tables import FLIGHT_SCHEMA, GATE_EVENT_SCHEMA, Tables
from airtally.specs import get_sql_spec
from airtally.streaming.departures import DelayAlerts, HourlyDepartures
from airtally.streaming.duty_sessions import DutySessions
from airtally.streaming.flights import ArrivalMatches, FlightStatus
from airtally.streaming.queries import stream_match_arrivals
from airtally.streaming.reports import AirlineDelays, AirportRanking, PopularAircraft
from tests.builders import (
    aircraft,
    airline,
    at,
    to_csv_line,
    flight,
    message,
    rows,
    write_rows,
    read_output_lines,
)
from tests.comparison import assert_matches_sql
from tests.failures import stop_before_writing


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes records to a new input file and returns the input stream."""
    file_counter = count()

    def write_input_file(*records):
        is_gate_event = "event_id" in records[0]
        path = tmp_path / "inbox" / f"{next(file_counter)}.parquet"
        write_rows(path, "gate_events" if is_gate_event else "flights", list(records))
        schema = GATE_EVENT_SCHEMA if is_gate_event else FLIGHT_SCHEMA
        return spark.readStream.schema(schema).parquet(str(path.parent))

    return write_input_file


def run_and_replay(job, stream):
    """Process new input, check that replaying the last batch is idempotent, and return the rows.

    Deleting each checkpoint's latest commit simulates a crash and forces the replay.
    """
    job.catch_up(stream)
    result = rows(job.result())
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up(stream)
    assert rows(job.result()) == result
    return result


def test_airport_ranking_updates_top_three_as_files_arrive(spark, folder, tmp_path):
    job = AirportRanking(spark, folder)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for origins, expected in [
        ("AABC", ["A\t2", "B\t1", "C\t1"]),
        ("DDDC", ["D\t3", "A\t2", "C\t2"]),
    ]:
        lines = [
            to_csv_line(flight(origin=origin), FLIGHT_FIELDS)
            for origin in f"H{origins}"
        ]
        (input_dir / f"{origins}.csv").write_text("\n".join(lines))
        ranking = run_and_replay(job, stream_csv(spark, str(input_dir), DEPARTURE_MASK))
        assert read_output_lines(job.report_path) == expected
    assert ranking == [("A", 2, 2), ("B", 1, 4), ("C", 2, 3), ("D", 3, 1)]


def test_stream_csv_ingests_files_regardless_of_modification_time(
    spark, folder, tmp_path
):
    job = AirportRanking(spark, folder)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, modified_at in [("new.csv", at(24 * 365)), ("old.csv", at(0))]:
        (input_dir / name).write_text(
            f"header\n{to_csv_line(flight(), FLIGHT_FIELDS)}\n"
        )
        os.utime(input_dir / name, (modified_at.timestamp(), modified_at.timestamp()))
        job.catch_up(
            stream_csv(spark, str(input_dir), DEPARTURE_MASK, files_per_batch=1)
        )
    assert rows(job.result()) == [("ORD", 2, 1)]


@pytest.mark.parametrize("split_bytes", ["100", "1m"])
def test_stream_csv_reads_all_flights_after_blank_first_line(
    spark, folder, tmp_path, split_bytes
):
    job = AirportRanking(spark, folder)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_index in range(20):
        (input_dir / f"{file_index}.csv").write_text(
            f"\n{to_csv_line(flight(), FLIGHT_FIELDS)}" * 3
        )
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 2,
    }
    with temporary_settings(spark, conf):
        job.catch_up(stream_csv(spark, str(input_dir), DEPARTURE_MASK))
    assert read_output_lines(job.report_path) == ["ORD\t60"]


def test_mean_delay_is_weighted_by_flight_count_across_batches(
    tables_of, folder, arrive
):
    airlines_df = tables_of(
        airlines=[airline("AA", "Alpha"), airline("AA", "Omega")]
    ).airlines
    job = AirlineDelays(airlines_df, folder)
    assert run_and_replay(job, arrive(flight(actual_dep="08:30:00"))) == [
        ("AA", "Omega", 2, 30.0)
    ]
    assert run_and_replay(job, arrive(flight(), flight())) == [("AA", "Omega", 6, 10.0)]


def test_popular_aircraft_refills_top_k_when_tail_changes_airline(
    tables_of, folder, arrive
):
    tables = tables_of(
        airlines=[airline("AA", "Alpha"), airline("ZZ", "Zulu")],
        aircrafts=[aircraft("N1"), aircraft("N2", model="M2")],
    )
    job = PopularAircraft(tables.airlines, tables.aircrafts, folder, k=1)

    def process_batch(*records):
        return [
            (row[0], row[2], row[5]) for row in run_and_replay(job, arrive(*records))
        ]

    assert process_batch(flight(), flight(), flight(tail_number="N2")) == [
        ("Alpha", "N1", 2)
    ]
    assert process_batch(flight(carrier_code="ZZ")) == [
        ("Alpha", "N2", 1),
        ("Zulu", "N1", 3),
    ]


def test_popular_aircraft_writes_only_changed_domestic_tails(
    spark, tables_of, folder, arrive
):
    tables = tables_of(
        airlines=[airline("AA", "Alpha"), airline("CC", "Maple", "Canada")],
        aircrafts=[aircraft(f"N{number}", model=f"M{number}") for number in range(4)],
    )
    job = PopularAircraft(tables.airlines, tables.aircrafts, folder, k=1)
    foreign_flight = flight(carrier_code="CC", tail_number="N3")
    job.catch_up(
        arrive(
            foreign_flight, *(flight(tail_number=f"N{number}") for number in range(3))
        )
    )
    job.catch_up(arrive(flight(tail_number="N2")))
    changes_df = spark.read.parquet(f"{folder}/tails/changes")
    stored_rows = rows(changes_df, "version", "tail_number", "flights")
    assert stored_rows == [(0, "N0", 1), (0, "N1", 1), (0, "N2", 1), (1, "N2", 2)]
    assert rows(job.result()) == [("Alpha", 1, "N2", "MAKER", "M2", 2)]


def test_flight_status_is_not_overwritten_by_older_event(spark, folder, arrive):
    job = FlightStatus(spark, folder)
    status = run_and_replay(job, arrive(message(1, "arrival", 10, airport=None)))
    assert status == [(1, 1, "arrival", at(10), "AA", None)]
    assert (
        run_and_replay(
            job, arrive(message(2, "departure", 8, 70), message(3, "test", 99))
        )
        == status
    )
    assert run_and_replay(job, arrive(message(4, "cancellation", 10, 99)))[0][1:3] == (
        4,
        "cancellation",
    )


def test_hourly_departures_deduplicates_and_accepts_events_at_max_lateness(
    spark, folder, arrive
):
    job = HourlyDepartures(spark, folder)
    first_event = message(1, "departure", 10, scheduled_at=at(9.75))
    assert run_and_replay(job, arrive(first_event)) == [("ORD", at(10), 1, 1)]
    job.catch_up(
        arrive(message(2, "departure", 12), message(3, "departure", 36, late_by=-24))
    )
    job.catch_up(arrive(message(4, "departure", 12, event_time=None)))
    late_events = [
        message(5, "departure", 10, late_by=2),
        message(6, "departure", 10, late_by=2.01),
    ]
    assert run_and_replay(job, arrive(first_event, *late_events)) == [
        ("ORD", at(10), 2, 1),
        ("ORD", at(12), 1, 0),
    ]
    assert rows(job.untimely(), "event_id") == [(3,), (4,), (6,)]


def test_delay_alert_clears_after_on_time_departures(spark, folder, arrive):
    job = DelayAlerts(spark, folder)
    delayed_departures = [
        message(n, "departure", 10, scheduled_at=at(9.5)) for n in (1, 2)
    ]
    windows = run_and_replay(
        job, arrive(*delayed_departures, message(3, "departure", 10))
    )
    assert windows == [("AA", at(hour), 3, 2, 20.0, True) for hour in (8, 9, 10)]
    windows = run_and_replay(job, arrive(message(4, "departure", 11)))
    assert [(row[2], row[5]) for row in windows] == [
        (3, True),
        (4, False),
        (4, False),
        (1, False),
    ]


def test_departure_is_unmatched_until_arrival_is_received(spark, folder, arrive):
    job = ArrivalMatches(spark, folder)

    def process_batch(*events):
        return [
            (row[1], row[4], row[7]) for row in run_and_replay(job, arrive(*events))
        ]

    departure = message(1, "departure", 5)
    assert process_batch(departure, message(2, "arrival", 5)) == [(1, None, None)]
    assert process_batch(message(3, "arrival", 17), message(4, "arrival", 17.01)) == [
        (1, 3, 720.0)
    ]
    assert process_batch(departure, message(5, "departure", 17, late_by=2)) == [
        (1, 3, 720.0),
        (5, 4, 0.6),
    ]


def read_stored_matches(spark, folder):
    """Read the `finished` table and latest `waiting` snapshot from Parquet, bypassing the job."""
    latest_waiting_dir = max(Path(folder).glob("waiting/version=*"))
    files = [
        *Path(folder).glob("finished/*/part-*"),
        *latest_waiting_dir.glob("part-*"),
    ]
    return spark.read.parquet(*map(str, files))


def test_stored_matches_have_no_duplicate_or_retracted_rows(spark, folder, arrive):
    job = ArrivalMatches(spark, folder)
    matched = message(1, "departure", 0)
    unmatched = message(2, "departure", 0, flight_id=2)
    run_and_replay(job, arrive(matched, matched, unmatched))
    run_and_replay(job, arrive(message(3, "arrival", 1)))
    stream = arrive(matched, unmatched, message(4, "departure", 20, flight_id=3))
    with stop_before_writing("waiting"), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    assert rows(job.result(), "departure_id", "arrival_id") == [(1, 3), (2, None)]

    run_and_replay(job, stream)
    stored_rows = rows(read_stored_matches(spark, folder), "departure_id", "arrival_id")
    assert stored_rows == [(1, 3), (2, None), (4, None)]
    assert rows(spark.read.parquet(f"{folder}/waiting/version=2"), "departure_id") == [
        (4,)
    ]


def test_stored_matches_equal_sql_spec_result_after_backfill(spark, medium_dir, folder):
    events_df = Tables(spark, medium_dir).gate_events
    ArrivalMatches(spark, folder).backfill(
        events_df, F.unix_micros("received_at"), state_partitions=2
    )
    assert_matches_sql(
        read_stored_matches(spark, folder),
        medium_dir,
        get_sql_spec(stream_match_arrivals),
    )


def test_late_event_merges_two_sessions(spark, folder, arrive):
    job = DutySessions(spark, folder)
    assert (
        len(
            run_and_replay(
                job, arrive(message(1, "departure", 0), message(2, "departure", 8))
            )
        )
        == 2
    )
    merged_session = ("N1", at(0), at(8), 2, 1)
    assert run_and_replay(job, arrive(message(3, "arrival", 6, late_by=2))) == [
        merged_session
    ]

    stream = arrive(message(4, "arrival", 50))
    with stop_before_writing("open"), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    assert rows(job.result()) == [merged_session]
    assert run_and_replay(job, stream) == [merged_session, ("N1", at(50), at(50), 0, 1)]


@pytest.mark.parametrize(
    "kind", [HourlyDepartures, DelayAlerts, ArrivalMatches, DutySessions]
)
def test_streaming_state_size_stays_bounded(spark, folder, arrive, kind):
    def write_flight_events(day):
        types = enumerate(["departure", "arrival"])
        return arrive(
            *(message(2 * day + n, t, 24 * day + n, flight_id=day) for n, t in types)
        )

    queries = kind(spark, folder).start(write_flight_events(0))
    state_sizes = []
    try:
        for day in range(1, 4):
            for query in queries:
                query.processAllAvailable()
            state_operators = (
                op for query in queries for op in query.lastProgress.stateOperators
            )
            state_sizes.append(sum(op.numRowsTotal for op in state_operators))
            write_flight_events(day)
    finally:
        for query in queries:
            query.stop()
    assert 0 < state_sizes[0] == state_sizes[-1]
