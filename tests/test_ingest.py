import gzip

import pytest
from pyspark.sql import functions as F

from airtally.cli import main
from airtally.ingest import queries
from airtally.ingest.corrections import CorrectedFlights
from airtally.ingest.dedup import deduplicate_flights
from airtally.ingest.delay_summary import DelaySummary
from airtally.ingest.deliveries import DeliveryLoader
from airtally.ingest.gate_flights import assemble_flights, write_flight_files
from airtally.ingest.history import FlightHistory, extend_history
from airtally.ingest.register import merge_registry
from airtally.operators.broadcasts import MAX_BROADCAST_BYTES_KEY
from airtally.operators.ordering import split_by_range
from airtally.session import temporary_settings
from airtally.sinks.ranged import RangePartitionedTable
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import WHOLE_FLIGHT_MASK
from airtally.sources.tables import Tables
from airtally.specs import get_sql_spec
from tests.builders import aircraft, at, delete, flight, message, rows, upsert
from tests.comparison import assert_matches_sql
from tests.failures import SimulatedFailure, stop_before_writing
from tests.plans import find_shuffled_scans, watching_stored_plans

VALID_LINE_TEMPLATE = "{},AA,7,1994-01-01,ORD,DFW,N1,08:00:00,24:00:00,NA,"


def write_input_csv(directory, file_name, *lines):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text(
        "".join(f"{line}\n" for line in ("header", *lines))
    )


def test_load_partitions_by_year_quarantines_short_lines_and_overwrites_previous_load(
    spark, tmp_path
):
    write_input_csv(
        tmp_path / "old",
        "a.csv",
        VALID_LINE_TEMPLATE.format(9).replace("1994", "1993"),
        "stale",
    )
    write_input_csv(
        tmp_path / "new",
        "a.csv",
        VALID_LINE_TEMPLATE.format(1),
        "2,AA",
        "",
        VALID_LINE_TEMPLATE.format(3).replace("-", ""),
    )
    for input_dir in ("old", "new"):
        main(["load", "--input", str(tmp_path / input_dir), "--store", str(tmp_path)])

    assert len(list(tmp_path.glob("flights_by_year/flight_year=*"))) == 2
    partition_df = spark.read.parquet(
        str(tmp_path / "flights_by_year/flight_year=1994")
    )
    columns = ("line_no", "flight_id", "sched_arr_ms", "actual_dep_ms", "distance")
    assert rows(partition_df, *columns) == [(2, "1", 86_400_000, None, None)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df, "line_no", "line_text") == [(3, "2,AA"), (4, "")]


def test_interrupted_incremental_load_does_not_expose_or_duplicate_rows(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    loader = DeliveryLoader(
        spark, str(input_dir), str(tmp_path / "store"), files_per_batch=2
    )
    write_input_csv(
        input_dir,
        "b.csv",
        VALID_LINE_TEMPLATE.format(1),
        VALID_LINE_TEMPLATE.format(1),
        "short",
    )
    loader.run()
    write_input_csv(
        input_dir,
        "c[1].csv",
        VALID_LINE_TEMPLATE.format(2),
        "",
        VALID_LINE_TEMPLATE.format(""),
    )
    with stop_before_writing("ledger"), pytest.raises(SimulatedFailure):
        loader.run()
    assert rows(loader.summary()) == [("b.csv", 2, 1, 1)]

    write_input_csv(input_dir, "a.csv")
    write_input_csv(input_dir, "a2.csv", VALID_LINE_TEMPLATE.format(3))
    loader.run()
    expected = [
        ("a.csv", 0, 0, 0),
        ("a2.csv", 1, 0, 1),
        ("b.csv", 2, 1, 1),
        ("c[1].csv", 2, 1, 2),
    ]
    assert rows(loader.summary()) == expected
    assert rows(loader.rejects()) == [("b.csv", 4, "short"), ("c[1].csv", 3, "")]
    assert loader.write_batch() is None


def test_empty_files_do_not_block_incremental_load(spark, tmp_path):
    write_input_csv(tmp_path / "in", "a.csv", VALID_LINE_TEMPLATE.format(1))
    (tmp_path / "in/empty.csv").touch()
    (tmp_path / "in/empty.csv.gz").write_bytes(gzip.compress(b""))
    for _ in range(2):
        main(
            [
                "load",
                "--new-only",
                "--input",
                f"{tmp_path}/in",
                "--store",
                f"{tmp_path}/store",
            ]
        )
    loader = DeliveryLoader(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert rows(loader.flights(), "file_name", "flight_id") == [("a.csv", "1")]
    assert loader.write_batch() is None


def test_older_change_does_not_overwrite_newer_change(tables_of, tmp_path):
    base_df = tables_of(
        flights=[flight(1), flight(2), flight(2), flight(3), flight(3)]
    ).flights
    newer = [
        delete(10, 5, flight_id=1),
        upsert(11, 5, flight(2, origin=None)),
        delete(12, 5, 8),
    ]
    older = [
        upsert(20, 1, flight(1)),
        delete(9, 5, flight_id=2),
        upsert(21, 1, flight(9)),
    ]
    corrected = CorrectedFlights(base_df, str(tmp_path))
    for batch in (newer, older, newer):
        corrected.accept(tables_of(flight_corrections=batch).flight_corrections)
        corrected.publish()
    expected = [(2, None, 11), (3, "ORD", None), (3, "ORD", None), (9, "ORD", 21)]
    assert rows(corrected.read(), "flight_id", "origin", "change_id") == expected

    corrected.accept(
        tables_of(flight_corrections=[delete(30, 9, 3)]).flight_corrections
    )
    with stop_before_writing("flights"), pytest.raises(SimulatedFailure):
        corrected.publish()
    assert rows(corrected.read(), "flight_id", "origin", "change_id") == expected


def test_refresh_rewrites_only_affected_groups_and_is_idempotent(
    spark, tables_of, tmp_path
):
    delayed_times = "08:00 10:00 08:30 10:00"
    tables = tables_of(
        flights=[flight(month, flight_date=f"1994-0{month}-01") for month in (1, 2, 3)],
        flight_corrections=[upsert(1, 0, flight(2, clocks=delayed_times))],
    )
    summary = DelaySummary(tables.flights, str(tmp_path))
    summary.build()
    initial_rows = rows(summary.read())
    with stop_before_writing("summary"), pytest.raises(SimulatedFailure):
        summary.refresh(tables.flight_corrections)
    assert len(initial_rows) == 3 and rows(summary.read()) == initial_rows

    for _ in range(2):
        summary.refresh(tables.flight_corrections)
        assert rows(summary.read()) == [
            ("AA", "1994-01", 2, 2, 15.0),
            ("AA", "1994-03", 1, 1, 0.0),
        ]
    rewritten_df = spark.read.parquet(str(tmp_path / "summary/changes")).filter(
        "version > 0"
    )
    assert rows(rewritten_df, "flight_month", "removed") == [
        ("1994-01", False),
        ("1994-02", True),
    ]


def test_summary_is_independent_of_batch_order(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    summary = DelaySummary(tables.flights, str(tmp_path))
    for batch in reversed(
        split_by_range(tables.flight_corrections, F.col("change_id"), 3)
    ):
        summary.refresh(batch)
    assert_matches_sql(
        summary.read(), odd_dir, get_sql_spec(queries.refresh_delay_summary)
    )


def assert_rewrites_only_first_and_last_range(table_dir, operation):
    """Assert that ``operation`` rewrites only the first and last range partitions.

    The other partitions' files are temporarily corrupted, so any attempt to read them fails.
    """
    partitions = sorted(table_dir.glob("rows-0-*/range=*"))
    assert len(partitions) == 5
    backups = {
        file: file.read_bytes()
        for partition in partitions[1:-1]
        for file in partition.glob("part-*")
    }
    for file in backups:
        file.write_bytes(b"deliberately corrupted for the test")
    operation()
    for file, content in backups.items():
        file.write_bytes(content)
    assert sorted(path.name for path in table_dir.glob("rows-1-*/range=*")) == [
        "range=0",
        "range=4",
    ]


@pytest.fixture
def old_and_new_id(tables_of):
    changes = [
        delete(1, 0, flight_id=2),
        upsert(2, 0, flight(500, flight_date="1994-02-01")),
    ]
    return tables_of(
        flights=[flight(n) for n in range(100)], flight_corrections=changes
    )


def test_publish_reads_and_rewrites_only_affected_partitions(old_and_new_id, tmp_path):
    corrected = CorrectedFlights(
        old_and_new_id.flights, str(tmp_path), rows_per_range=25
    )
    corrected.publish()
    corrected.accept(old_and_new_id.flight_corrections)
    assert_rewrites_only_first_and_last_range(tmp_path / "flights", corrected.publish)
    assert rows(corrected.read(), "flight_id") == [
        (n,) for n in (*range(100), 500) if n != 2
    ]


def test_refresh_reads_and_rewrites_only_affected_partitions(old_and_new_id, tmp_path):
    summary = DelaySummary(old_and_new_id.flights, str(tmp_path), rows_per_range=25)
    summary.build()
    batch = old_and_new_id.flight_corrections
    assert_rewrites_only_first_and_last_range(
        tmp_path / "shares", lambda: summary.refresh(batch)
    )
    assert rows(summary.read(), "flight_month", "flights") == [
        ("1994-01", 99),
        ("1994-02", 1),
    ]


def test_history_applies_late_arriving_changes_in_timestamp_order(tables_of, tmp_path):
    base_df = tables_of(flights=[flight(1), flight(1), flight(2), flight(3)]).flights
    newer = [upsert(11, 9, flight(1, origin="NEW")), delete(12, 5, flight_id=1)]
    older = [
        upsert(21, 2, flight(1, origin=None)),
        upsert(20, 2, flight(1, origin="LOST")),
    ]
    history = FlightHistory(base_df, str(tmp_path), rows_per_range=2)
    for batch in (newer, older, newer):
        history.accept(tables_of(flight_corrections=batch).flight_corrections)
    assert rows(
        history.read(), "flight_id", "valid_from", "valid_to", "ended_by", "origin"
    ) == [
        *[(1, None, at(2), "upsert", "ORD")] * 2,
        (1, at(2), at(5), "delete", None),
        (1, at(9), None, None, "NEW"),
        (2, None, None, None, "ORD"),
        (3, None, None, None, "ORD"),
    ]
    snapshots = [
        rows(history.as_of(at(h)).filter("flight_id = 1"), "origin")
        for h in (1, 2, 5, 9)
    ]
    assert snapshots == [[("ORD",)] * 2, [(None,)], [], [("NEW",)]]


def test_history_does_not_shuffle_unchanged_records(spark, tables_of, tmp_path):
    tables = tables_of(
        flights=[flight(n) for n in range(400)],
        flight_corrections=[delete(n, 1, flight_id=n) for n in range(0, 400, 5)],
    )
    history = FlightHistory(tables.flights, str(tmp_path), rows_per_range=100)
    plans = []
    low_broadcast_limits = {
        MAX_BROADCAST_BYTES_KEY: "256",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, low_broadcast_limits), watching_stored_plans(
        plans.append
    ):
        for remainder in (0, 1):
            history.accept(
                tables.flight_corrections.filter(F.col("change_id") % 2 == remainder)
            )
    full_row_scans = [
        scan
        for plan in plans
        for scan in find_shuffled_scans(plan)
        if "flight_date#" in scan
    ]
    assert full_row_scans and all(
        "flight_corrections.parquet" in scan for scan in full_row_scans
    )
    expected = [(n, None if n % 5 else "delete") for n in range(400)]
    assert rows(history.read(), "flight_id", "ended_by") == expected


@pytest.mark.parametrize("limit", ["-1", "32"])
def test_saturated_or_disabled_id_filter_does_not_affect_history(spark, odd_dir, limit):
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        history_df = queries.flight_record_history(spark, odd_dir)
    assert_matches_sql(history_df, odd_dir, get_sql_spec(queries.flight_record_history))


def test_rows_with_unsorted_ids_are_compacted_into_few_files(spark, tmp_path):
    unsorted_df = spark.range(0, 6000, 1, 300).select(
        (F.col("id") * 601 % 6000).alias("id")
    )
    table = RangePartitionedTable(
        spark, str(tmp_path), "id bigint", "id", rows_per_range=2500
    )
    table.create(spark.range(6000, 6001), 0, like=unsorted_df, kept=unsorted_df)
    assert rows(table.read()) == [(n,) for n in range(6001)]
    assert len(table.read().inputFiles()) == 3


def test_splitting_hot_keys_does_not_affect_history(spark, odd_dir):
    corrections_df = Tables(spark, odd_dir).flight_corrections
    empty_history_df = corrections_df.limit(0).selectExpr(
        "*", "changed_at AS valid_to", "'' AS ended_by"
    )
    split_history_df = extend_history(empty_history_df, corrections_df, hot_above=1)
    assert rows(split_history_df) == rows(
        extend_history(empty_history_df, corrections_df)
    )


def test_gate_events_are_written_as_flight_files_in_report_input_format(
    spark, tables_of, tmp_path
):
    events = [
        message(1, "departure", 23.5, airport="OLD"),
        message(2, "departure", 24.25, late_by=70, scheduled_at=at(23.9999)),
        message(3, "cancellation", 30, airport="IGNORED"),
        message(4, "arrival", 26, airport="DFW", scheduled_at=None),
        message(5, "cancellation", 8, flight_id=2, tail_number=None),
        message(6, "arrival", 9, flight_id=3),
    ]
    flights_df = assemble_flights(tables_of(gate_events=events).gate_events)
    for _ in range(2):
        write_flight_files(flights_df, str(tmp_path))
    assert [
        ",".join(row) for row in rows(scan_csv(spark, str(tmp_path), WHOLE_FLIGHT_MASK))
    ] == [
        "1,AA,,1996-01-01,ORD,DFW,N1,23:59:59,,00:15:00,02:00:00,",
        "2,AA,,1996-01-01,ORD,,,08:00:00,,,,",
    ]


def test_registry_merge_classifies_every_change_type(tables_of):
    existing = [
        aircraft("same", None),
        aircraft("other"),
        aircraft("gone"),
        aircraft(""),
    ]
    incoming = [aircraft("same", ""), aircraft("new")]
    incoming += [aircraft("other"), aircraft("other", model="M2")]
    merged_df = merge_registry(
        *(tables_of(aircrafts=records).aircrafts for records in (existing, incoming))
    )
    assert rows(merged_df, "tail_number", "change_kind", "model", "old_model") == [
        ("gone", "retired", "M1", "M1"),
        ("new", "added", "M1", None),
        ("other", "changed", "M2", "M1"),
        ("same", "unchanged", "M1", "M1"),
    ]


def test_deduplication_keeps_latest_record_intact(tables_of):
    records = [
        flight(1, distance="999"),
        flight(2, actual_arr=None),
        flight(2, distance="5"),
    ]
    flights_df = tables_of(
        flights=[*records, *records, flight(1, flight_number="2")]
    ).flights
    deduplicated_rows = rows(
        deduplicate_flights(flights_df), "flight_id", "actual_arr", "distance", "copies"
    )
    assert deduplicated_rows == [(1, "10:00:00", "800", 1), (2, "10:00:00", "5", 6)]


def test_deduplication_bounds_rows_per_task(spark, forty_tasks_of_flights):
    deduplicated_df = queries.dedup_flights(spark, forty_tasks_of_flights.folder)
    rows_per_file = [
        count for _, count in rows(deduplicated_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 200
