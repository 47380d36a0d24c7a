import pyarrow.parquet as pq

from airtally.quality.coverage import delay_report_coverage
from airtally.quality.mask_audit import audit_masks
from airtally.quality.profile import profile_text_columns
from airtally.quality.repair import repair_records
from airtally.quality.spellings import group_spellings
from airtally.quality.validation import validate
from airtally.sources.layouts import AIRLINE_MASK
from airtally.sources.tables import Tables
from tests.builders import aircraft, airline, flight, make_line_rows, rows


def test_mask_audit_accounts_for_every_data_line(tables_of):
    lines = make_line_rows(
        "a", ["h,h,h", "1,2,3", "1,,", "1,2,3,", "1,2", ""]
    ) + make_line_rows("b", ["h"])
    audit_df = audit_masks(tables_of(airline_lines=lines).airline_lines, [AIRLINE_MASK])
    assert rows(audit_df) == [("a", "111", 3, 2, 1, 2), ("b", "111", 0, 0, 0, 0)]


def test_profile_distinguishes_null_empty_and_whitespace(tables_of):
    origins = [None, "", "", " ", "é🛫", "é🛫", "B", "B"]
    flights_df = tables_of(
        flights=[flight(origin=text, distance=None) for text in origins]
    ).flights
    assert rows(profile_text_columns(flights_df, ["origin", "distance"])) == [
        ("distance", 8, 0, 0, 0, 0, None, 0),
        ("origin", 1, 2, 5, 3, 2, "B", 2),
    ]


def test_failure_reasons_are_ordered_and_cancelled_flights_are_valid(
    tables_of, tmp_path
):
    records = [
        flight(1, actual_dep=None, actual_arr=""),
        flight(2, actual_arr=None),
        flight(3, actual_dep="", actual_arr="NA"),
        flight(4),
        {"flight_id": 4},
    ]
    quarantined_df = validate(tables_of(flights=records).flights, str(tmp_path))
    assert rows(quarantined_df, "flight_id", "reasons") == [
        (3, "bad_clock,arrival_only"),
        (4, "bad_date,no_schedule,no_carrier,no_airport,repeated_id"),
        (4, "repeated_id"),
    ]


def test_union_of_clean_and_quarantined_records_equals_input(spark, odd_dir, tmp_path):
    flights_df = Tables(spark, odd_dir).flights
    validate(flights_df, str(tmp_path))
    clean_df = spark.read.parquet(str(tmp_path / "status=clean"))
    quarantined_df = spark.read.parquet(str(tmp_path / "status=quarantined"))
    assert rows(clean_df.select("reasons").distinct()) == [("",)]
    assert rows(clean_df.union(quarantined_df).drop("reasons")) == rows(flights_df)


def test_validation_bounds_records_per_task(forty_tasks_of_flights, tmp_path):
    assert rows(validate(forty_tasks_of_flights.flights, str(tmp_path))) == []
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("status=clean/part-*")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) <= 200


def test_spellings_are_grouped_transitively_by_shared_models(tables_of):
    make_models = ["A 1", "B 1", "B 2", "C 2", "C 3", "D 3", "E ", "F ", " 1"]
    records = [aircraft("N1", *make_model.split(" ")) for make_model in make_models]
    groups_df = group_spellings(tables_of(aircrafts=records).aircrafts)
    assert rows(
        groups_df, "manufacturer", "group_name", "group_spellings", "group_rows"
    ) == [
        *((name, "B", 4, 6) for name in "ABCD"),
        ("E", "E", 1, 1),
        ("F", "F", 1, 1),
    ]


def test_repair_normalizes_formats_and_leaves_invalid_values_unchanged(tables_of):
    repairable = flight(
        1,
        carrier_code=" aa ",
        flight_date="01/01/1994",
        sched_dep="0800",
        distance="800.0",
    )
    invalid = flight(
        2, flight_date="19940230", sched_dep="0875", actual_dep="NA", distance="80.5"
    )
    repaired_df = repair_records(
        tables_of(flights=[repairable, invalid]).flights
    ).orderBy("flight_id")
    assert [row.asDict() for row in repaired_df.collect()] == [
        flight(1, repaired="carrier_code,flight_date,sched_dep,distance"),
        {**invalid, "repaired": ""},
    ]


def test_repair_normalizes_parseable_times_to_canonical_format(tables_of):
    normalized = dict.fromkeys(
        ["8:5:0", "08:05:00.000", " 08:05:00", "08:05", "0805"], "08:05:00"
    )
    normalized |= {
        "008:05:000\n": "08:05:00",
        "100:0:0": "100:00:00",
        "0:0:0": "00:00:00",
    }
    unchanged = ["08:05:00", "24:00:00", "25:10:00", "100:00:00", "NA", "", None]
    records = [
        flight(n, actual_arr=text) for n, text in enumerate([*normalized, *unchanged])
    ]
    repaired_df = repair_records(tables_of(flights=records).flights)
    assert [
        row[1:] for row in rows(repaired_df, "flight_id", "actual_arr", "repaired")
    ] == [
        *((time, "actual_arr") for time in normalized.values()),
        *((text, "") for text in unchanged),
    ]


def test_time_with_oversized_component_is_valid(tables_of, tmp_path):
    record = flight(actual_dep="08:00:1234567890123")
    tables = tables_of(flights=[record], airlines=[airline("AA", "Alpha")])
    assert rows(validate(tables.flights, str(tmp_path))) == []
    assert rows(delay_report_coverage(tables.flights, tables.airlines)) == [
        ("AA", "counted", 1, 1)
    ]


def test_repair_is_idempotent(spark, odd_dir):
    repaired_df = repair_records(Tables(spark, odd_dir).flights).drop("repaired")
    assert rows(repair_records(repaired_df).select("repaired").distinct()) == [("",)]
