"""Tests for the queries on seven synthetic flights, with all expected values computed by hand."""

import pytest

from airtally.catalog import all_queries
from airtally.fleet.missing_tails import recover_tails
from airtally.traffic.timetable import compute_daily_peaks
from tests.builders import (
    aircraft,
    airline,
    delete,
    flight,
    message,
    rows,
    upsert,
    write_tables,
)

QUERIES = all_queries()
US = "United States"

# 1994-01-01 was a Saturday. The delays in minutes are 30, 0, 10, 0, null, 0 and null.
FLIGHTS = [
    flight(1, "ORD-DFW", "08:00 10:00 08:10 10:20"),
    flight(2, "DFW-ORD", "23:50 02:00 00:10 02:00", tail_number="N2"),
    flight(
        3, "ORD-DFW", "08:00 10:00 07:55 10:10", carrier_code=None, tail_number=None
    ),
    flight(
        4,
        "ORD-YYZ",
        "09:00 11:00 09:00 11:00",
        carrier_code="CC",
        flight_date="1995-01-02",
    ),
    flight(5, "ORD-DFW", "08:00 10:00", carrier_code="", distance="801"),
    flight(
        6, "ORD-DFW", "08:00 10:00 08:00 09:30", carrier_code="XX", tail_number="N9"
    ),
    flight(7, "DFW-YYZ", "08:00 10:00", actual_dep="NA", actual_arr="NA"),
]
AIRLINES = [
    *[airline("AA", "Alpha")] * 2,
    airline("", "Zero"),
    airline("CC", "Maple", "Canada"),
    airline("NF", "Idle"),
]
AIRCRAFTS = [
    aircraft("N1", "ACME", "M1", "1990"),
    aircraft("N2", "BOLT", "M2", "None"),
    aircraft("N2", "BOLT", "M3", "2010"),
    aircraft(None, None, "M0"),
]
CORRECTIONS = [
    delete(1, 0, flight_id=2),
    upsert(2, 0, flight(6, actual_dep="09:00:00")),
]
MESSAGES = [
    *[message(1, "departure", 1, late_by=2)] * 3,
    message(2, "departure", 1, late_by=3),
    message(3, "arrival", 5, late_by=-1, airport=None),
    message(4, "arrival", 5, event_time=None),
]

EXPECTED = {
    "join_airline_delays": [
        ("", "Zero", 600_000),
        *[("AA", "Alpha", 0)] * 2,
        *[("AA", "Alpha", 1_800_000)] * 2,
    ],
    "join_airline_flights": [
        ("", "Zero", "1994-01-01", "08:00:00", "10:00:00", "", ""),
        ("", "Zero", "1994-01-01", "08:00:00", "10:00:00", "07:55:00", "10:10:00"),
        *[("AA", "Alpha", "1994-01-01", "08:00:00", "10:00:00", "08:10:00", "10:20:00")]
        * 2,
        *[("AA", "Alpha", "1994-01-01", "08:00:00", "10:00:00", "NA", "NA")] * 2,
        *[("AA", "Alpha", "1994-01-01", "23:50:00", "02:00:00", "00:10:00", "02:00:00")]
        * 2,
    ],
    "join_airline_tails": [
        *[("Alpha", "N1")] * 4,
        *[("Alpha", "N2")] * 2,
        ("Zero", ""),
        ("Zero", "N1"),
    ],
    "join_aircraft_details": [
        *[("Alpha", "N1", "ACME", "M1")] * 4,
        *[("Alpha", "N2", "BOLT", "M2")] * 2,
        *[("Alpha", "N2", "BOLT", "M3")] * 2,
        ("Zero", "", "", "M0"),
        ("Zero", "N1", "ACME", "M1"),
    ],
    "join_all_carriers": [
        *[("Alpha", US, "N1", "ACME", "M1")] * 4,
        *[("Alpha", US, "N2", "BOLT", "M2")] * 2,
        *[("Alpha", US, "N2", "BOLT", "M3")] * 2,
        ("Maple", "Canada", "N1", "ACME", "M1"),
        ("Zero", US, "", "", "M0"),
        ("Zero", US, "N1", "ACME", "M1"),
    ],
    "format_aircraft_list_counts": [
        ("Alpha", "[BOLT M3 (4)]"),
        ("Zero", "[ACME M1 (5),  M0 (1)]"),
    ],
    "aircraft_types_with_counts": [
        ("Alpha", "[BOLT M3 (4)]", 1),
        ("Zero", "[ACME M1 (5),  M0 (1)]", 2),
    ],
    "flight_delay_facts": [
        *[(1, "AA", "Alpha", "1994-01-01", 600_000, 1_200_000, 30)] * 2,
        *[(2, "AA", "Alpha", "1994-01-01", -85_200_000, 0, 0)] * 2,
        (3, "", "Zero", "1994-01-01", -300_000, 600_000, 10),
    ],
    "flights_enriched": [
        *[(1, "1994-01-01", "ORD", "AA", "Alpha", US, "N1", "ACME", "M1")] * 2,
        *[(2, "1994-01-01", "DFW", "AA", "Alpha", US, "N2", "BOLT", "M2")] * 2,
        *[(2, "1994-01-01", "DFW", "AA", "Alpha", US, "N2", "BOLT", "M3")] * 2,
        (3, "1994-01-01", "ORD", "", "Zero", US, "", "", "M0"),
        (4, "1995-01-02", "ORD", "CC", "Maple", "Canada", "N1", "ACME", "M1"),
        (5, "1994-01-01", "ORD", "", "Zero", US, "N1", "ACME", "M1"),
        *[(7, "1994-01-01", "DFW", "AA", "Alpha", US, "N1", "ACME", "M1")] * 2,
    ],
    "airline_scorecard": [
        ("", 1994, "Zero", 2, 1, 0, 1, 0, 10),
        ("AA", 1994, "Alpha", 3, 0, 0, 2, 1, 15),
    ],
    "midnight_corrected_delay": [("", 1, 0, 10, 10), ("AA", 2, 1, 15, 25)],
    "delay_by_weekday_hour": [
        (1, 9, 1, 0, 0, 0, 0),
        (6, 8, 3, 2, 10 / 3, 10, 40 / 3),
        (6, 23, 1, 0, 0, 0, 0),
    ],
    "schedule_padding": [
        ("AA", "DFW", "ORD", 1994, 1, 20, 20),
        ("AA", "ORD", "DFW", 1994, 1, -10, -10),
        ("CC", "ORD", "YYZ", 1995, 1, 0, 0),
        ("XX", "ORD", "DFW", 1994, 1, 30, 30),
    ],
    "airport_ranking_by_year": [
        (1994, "DFW", 2, 0.4, 2, None, None),
        (1994, "ORD", 3, 0.6, 1, None, None),
        (1995, "ORD", 1, 1, 1, 1, 3),
    ],
    "airport_carrier_concentration": [
        ("DFW", 2, 1, "AA", "Alpha", 1, 1),
        ("ORD", 3, 3, "AA", "Alpha", 1 / 3, 1 / 3),
    ],
    "route_statistics": [
        ("DFW", "ORD", 1, 0, 1, 800, 0),
        ("DFW", "YYZ", 1, 0, 1, 800, None),
        ("ORD", "DFW", 4, 1, 2, 800, 40 / 3),
        ("ORD", "YYZ", 1, 0, 1, 800, 0),
    ],
    "airline_route_overlap": [("AA", "XX", 2, 1, 1, 0.5)],
    "popular_models_by_total_flights": [
        ("Alpha", 1, "M1", 2, 1, 0.5),
        ("Alpha", 2, "M2", 1, 1, 0.25),
        ("Alpha", 3, "M3", 1, 1, 0.25),
        ("Zero", 1, "M1", 1, 1, 1),
    ],
    "delay_by_model_and_age": [
        ("M1", 4, 1, 1, 30),
        ("M1", 5, 1, 1, 0),
        ("M3", -1, 1, 1, 0),
    ],
    "aircraft_monthly_utilisation": [
        ("N1", "1994-01", 1, 1, 13 / 6, 13 / 6),
        ("N1", "1995-01", 1, 1, 2, 25 / 6),
        ("N2", "1994-01", 1, 1, 11 / 6, 11 / 6),
        ("N9", "1994-01", 1, 1, 1.5, 1.5),
    ],
    "unmatched_keys": [
        ("carrier", "NF", "never_flown", 1),
        ("carrier", "XX", "not_listed", 1),
        ("tail", "N9", "not_listed", 1),
    ],
    "dimension_key_conflicts": [
        ("carrier", "AA", 2, 1, 3, 3),
        ("tail", "N2", 2, 2, 1, 1),
    ],
    "delay_report_coverage": [
        ("", "counted", 1, 0.5),
        ("", "missing_clock", 1, 0.5),
        ("AA", "counted", 2, 2 / 3),
        ("AA", "unreadable_clock", 1, 1 / 3),
        ("CC", "other_year", 1, 1),
        ("XX", "unknown_carrier", 1, 1),
    ],
    "shared_tails": [("N1", "Alpha", 2, 2 / 3, False), ("N1", "Zero", 1, 1 / 3, True)],
    "gate_feed_health": [("", 1, 0, 0, 0, 1, 0), ("ORD", 3, 2, 1, 1, 0, 1)],
    "correction_impact": [
        ("", 1, 10, 1, 10),
        ("AA", 2, 15, 2, 45),
        ("XX", 1, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        flights=FLIGHTS,
        airlines=AIRLINES,
        aircrafts=AIRCRAFTS,
        flight_corrections=CORRECTIONS,
        gate_events=MESSAGES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example, name):
    expected = [pytest.approx(row) for row in EXPECTED[name]]
    assert rows(QUERIES[name](spark, example)) == expected


def test_delay_cube_returns_expected_subtotals(spark, example):
    cube_rows = rows(QUERIES["delay_cube"](spark, example))
    assert [row for row in cube_rows if row[0] in (3, 5, 6, 7)] == [
        (3, 1994, None, None, 6, 4, 10, 3),
        (3, 1995, None, None, 1, 1, 0, 1),
        (5, None, "", None, 2, 1, 10, 1),
        (5, None, "AA", None, 3, 2, 15, 2),
        (5, None, "CC", None, 1, 1, 0, 1),
        (5, None, "XX", None, 1, 1, 0, 1),
        (6, None, None, "DFW", 2, 1, 0, 2),
        (6, None, None, "ORD", 5, 4, 10, 2),
        (7, None, None, None, 7, 5, 8, 3),
    ]


def test_daily_peaks_ignore_out_of_range_scheduled_departure(tables_of):
    invalid_flight = flight(2, sched_dep="99999999999:00:00")
    peaks_df = compute_daily_peaks(
        tables_of(flights=[flight(1), invalid_flight]).flights
    )
    assert rows(peaks_df, "peak_flights", "peak_second") == [(1, 8 * 3600)]


def test_recover_tails_requires_exactly_one_candidate_aircraft(tables_of):
    def make_leg(tail, route, sched_dep, day=1, flight_id=0, **fields):
        overrides = {"tail_number": tail, "flight_date": f"1994-01-0{day}", **fields}
        return flight(flight_id, route, f"{sched_dep} 00:00", **overrides)

    legs = [
        *(make_leg("N1", "X-A", "08:00"), make_leg("N1", "B-X", "08:00", day=2)),
        *(make_leg("N2", "X-A", "09:00"), make_leg("N2", "B-X", "12:00")),
        *(
            make_leg("TOO LONG", "X-A", "07:00"),
            make_leg("TOO LONG", "B-X", "07:01", day=2),
        ),
        *(
            make_leg("SOLD", "X-A", "07:00"),
            make_leg("SOLD", "B-X", "20:00", carrier_code="BB"),
        ),
    ]
    slots = [
        ("08:00", 1),
        ("09:00", 1),
        ("10:00", 1),
        ("12:00", 1),
        ("07:00", 2),
        ("08:00", 2),
    ]
    missing_tail_legs = [
        make_leg("UNKNOWN", "A-B", *slot, flight_id=n) for n, slot in enumerate(slots)
    ]
    unmatched_legs = [make_leg(None, "B-A", "10:00", flight_id=6)] * 2
    assert rows(
        recover_tails(
            tables_of(flights=legs * 2 + missing_tail_legs + unmatched_legs).flights
        )
    ) == [
        *(
            (0, 0, None),
            (1, 1, "N1"),
            (2, 2, None),
            (3, 1, "N1"),
            (4, 1, "N1"),
            (5, 0, None),
        ),
        *[(6, 0, None)] * 2,
    ]
