"""Boundary tests for the delay, traffic and fleet analyses, with hand-computed expected results."""

from datetime import date
from itertools import product

import pytest

from airtally.delays import airports, breakdowns, carriers, routes
from airtally.fleet import missing_tails, rotations, usage
from airtally.traffic import timetable
from airtally.traffic.routes import compute_yearly_changes
from tests.builders import flight, rows


@pytest.fixture
def flights(tables_of):
    return lambda *records: tables_of(flights=list(records)).flights


def delayed(minutes, day="1994-01-01", **fields):
    return flight(clocks=f"08:00 10:00 08:{minutes} 10:00", flight_date=day, **fields)


def test_delay_percentiles_are_not_interpolated(flights):
    result = carriers.delay_percentiles(flights(*map(delayed, range(1, 12))))
    assert rows(result) == [("AA", 1994, 11, 6.0, 10.0, 11.0, 11.0)]


def test_early_departure_before_midnight_is_not_ranked_most_delayed(flights):
    flights_df = flights(
        flight(1, clocks="00:05 02:00 23:55 02:00"),
        flight(2, clocks="23:50 02:00 00:10 02:00"),
    )
    most_delayed = carriers.most_delayed_flights(flights_df)
    assert rows(most_delayed, "place", "flight_id", "delay_minutes") == [
        (1, 2, 20.0),
        (2, 1, 0.0),
    ]


def test_monthly_trend_uses_calendar_months_not_row_offsets(flights):
    delays = [
        (10, "1993-03"),
        (20, "1993-12"),
        (30, "1994-01"),
        (30, "1994-01"),
        (60, "1994-03"),
    ]
    trend = carriers.monthly_trend(
        flights(*(delayed(m, f"{month}-01") for m, month in delays))
    )
    assert rows(trend)[2:] == [
        ("AA", "1994-01", 2, 30.0, 20.0, None, 30.0),
        ("AA", "1994-03", 1, 60.0, None, 10.0, 40.0),
    ]


def test_cube_subtotals_count_distinct_tail_numbers_and_ignore_missing_values(flights):
    combinations = product(
        (1993, 1994), ("AA", "", None), ("ORD", "", None), ("N1", "N1", "", None)
    )
    records = [
        flight(
            flight_date=f"{year}-01-01",
            carrier_code=code,
            origin=origin,
            tail_number=tail,
        )
        for year, code, origin, tail in combinations
    ]
    records += [
        flight(carrier_code="BB", origin="JFK", tail_number=None),
        flight(flight_date=None),
    ]
    cube = breakdowns.delay_cube(flights(*records)).collect()
    missing_tail_rows = [
        row for row in cube if row.carrier_code == "BB" or row.origin == "JFK"
    ]
    assert [row.aircraft for row in missing_tail_rows] == [0] * 6
    assert [row.aircraft for row in cube if row not in missing_tail_rows] == [1] * 27
    for level in range(8):
        assert sum(row.flights for row in cube if row.grouping_level == level) == 73
    assert rows(breakdowns.delay_cube(flights())) == []


def test_rolling_window_includes_days_without_flights(flights):
    series = airports.rolling_delay(flights(delayed(10), delayed(40, "1994-01-09")))
    assert [row[2:] for row in rows(series)] == [
        (1, 1, 10.0),
        *[(0, 1, 10.0)] * 6,
        (0, 0, None),
        (1, 1, 40.0),
    ]


def test_delay_of_exactly_twice_the_baseline_is_not_a_disruption(flights):
    def make_departures(origin, minutes, day):
        return [delayed(7, origin=origin)] * 10 + [
            delayed(minutes, day, origin=origin)
        ] * 3

    records = make_departures("A", 14, "1994-01-29") + make_departures(
        "B", 15, "1994-01-29"
    )
    disruptions = airports.disruption_days(
        flights(*records, *make_departures("C", 15, "1994-01-30"))
    )
    assert rows(disruptions) == [("B", date(1994, 1, 29), 3, 15.0, 10, 7.0)]


def test_congestion_window_is_inclusive_and_spans_midnight(flights):
    schedule = [
        ("01", "23:45:00"),
        ("01", "24:15:00"),
        ("02", "00:15:00"),
        ("02", "00:45:01"),
    ]
    flights_df = flights(
        *(
            flight(flight_date=f"1994-01-{day}", sched_dep=time)
            for day, time in schedule
        )
    )
    assert rows(
        airports.delay_by_congestion(flights_df), "nearby_flights", "flights"
    ) == [(0, 1), (2, 3)]


def test_late_streak_spans_year_boundary_and_ends_at_month_without_flights(flights):
    months = ["1993-12-01", "1994-01-01", "1994-03-01"]
    records = [
        delayed(m, day, route=r) for day in months for m, r in [(30, "A-B"), (0, "B-A")]
    ]
    assert rows(routes.find_chronic_late_routes(flights(*records))) == [
        ("AA", "A", "B", "1993-12", "1994-01", 2, 2, 30.0)
    ]


def test_route_changes_skip_years_without_prior_year_data(flights):
    served_routes = [
        ("AA", "A-B", 1993),
        ("AA", "B-A", 1993),
        ("AA", "A-B", 1994),
        ("BB", "A-B", 1993),
    ]
    records = [
        flight(carrier_code=code, route=route, flight_date=f"{year}-06-01")
        for code, route, year in [
            *served_routes,
            ("AA", "A-C", 1994),
            ("AA", "A-B", 1996),
        ]
    ]
    assert rows(compute_yearly_changes(flights(*records))) == [
        ("AA", 1994, 1, 1, 1),
        ("BB", 1994, 0, 0, 1),
    ]


def test_connection_window_is_inclusive_and_spans_midnight(flights):
    def make_outbound(sched_dep, actual_dep):
        return flight(
            route="HUB-B",
            flight_date="1994-01-02",
            clocks=f"{sched_dep} 09:00 {actual_dep} 09:00",
        )

    flights_df = flights(
        flight(route="A-HUB", clocks="22:00 23:45 22:00 00:05"),
        make_outbound("00:14:59", "03:00"),
        make_outbound("00:15:00", "00:34:59"),
        make_outbound("00:15:00", "00:35:00"),
        make_outbound("02:45:00", "02:45"),
        make_outbound("02:45:01", "00:10"),
    )
    assert rows(timetable.missed_connections(flights_df)) == [
        ("HUB", "AA", 3, 1, 1 / 3)
    ]


def test_connections_include_duplicates_and_exclude_incomplete_flights(flights):
    inbound = flight(route="A-HUB", clocks="08:00 10:00 08:00 10:45")
    outbound = flight(route="HUB-B", clocks="11:00 12:00 11:00 12:00")
    fields = (
        "carrier_code",
        "origin",
        "destination",
        "flight_date",
        "sched_dep",
        "actual_arr",
    )
    incomplete = [
        {**leg, name: missing}
        for leg in (inbound, outbound)
        for name in fields
        for missing in (None, "")
    ]
    flights_df = flights(*[inbound] * 2, *[outbound] * 3, *incomplete)
    assert rows(timetable.missed_connections(flights_df)) == [("HUB", "AA", 6, 6, 1.0)]
    assert rows(timetable.missed_connections(flights())) == []


def test_daily_peaks_treat_arrival_time_as_exclusive(flights):
    schedule = [
        "08:00 10:00",
        "10:00 12:00",
        "11:00 11:00",
        "22:00 00:00",
        "23:00 01:00",
    ]
    peaks = timetable.compute_daily_peaks(
        flights(*(flight(clocks=times) for times in schedule))
    )
    assert rows(peaks) == [
        ("AA", date(1994, 1, 1), 2, 23 * 3600),
        ("AA", date(1994, 1, 2), 1, 0),
    ]


def test_return_to_previous_operator_starts_new_period(flights):
    operators = [
        (1, "AA"),
        (9, "AA"),
        (9, "BB"),
        (10, "AA"),
        (10, "BB"),
        (10, "BB"),
        (20, "AA"),
    ]
    records = (
        flight(flight_date=f"1994-01-{day:02}", carrier_code=code)
        for day, code in operators
    )
    assert rows(usage.operator_history(flights(*records))) == [
        ("N1", date(1994, 1, 1), date(1994, 1, 10), "AA", 2),
        ("N1", date(1994, 1, 10), date(1994, 1, 20), "BB", 1),
        ("N1", date(1994, 1, 20), None, "AA", 1),
    ]


def test_tail_recovery_handles_round_trips_and_duplicates_and_skips_incomplete_flights(
    flights,
):
    legs = [
        flight(route="A-B", sched_dep="06:00:00"),
        flight(route="B-A", sched_dep="12:00:00"),
    ]
    round_trip = flight(7, "B-B", tail_number=None)
    other_carrier = flight(7, "B-B", tail_number="", carrier_code="BB")
    fields = ("carrier_code", "origin", "destination", "flight_date", "sched_dep")
    incomplete = [
        {**round_trip, name: missing} for name in fields for missing in (None, "")
    ]
    flights_df = flights(*legs * 2, *[round_trip] * 2, other_carrier, *incomplete)
    assert rows(missing_tails.recover_tails(flights_df)) == [
        (7, 0, None),
        *[(7, 1, "N1")] * 2,
    ]
    assert rows(missing_tails.recover_tails(flights(*legs))) == []


def test_turnaround_categories_are_mutually_exclusive(flights):
    legs = [("A-B", "06:00 07:00"), ("B-A", "11:00 12:00"), ("A-B", "16:00:01 17:00")]
    legs += [("A-C", "18:00 20:00"), ("A-D", "19:00 21:00"), legs[1]]
    records = (flight(route=route, clocks=f"{times} {times}") for route, times in legs)
    assert rows(rotations.turnarounds(flights(*records))) == [
        ("A", 1, 1, 0, 1, None),
        ("B", 0, 0, 1, 0, 240.0),
    ]


def test_delay_chain_ends_at_on_time_leg_and_ignores_duplicates(flights):
    legs = [
        (6, 0),
        (7, 15),
        (9, 40),
        (9, 40),
        (11, 14),
        (13, 50),
        (15, 0),
        (17, 20),
        (23, 70),
    ]
    records = (
        flight(sched_dep=f"{h}:0:0", actual_dep=f"{h}:{delay}:0") for h, delay in legs
    )
    chains = rotations.delay_chains(flights(*records))
    assert rows(
        chains, "first_leg", "first_late_minutes", "legs", "total_late_minutes"
    ) == [
        (2, 15.0, 2, 55.0),
        (7, 20.0, 2, 90.0),
    ]


def test_inherited_delay_is_capped_at_aircraft_ready_time(flights):
    flights_df = flights(
        flight(route="A-B", clocks="06:00 07:00 06:50 07:50"),
        flight(route="B-A", clocks="08:00 09:00 09:20 10:20"),
        flight(route="A-B", clocks="15:00 16:00 15:10 16:10"),
    )
    inherited = rotations.inherited_delay(flights_df)
    assert rows(inherited) == [("A", 1, 10.0, 0.0, 0.0), ("B", 1, 80.0, 20.0, 0.25)]
