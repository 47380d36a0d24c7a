"""Compare approximate query results against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from airtally.estimates import queries, samples, sketches
from airtally.sources.extracts import ExtractFolder
from airtally.sources.layouts import FLIGHT_FIELDS
from airtally.sources.tables import Tables
from tests.builders import to_csv_line, flight, rows, read_output_lines
from tests.comparison import select


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_plausible_sample_size(sample_size, population, fraction):
    return abs(sample_size - population * fraction) <= 5 + 6 * math.sqrt(
        population * fraction
    )


def test_approx_distinct_aircraft_is_within_tolerance_for_every_period(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT origin, period, count(*), count(DISTINCT tail_number)
           FROM (SELECT *, unnest([flight_month, flight_month[:4], 'all']) AS period FROM dated)
           WHERE '' NOT IN (origin, tail_number) GROUP BY ALL ORDER BY ALL""",
    )
    estimated = rows(queries.approx_distinct_aircraft(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.03 * exact_count)


def test_approx_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    sql = """SELECT origin, list(delay_s / 60 ORDER BY delay_s) FROM parsed
               WHERE origin <> '' AND delay_s IS NOT NULL GROUP BY origin"""
    delays = dict(select(data_dir, sql))
    estimated = rows(queries.approx_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        name: len(d) for name, d in delays.items()
    }
    for origin, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays[origin], value) + 1
            max_rank = bisect_right(delays[origin], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_busiest_routes(reported, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    }
    assert {row[:2] for row in reported} >= heavy_hitters
    for origin, destination, estimate, reported_total in reported:
        assert reported_total == total
        assert exact_counts[origin, destination] >= 0.001 * total
        assert abs(estimate - exact_counts[origin, destination]) <= 0.0005 * total


def test_busiest_routes_include_all_heavy_hitters(spark, data_dir):
    sql = """SELECT origin, destination FROM filed
               WHERE '' NOT IN (origin, destination, actual_dep)"""
    exact_counts = Counter(select(data_dir, sql))
    assert_busiest_routes(
        rows(queries.approx_busiest_routes(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 900_000
    flights_df = spark.range(num_rows).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 450 = 1 THEN 1 ELSE id END) AS origin",
        "'B' AS destination",
        "'NA' AS actual_dep",
    )
    exact_counts = Counter(
        (str(0 if n % 3 == 0 else 1 if n % 450 == 1 else n), "B")
        for n in range(num_rows)
    )
    assert_busiest_routes(rows(sketches.busiest_routes(flights_df)), exact_counts)


def test_extracts_are_nested_unbiased_and_include_all_rows_per_sampled_id(
    spark, data_dir
):
    flights_df = Tables(spark, data_dir).flights
    sampled_rows = rows(queries.sample_flight_extracts(spark, data_dir))
    small_ids = {row[0] for row in sampled_rows}
    tiny_ids = {row[0] for row in sampled_rows if row[3]}
    all_rows = rows(flights_df, "flight_id", "carrier_code", "flight_date")
    assert sampled_rows == [
        (*row, row[0] in tiny_ids) for row in all_rows if row[0] in small_ids
    ]
    for carrier in {row[1] for row in all_rows}:
        ids = {row[0] for row in all_rows if row[1] == carrier}
        assert is_plausible_sample_size(len(ids & small_ids), len(ids), 0.1)
        assert is_plausible_sample_size(len(ids & tiny_ids), len(ids), 0.01)


def test_id_sampling_is_independent_of_other_rows(tables_of):
    def sample_ids(ids):
        extract_df = samples.sample_extracts(
            tables_of(flights=[flight(n) for n in ids]).flights
        )
        return rows(extract_df, "flight_id", "in_tiny")

    assert sample_ids(range(499, -1, -1)) == [
        row for row in sample_ids(range(1000)) if row[0] < 500
    ]


def test_extracts_are_written_in_report_input_format(tables_of, tmp_path):
    records = [
        flight(n, origin=" A ", actual_dep="", actual_arr=None) for n in range(1000)
    ]
    sampled_df = samples.sample_extracts(tables_of(flights=records).flights)
    folder = ExtractFolder(str(tmp_path))
    samples.write_extracts(sampled_df, folder)
    for size, extract_df in {
        "small": sampled_df,
        "tiny": sampled_df.filter("in_tiny"),
    }.items():
        lines = [
            to_csv_line(records[n], FLIGHT_FIELDS)
            for (n,) in rows(extract_df, "flight_id")
        ]
        assert lines and read_output_lines(folder.flights(size)) == [
            ",".join(FLIGHT_FIELDS),
            *lines,
        ]


def test_sample_means_are_deterministic_and_close_to_population_means(spark, data_dir):
    sql = """SELECT carrier_code, count(*), avg(delay_s / 60), stddev_pop(delay_s / 60)
               FROM parsed WHERE contains(flight_date, '1994') AND delay_s IS NOT NULL
               GROUP BY ALL"""
    estimated = rows(queries.estimate_airline_delay(spark, data_dir))
    assert estimated == rows(queries.estimate_airline_delay(spark, data_dir))
    by_carrier = {row[0]: row[1:] for row in estimated}
    for carrier, count, mean, stddev in select(data_dir, sql):
        sample_size, estimate = by_carrier.get(carrier, (0, None))
        assert is_plausible_sample_size(sample_size, count, 0.1)
        assert count < 200 or abs(estimate - mean) <= 5 * stddev / math.sqrt(
            sample_size
        )


def test_duplicate_rows_are_sampled_independently(tables_of):
    ((_, sample_size, _),) = rows(
        samples.estimate_mean_delay(tables_of(flights=[flight()] * 5000).flights)
    )
    assert is_plausible_sample_size(sample_size, 5000, 0.1)
