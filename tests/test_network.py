import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from airtally.network import paths, queries
from airtally.network.communities import detect_airport_communities
from airtally.network.journeys import find_earliest_arrivals
from airtally.network.pagerank import compute_airport_pagerank
from airtally.operators.relaxation import find_min_costs
from tests.builders import flight, rows
from tests.comparison import select
from tests.odd_tables import generate_edge_case_rows

ROUTE_COUNTS_SQL = """
    SELECT origin, destination, count(*) FROM filed
    WHERE '' NOT IN (origin, destination) AND origin <> destination AND {} GROUP BY ALL
"""


def assert_pagerank(result_df, data_dir, damping=0.85):
    """Assert that the result matches a dense solve of the standard PageRank linear system."""
    routes = select(data_dir, ROUTE_COUNTS_SQL.format("actual_dep <> ''"))
    airports = sorted({airport for route in routes for airport in route[:2]})
    n = len(airports)
    counts = np.zeros((n, n))
    for origin, destination, flight_count in routes:
        counts[airports.index(origin), airports.index(destination)] = flight_count
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / n
    )
    scores = np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.full(n, (1 - damping) / n)
    )

    actual = rows(result_df)
    assert [row[:3] for row in actual] == list(
        zip(airports, counts.sum(axis=1), counts.sum(axis=0))
    )
    np.testing.assert_allclose([row[3] for row in actual], scores, rtol=5e-9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pagerank_converges_to_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_pagerank(queries.airport_pagerank(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "routes",
    [
        ["A-B"],
        ["A-B", "B-A"],
        ["X-0", "19-0", "Y-Z", *(f"{a}-{b}" for a, b in pairwise(range(20)))],
    ],
)
def test_pagerank_handles_dangling_nodes_and_cycles(tables_of, routes):
    tables = tables_of(flights=[flight(route=route) for route in routes])
    assert_pagerank(
        compute_airport_pagerank(tables.flights, damping=0.6),
        tables.folder,
        damping=0.6,
    )


@pytest.fixture(params=["broadcast links", "shuffled links"])
def either_search(request):
    if request.param == "shuffled links":
        request.getfixturevalue("no_broadcasts")


def test_path_search_has_no_hop_limit(tables_of, either_search):
    chain = [flight(route=f"{a}-{b}") for a, b in pairwise(range(26))]
    legs_df = paths.find_fewest_legs(tables_of(flights=chain).flights)
    expected = [("AA", str(a), str(b), b - a) for b in range(26) for a in range(b)]
    assert rows(legs_df) == sorted(expected)


def test_shortest_path_can_be_indirect_and_breaks_ties_by_fewest_legs(
    tables_of, either_search
):
    route_miles = {"A-B": 1, "B-C": 1, "C-D": 1, "A-C": 2, "A-D": 9}
    records = [
        flight(route=route, distance=str(miles)) for route, miles in route_miles.items()
    ]
    shortest_df = paths.find_shortest_miles(tables_of(flights=records).flights).filter(
        "origin = 'A'"
    )
    assert rows(shortest_df) == [
        ("A", "B", 1, 1, 1),
        ("A", "C", 2, 1, 2),
        ("A", "D", 3, 2, 9),
    ]


def test_journeys_require_30_minute_minimum_connection_time(tables_of, either_search):
    timetable = {"H-A": "06:00 07:00", "A-B": "07:29:59 08:00", "A-C": "07:30 09:00"}
    timetable |= {"C-B": "23:00 01:00", "C-H": "10:00 11:00", "H-C": "06:00 09:01"}
    flights_df = tables_of(
        flights=[flight(route=r, clocks=t) for r, t in timetable.items()]
    ).flights
    arrivals_df = find_earliest_arrivals(flights_df, hub="H")
    expected = [("A", 7 * 3600), ("B", 25 * 3600), ("C", 9 * 3600)]
    assert rows(arrivals_df, "airport", "arrival_second") == expected


def test_completed_search_is_dropped_from_frontier(spark):
    sources_df = spark.createDataFrame(
        [("short", 1, 0), ("long", 4, 0)], ["search", "node", "cost"]
    )
    expanded_searches = []

    def expand_frontier(frontier_df):
        expanded_searches.append(rows(frontier_df, "search"))
        successors_df = frontier_df.selectExpr(
            "search", "node - 1 AS node", "cost + 1 AS cost"
        )
        return successors_df.filter("node > 0")

    costs_df = find_min_costs(sources_df, ["search"], "node", expand_frontier)
    assert rows(costs_df) == [
        *(("long", n, 4 - n, 5 - n) for n in (1, 2, 3, 4)),
        ("short", 1, 0, 1),
    ]
    assert expanded_searches == [[("long",), ("short",)], *[[("long",)]] * 3]


def test_community_detection_recovers_synthetic_regions(tables_of):
    rng = random.Random(5)
    records = []
    for _ in range(3000):
        src_region = rng.choice("NESW")
        dst_region = src_region if rng.random() < 0.8 else rng.choice("NESW")
        records.append(
            flight(
                route=f"{src_region}{rng.randrange(8)}-{dst_region}{rng.randrange(8)}"
            )
        )
    actual = rows(
        detect_airport_communities(tables_of(flights=records).flights),
        "airport",
        "community",
    )
    assert len(actual) == 32 and len({community for _, community in actual}) == 4
    assert all(airport[0] == community[0] for airport, community in actual)


def test_weak_community_merge_includes_members_without_external_flights(tables_of):
    flights_df = tables_of(
        flights=generate_edge_case_rows(seed=2, flights=60)["flights"]
    ).flights
    assert min(
        rows(detect_airport_communities(flights_df), "community_inside_share")
    ) > (0.5,)


def test_communities_have_mostly_internal_flights_and_meet_modularity_threshold(
    spark, medium_dir
):
    result_df = queries.airport_communities(spark, medium_dir)
    airports = {row.airport: row for row in result_df.collect()}
    degrees = Counter()
    internal_degrees = Counter()
    community_volumes = Counter()
    for *edge, count in select(medium_dir, ROUTE_COUNTS_SQL.format("true")):
        for airport in edge:
            degrees[airport] += count
            internal_degrees[airport] += count * (
                airports[edge[0]].community == airports[edge[1]].community
            )
            community_volumes[airports[airport].community] += count
    assert {
        name: (row.flights, row.inside_share) for name, row in airports.items()
    } == {
        name: (count, internal_degrees[name] / count) for name, count in degrees.items()
    }
    internal_share = internal_degrees.total() / degrees.total()
    null_model_share = sum(
        (volume / degrees.total()) ** 2 for volume in community_volumes.values()
    )
    assert internal_share > 0.5 and internal_share - null_model_share > 0.18
    assert all(row.community_inside_share > 0.5 for row in airports.values())
