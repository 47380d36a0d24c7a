"""Test the generic operators against brute-force results on random data with a hot key."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally.operators import queries
from airtally.operators.broadcasts import estimate_size_bytes
from airtally.operators.components import connected_components
from airtally.operators.hot_keys import (
    pair_consecutive_rows,
    mark_hot_keys,
    with_running_totals,
)
from airtally.operators.ordering import split_by_range, number_rows
from airtally.operators.pair_counts import count_overtakes
from airtally.workspace import materialize, new_scratch_folder, get_shared_folder
from tests.builders import rows
from tests.plans import get_metric_values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def series():
    """Return sorted, distinct (key, time) rows."""
    rng = random.Random(1)
    return sorted(
        {(rng.choice("aaaabcdefg"), rng.randrange(-300, 300)) for _ in range(400)}
    )


@pytest.fixture(params=[0, 60, 1000], ids=["all keys hot", "one key hot", "no key hot"])
def marked(spark, series, request):
    return mark_hot_keys(
        spark.createDataFrame(series, ["key", "time"]), "key", above=request.param
    )


def group_times_by_key(series):
    return [
        (key, [time for _, time in group])
        for key, group in groupby(series, lambda r: r[0])
    ]


def test_rows_are_numbered_in_order_across_partitions(spark, series):
    df = spark.createDataFrame(series[::-1], ["key", "time"])
    numbered_df = number_rows(df, ["key", "time"], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [(*row, n) for n, row in enumerate(series, start=1)]


def test_range_splits_are_ordered_and_contain_each_row_once(spark, series):
    df = spark.createDataFrame(series, ["key", "time"])
    splits = [
        rows(split_df, "time") for split_df in split_by_range(df, F.col("time"), 4)
    ]
    assert [time for split in splits for (time,) in split] == sorted(
        time for _, time in series
    )
    assert [round(len(split) / len(series) * 4) for split in splits] == [1, 1, 1, 1]


@pytest.mark.parametrize("width", [1, 20, 1000])
def test_consecutive_rows_are_paired_across_buckets(series, marked, width):
    pairs_df = pair_consecutive_rows(
        marked, ["key"], ["time"], F.floor(F.col("time") / width)
    )
    expected = [
        (key, *pair)
        for key, times in group_times_by_key(series)
        for pair in pairwise(times)
    ]
    assert (
        rows(pairs_df.select("key", "previous.*", "current.*").toDF("key", "a", "b"))
        == expected
    )


@pytest.mark.parametrize("width", [1, 20, 1000])
def test_running_totals_accumulate_across_buckets(series, marked, width):
    time = F.col("time")
    totals_df = with_running_totals(
        marked, ["key"], ["time"], F.floor(time / width), total=time
    )
    expected = [
        (key, *row)
        for key, times in group_times_by_key(series)
        for row in zip(times, accumulate(times))
    ]
    assert rows(totals_df, "key", "time", "total") == expected


@pytest.mark.parametrize("times", [3, 200])
def test_overtake_counts_match_brute_force(spark, times):
    rng = random.Random(times)
    events = [
        (rng.choice("aaab"), rng.randrange(3), rng.random() < 0.5)
        + (rng.randrange(times), rng.randrange(times), rng.randint(1, 4))
        for _ in range(500)
    ]
    pair_counts = Counter()
    overtake_counts = Counter()
    for leader, follower in product(events, events):
        if (
            leader[:2] == follower[:2]
            and leader[2] > follower[2]
            and leader[3] <= follower[3]
        ):
            pair_counts[leader[0]] += leader[5] * follower[5]
            overtake_counts[leader[0]] += (
                leader[5] * follower[5] * (follower[4] < leader[4])
            )
    df = spark.createDataFrame(
        events, ["key", "cell", "leads", "planned", "actual", "weight"]
    )
    counts_df = count_overtakes(df, ["key", "cell"], ["key"])
    assert rows(counts_df) == sorted(
        (key, pair_counts[key], overtake_counts[key]) for key in pair_counts
    )


def test_in_order_events_are_not_replicated(spark):
    events = [("a", time % 2 == 0, time, time, 1) for time in range(1000)]
    events += [("a", True, 1000, 1002, 2), ("a", False, 1001, 1001, 3)]
    df = spark.createDataFrame(events, ["cell", "leads", "planned", "actual", "weight"])
    counts_df = count_overtakes(df, ["cell"], ["cell"])
    assert counts_df.collect() == [("a", sum(range(501)) + 502 * 3, 6)]
    assert max(get_metric_values(counts_df, "numOutputRows")) == len(events)


def test_overtakes_require_a_pair_and_a_strictly_earlier_follower(spark):
    events = [
        ("leaders only", True, 0, 9, 1),
        ("followers only", False, 0, 0, 1),
        *[("follower first", False, 0, 0, 1), ("follower first", True, 1, 9, 1)],
        *[("tie", True, 5, 5, 2), ("tie", False, 5, 5, 3)],
        *[(None, True, 0, 9, 1), (None, False, 0, 8, 1), (None, False, 1, 7, 1)] * 2,
    ]
    df = spark.createDataFrame(events, ["cell", "leads", "planned", "actual", "weight"])
    counts_df = count_overtakes(df, ["cell"], ["cell"])
    assert set(counts_df.collect()) == {("tie", 6, 0), (None, 8, 8)}


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = random.Random(3)
    graphs = {
        "sorted chain": list(pairwise(range(200))),
        "shuffled chain": list(pairwise(rng.sample(range(200), 200))),
        "star": [(50, node) for node in range(100) if node != 50],
        "sparse": [tuple(rng.sample(range(300), 2)) for _ in range(170)],
    }
    expected = []
    for name, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
        expected += [
            (name, node, min(component)) for node, component in components.items()
        ]
    edges = [(name, *edge) for name in graphs for edge in graphs[name]]
    edges_df = spark.createDataFrame(edges, ["graph", "node", "neighbour"])
    components_df = connected_components(edges_df, ["graph"])
    assert rows(components_df, "graph", "node", "component") == sorted(expected)


@pytest.mark.parametrize(
    "query, order",
    [
        (queries.sort_by_count_desc, lambda row: (-row.departures, row.origin)),
        (queries.limit_top_n, lambda row: row.place),
        (queries.sort_by_name, lambda row: (row.airline_name, row.carrier_code)),
        (
            queries.sort_by_name_then_count,
            lambda r: (r.airline_name, -r.flights, r.tail_number),
        ),
    ],
)
def test_sorts_use_code_point_order(spark, odd_dir, query, order):
    actual = query(spark, odd_dir).collect()
    assert len(actual) > 2 and actual == sorted(actual, key=order)


def test_size_estimate_accounts_for_long_strings(spark):
    df = spark.createDataFrame(
        [("x" * 50_000, 1), (None, 2)], "text string, number int"
    )
    assert 50_000 < estimate_size_bytes(df) < 51_000
    assert estimate_size_bytes(df.limit(0)) == 0


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    first_dir = new_scratch_folder(spark, "x")
    second_dir = new_scratch_folder(spark, "x")
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
