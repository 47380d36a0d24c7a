import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from airtally.llm.best_fit import BinTree, best_fit_decreasing, find_min_capacity
from airtally.llm.sharding import assign_shards, write_shards
from tests.builders import rows
from tests.llm.samples import documents, sort_nulls_first, make_edge_case_documents


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def runs_to_bins(runs):
    bins = defaultdict(list)
    for run in runs:
        bins[run.shard] += [run.size] * (run.stop - run.first)
    return [bins[shard] for shard in range(len(bins))]


@pytest.mark.parametrize("capacity", [1, 30, 100, 1000])
def test_histogram_packing_matches_per_item_reference(capacity):
    rng = random.Random(capacity)
    sizes = [rng.choice([7, rng.randint(1, 60)]) for _ in range(500)]
    assert runs_to_bins(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == reference_bin_packing(sizes, capacity)


def test_bin_tree_stays_balanced_and_pops_best_fit():
    rng, tree, bins = random.Random(1), BinTree(), [(n // 3, n) for n in range(2000)]
    for free_capacity, shard in bins:
        tree.add(free_capacity, shard)
    for size in (rng.randrange(700) for _ in range(2000)):
        assert tree.height <= 1.45 * len(bins).bit_length()
        best_fit = min((entry for entry in bins if entry[0] >= size), default=None)
        assert tree.pop_tightest(size) == best_fit
        bins = [entry for entry in bins if entry != best_fit]


@pytest.mark.parametrize(
    "counts, loads",
    [
        ({1000: 1, 1: 30}, [1000, 10, 10, 10]),
        ({5: 2}, [5, 5]),
        ({3: 5}, [6, 6, 3]),
        ({}, []),
    ],
)
def test_min_capacity_balances_shards_without_splitting_groups(counts, loads):
    assert (
        list(
            map(
                sum,
                runs_to_bins(best_fit_decreasing(counts, find_min_capacity(counts, 4))),
            )
        )
        == loads
    )


def test_assigns_contiguous_slots_and_colocates_duplicate_texts(odd_docs, tmp_path):
    written_df = write_shards(assign_shards(odd_docs, shards=4), str(tmp_path))
    expected = [
        (n, text, len((text or "").encode()) + 1, "extra")
        for n, text in make_edge_case_documents()
    ]
    assert rows(written_df, "doc_id", "text", "size", "group") == sort_nulls_first(
        expected
    )
    assignments = rows(written_df, "shard", "slot", "text")
    assert {shard for shard, *_ in assignments} == {0, 1, 2, 3}
    for _, shard_rows in groupby(assignments, lambda row: row[0]):
        assert all(slot == i for i, (_, slot, _) in enumerate(shard_rows))
    text_shard_pairs = {(text or "", shard) for shard, _, text in assignments}
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))


def test_distributed_group_packing_matches_reference(spark, no_broadcasts, many_tasks):
    rng = random.Random(5)
    groups = [rng.choice(["hot", str(n), str(n // 2)]) for n in range(6000)]
    input_rows = [(n, "x" * rng.randrange(5), group) for n, group in enumerate(groups)]
    assigned_df = assign_shards(
        documents(spark, input_rows), capacity=500, group_by=["lang"]
    )
    sizes = Counter()
    for shard, group, size in rows(assigned_df, "shard", "lang", "size"):
        sizes[shard, group] += size
    expected = reference_bin_packing(sizes.values(), 500)
    assert len(sizes) == len(set(groups))
    assert sorted((shard, size) for (shard, _), size in sizes.items()) == sorted(
        (shard, size) for shard, items in enumerate(expected) for size in items
    )


@pytest.mark.parametrize("options", [{}, {"capacity": 9, "shards": 2}, {"shards": 0}])
def test_requires_either_capacity_or_positive_shard_count(odd_docs, options):
    with pytest.raises(ValueError):
        assign_shards(odd_docs, **options)
