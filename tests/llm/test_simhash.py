import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from airtally.llm.components import connected_components
from airtally.llm.covering import ALL_BITS, covering_masks
from airtally.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
)
from airtally.workspace import materialize_as_table
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    prose,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference_simhash(odd_docs, shingle_words):
    expected = [
        (n, to_signed_int64(brute_force.simhash(t, shingle_words)))
        for n, t in make_edge_case_documents()
    ]
    assert rows(compute_fingerprints(odd_docs, shingle_words)) == sort_nulls_first(
        expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius_at_every_depth(radius):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = covering_masks(radius, fixed_mask).view(np.uint64)
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        assert ((differences[:, None] & masks) == 0).any(axis=1).all()
        assert (
            len(masks) < 2 << radius
            and (np.bitwise_count(masks) > fixed_mask.bit_count()).all()
        )
        fixed_mask = int(masks[0])


@pytest.mark.parametrize(
    "bucket_size", [16, 2048], ids=["crowded buckets", "roomy buckets"]
)
def test_clusters_match_all_pairs_comparison(spark, bucket_size, tiny_batches):
    rng = random.Random(2)
    values = [0, 7, 15, ALL_BITS, *[12345 << 20] * 150]

    def flip_bits(value, n_bits, width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    for _ in range(60):
        values.append(rng.getrandbits(64))
        values.append(flip_bits(values[-1], rng.choice([3, 4])))
    for _ in range(25):
        values.append(flip_bits(values[-1], 3))
    values += [flip_bits(1 << 63, rng.randrange(2, 7), width=24) for _ in range(200)]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    input_rows = [
        (doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(input_rows, "doc_id long, fingerprint long")
    clusters_df = cluster_fingerprints(fingerprints_df, bucket_size=bucket_size)
    expected = brute_force.fingerprint_groups(fingerprints)
    assert rows(clusters_df, "doc_id", "component_id") == sorted(expected.items())


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(100)), *((5000, leaf) for leaf in range(3000, 4000))]
    edges += [tuple(rng.sample(range(1000, 2000), 2)) for _ in range(600)]
    edges_df = spark.createDataFrame(edges, "node long, neighbour long")
    expected = brute_force.reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(connected_components(edges_df, materialize_as_table, 100)) == sorted(
        expected.items()
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, no_broadcasts
):
    text, other = prose(1, 3000), prose(2, 100)
    docs = [
        (5, text),
        (3, text.upper()),
        (4, f"{text} end"),
        (8, other),
        (8, other),
        (9, other),
    ]
    docs = documents(
        spark, [*docs, (11, None), (10, " "), (None, text), (12, prose(3, 100))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "fingerprint") == [
        (n, "extra") for n in (None, 3, 8, 10, 12)
    ]
