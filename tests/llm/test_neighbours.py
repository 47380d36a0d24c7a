import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import neighbours
from airtally.llm.forest import Forest
from tests.builders import rows
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.samples import make_df


def make_vectors_df(spark, records):
    return make_df(spark, records, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_vectors(kind, count=3000):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 24))
    if kind == "clustered":
        vectors += 6 * rng.normal(size=(60, 24))[rng.integers(0, 60, count)]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "unequal lengths":
        vectors *= rng.lognormal(size=(count, 1))
    if kind == "a third copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("kind", ["scattered", "unequal lengths", "a third copies"])
def test_search_reaches_90_percent_recall_with_exact_scores(spark, tmp_path, kind):
    vectors = generate_vectors(kind)
    index_dir = str(tmp_path / "index")
    ids = np.arange(len(vectors))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    neighbours.write_index(
        vectors_df, index_dir, k=10, trees=8, leaf_size=16, segment_size=1100
    )
    queries = vectors_df.filter("vec_id % 20 = 0")
    expected = [
        (query, rank, *match)
        for query in ids[::20].tolist()
        for rank, match in enumerate(
            top_k_by_inner_product(ids, vectors, query, 10), start=1
        )
    ]
    assert rows(neighbours.search(queries, index_dir, k=10, exact=True)) == expected

    actual = rows(neighbours.search(queries, index_dir, k=10, block_size=60))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(query, *match) for query, _, *match in actual} & {
        (q, *match) for q, _, *match in expected
    }
    assert (
        0.9
        <= len(hits) / len(expected)
        == neighbours.measure_recall(queries, index_dir, k=10)
    )


def test_clustered_vectors_need_much_smaller_leaf_budget():
    def compute_leaf_budget(kind):
        return Forest.grow(
            np.arange(3000), generate_vectors(kind), 8, 16, 10, 0.95
        ).leaf_budget

    assert 4 * compute_leaf_budget("clustered") < compute_leaf_budget("scattered")


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    )
    neighbours.write_index(vectors_df, f"{tmp_path}/index")
    result = neighbours.search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), f"{tmp_path}/index"
    )
    assert rows(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
