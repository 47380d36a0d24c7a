"""Approximate maximum inner product search using forests of random-projection trees.

Vectors are hash-partitioned by id into segments of bounded size, each with its own forest.
Queries are partitioned into blocks the same way. A task searches one segment for one block, and
only each query's top results per segment are shuffled.

Vector tables have ``vec_id`` and ``embedding`` columns. A row is ignored if its id or vector is
null, or the vector is all zeros or has a null or non-finite component. Rows are deduplicated.
Vectors are compared only with those of the same dimension.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob
from airtally.llm.forest import Forest
from airtally.llm.skew import bucket
from airtally.llm.tasks import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    map_cogroups,
    map_groups,
)

_INDEX_SCHEMA = "segment int, dimensions int, forest binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def write_index(
    vectors: DataFrame,
    index_dir: str,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 32,
    leaf_size: int = 64,
    segment_size: int = 16_384,
) -> None:
    """Build an index of the vectors and write it to a new directory.

    Each segment calibrates how many leaves it must search to reach the target ``recall`` at ``k``,
    using brute-force search on a sample of its own vectors as ground truth. Clustered data
    therefore needs fewer leaves than unstructured data.
    """
    num_segments = 1 + vectors.count() // segment_size
    segmented = _filter_valid_vectors(vectors).withColumn(
        "segment", bucket(num_segments, "vec_id")
    )
    build_fn = partial(
        _build_segment_index,
        trees=trees,
        leaf_size=max(leaf_size, 2),
        k=k,
        recall=recall,
    )
    segmented = segmented.repartitionById(num_segments, "segment")
    index = map_groups(segmented, ["segment", "dimensions"], build_fn, _INDEX_SCHEMA)
    index.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(index_dir)


def search(
    queries: DataFrame,
    index_dir: str,
    k: int = 20,
    block_size: int = 16_384,
    exact: bool = False,
) -> DataFrame:
    """Find the top ``k`` matches for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the inner
    product in double precision, and ties go to the lower id. A query never matches its own id, and
    matches all other vectors if there are at most ``k``. With ``exact``, every vector is scored
    instead of only those in the selected leaves.
    """
    index = queries.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
        escape_glob(index_dir)
    )
    num_segments = 1 + (index.agg(F.max("segment")).first()[0] or 0)
    # The index is replicated per block, so use only as many blocks as memory and parallelism need.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1 + queries.count() // block_size, -(-parallelism // num_segments))
    task_id = F.col("block").cast("long") * num_segments + F.col("segment")
    num_tasks = min(num_segments * num_blocks, 64 * parallelism)

    # Partitions are small but CPU-heavy, so assign them by id to avoid size-based coalescing.
    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.withColumn("task", (task_id % num_tasks).cast("int")).repartitionById(
            num_tasks, "task"
        )

    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", bucket(num_blocks, "vec_id")
    )
    query_blocks = repartition_by_task(
        query_blocks.withColumn("segment", _explode_range(num_segments))
    )
    index = repartition_by_task(index.withColumn("block", _explode_range(num_blocks)))
    search_fn = partial(_search_segment, k, exact)
    matches = map_cogroups(
        query_blocks, index, ["task", "block", "segment"], search_fn, _RESULT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(queries: DataFrame, index_dir: str, k: int = 20) -> float | None:
    """Return the recall@k of ``search`` against exact search, or None if there are no matches."""
    matches = search(queries, index_dir, k).select(
        "query_id", "vec_id", F.lit(1.0).alias("hit")
    )
    ground_truth = search(queries, index_dir, k, exact=True).join(
        matches, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(F.avg(F.coalesce("hit", F.lit(0.0)))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), embedding)
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(embedding, lambda value: value != 0)
        )
        .distinct()
        .withColumn("dimensions", F.size(embedding))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    values = vectors["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _build_segment_index(vectors: pa.Table, **settings) -> Columns:
    forest = Forest.grow(vectors["vec_id"].to_numpy(), _to_matrix(vectors), **settings)
    return (
        [vectors["segment"][0].as_py()],
        [vectors["dimensions"][0].as_py()],
        [forest.to_bytes()],
    )


def _search_segment(
    k: int, exact: bool, queries: pa.Table, forests: pa.Table
) -> Columns:
    """Search once per distinct query vector, fetching ``k + 1`` results in case of a self-match."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for index_row in forests.to_pylist():
        same_dim_queries = queries.filter(
            queries["dimensions"].to_numpy() == index_row["dimensions"]
        )
        if not len(same_dim_queries):
            continue
        forest = Forest.from_bytes(index_row["forest"])
        unique_vectors, inverse_idx = np.unique(
            _to_matrix(same_dim_queries), axis=0, return_inverse=True
        )
        results = list((forest.scan if exact else forest.search)(unique_vectors, k + 1))
        for query_id, result_idx in zip(
            same_dim_queries["vec_id"].to_numpy(), inverse_idx
        ):
            ids, scores = results[result_idx]
            top_k_idx = np.flatnonzero(ids != query_id)[:k]
            matches.append(
                (np.full(len(top_k_idx), query_id), ids[top_k_idx], scores[top_k_idx])
            )
    return [np.concatenate(column) for column in zip(*matches)]
