"""Connected components using union-find within partitions.

Based on Kim et al., "UniCon: A unified star-operation to efficiently find connected
components on a cluster of commodity hardware" (2022). Nodes are hash-partitioned, and each edge is
sent to the partitions of both endpoints. Each partition runs union-find on its edges and attaches
every node to the smallest connected node in that node's own partition. Only these local roots are
attached to the component's smallest node. This avoids skew by keeping large components distributed
across all partitions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import dictionary_encode
from airtally.llm.skew import bucket
from airtally.llm.tasks import Columns, map_groups
from airtally.workspace import Materializer

_FOREST_SCHEMA = (
    "node long, neighbour long, component long, own boolean, changed boolean"
)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def connected_components(
    links: DataFrame, materialize: Materializer, links_per_task: int = 500_000
) -> DataFrame:
    """Label each endpoint of the (``node``, ``neighbour``) edges with its ``component``.

    A component is identified by its smallest node.
    """
    links = materialize(links.filter(F.col("node") != F.col("neighbour")))
    num_partitions = 2 * links.sparkSession.sparkContext.defaultParallelism
    num_links = links.count()
    while True:
        num_partitions = max(num_partitions, -(-num_links // links_per_task))
        partition_cols = {
            f"{endpoint}_home": bucket(num_partitions, endpoint)
            for endpoint in ("node", "neighbour")
        }
        replicated = links.withColumns(partition_cols).withColumn(
            "part", F.explode(F.array_distinct(F.array(*partition_cols)))
        )
        forest = materialize(
            map_groups(
                replicated,
                ["part"],
                partial(_relink_nodes, num_partitions),
                _FOREST_SCHEMA,
            )
        )
        num_links, changed = forest.agg(F.count("*"), F.bool_or("changed")).first()
        if not changed:
            return forest.filter("own").select("node", "component")
        links = forest.filter(F.col("node") != F.col("neighbour")).select(
            "node", "neighbour"
        )


def _relink_nodes(parts: int, links: pa.Table) -> Columns:
    """Compute each node's new parent from one partition's edges and flag whether any edge changed."""
    endpoints = np.concatenate([links["node"], links["neighbour"]])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    partition_ids = np.empty(len(nodes), np.int64)
    partition_ids[endpoints] = np.concatenate(
        [links["node_home"], links["neighbour_home"]]
    )
    lower, higher = np.sort(endpoints.reshape(2, -1), axis=0)

    roots = label_components(len(nodes), lower, higher)
    group_ids, _ = dictionary_encode(roots * parts + partition_ids)
    local_roots = np.unique(group_ids, return_index=True)[1][group_ids]
    parents = np.where(local_roots == np.arange(len(nodes)), roots, local_roots)
    changed = np.full(len(nodes), np.any(parents[higher] != lower))
    return (
        nodes,
        nodes[parents],
        nodes[roots],
        partition_ids == links["part"][0].as_py(),
        changed,
    )
