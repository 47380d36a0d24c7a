"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each step points nodes at their minimum neighbour without adding edges, until every component is a
star centred on its minimum node. The number of steps grows with the logarithm of a component's
size, not with its diameter. Each window partition holds one node's distinct neighbours, so
duplicate input rows do not increase its size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.workspace import materialize


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Label each node of the undirected (``node``, ``neighbour``) edges with its component.

    Returns the ``graph_keys`` columns, ``node`` and ``component`` (the minimum connected node).
    Each ``graph_keys`` group is a separate graph, excluded from further iterations once it
    converges. Self-loops are ignored.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_node = F.col("lowest")
    edges = (
        edges.filter(node != neighbour).select(*graph_keys, node, neighbour).distinct()
    )
    converged = []
    while True:
        adjacency = materialize(_build_neighbourhoods(edges, graph_keys))
        # In a converged star, a node with a smaller neighbour has no other neighbours.
        unconverged = adjacency.filter((min_node < node) & (neighbour != min_node))
        if unconverged.isEmpty():
            stars = reduce(DataFrame.unionByName, converged, adjacency)
            return stars.select(
                *graph_keys, node, min_node.alias("component")
            ).distinct()
        if graph_keys:
            active_graphs = unconverged.select(*graph_keys).distinct()
            converged.append(
                adjacency.join(active_graphs, list(graph_keys), "left_anti")
            )
            adjacency = adjacency.join(active_graphs, list(graph_keys), "left_semi")
        edges = _small_star(_large_star(adjacency, graph_keys), graph_keys)


def _build_neighbourhoods(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Symmetrize the edges and add ``lowest``, the minimum of each node and its neighbours."""
    symmetric_edges = edges.select(
        *graph_keys,
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        ),
    )
    min_node = F.least(
        "node", F.min("neighbour").over(Window.partitionBy(*graph_keys, "node"))
    )
    return (
        symmetric_edges.repartition(*graph_keys, "node")
        .distinct()
        .withColumn("lowest", min_node)
    )


def _large_star(adjacency: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to ``lowest``. New edges point to the smaller node."""
    larger = adjacency.filter(F.col("neighbour") > F.col("node"))
    return larger.select(*graph_keys, "neighbour", "lowest").toDF(
        *graph_keys, "node", "neighbour"
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_node = F.min("neighbour").over(Window.partitionBy(*graph_keys, "node"))
    source = F.when(F.col("neighbour") == min_node, F.col("node")).otherwise(
        F.col("neighbour")
    )
    return edges.select(*graph_keys, source, min_node).toDF(
        *graph_keys, "node", "neighbour"
    )
