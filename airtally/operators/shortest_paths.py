"""All-pairs shortest paths in a directed graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.relaxation import find_min_costs


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Find the minimum ``cost`` between distinct connected nodes, with the fewest ``steps`` for it.

    ``edges`` must have ``origin``, ``destination`` and a positive integer ``length``, and should be
    materialized. Each combination of ``graph_keys`` values identifies a separate graph. One search
    runs per origin, joining its newly improved paths to the edges until it converges.
    """
    edges = edges.select(
        *graph_keys, "origin", "destination", F.col("length").cast("bigint")
    )
    out_edges = broadcast_if_small(edges.withColumnRenamed("origin", "via"))

    def extend_paths(paths: DataFrame) -> DataFrame:
        joined = paths.withColumnRenamed("destination", "via").join(
            out_edges, [*graph_keys, "via"]
        )
        candidates = joined.filter(F.col("origin") != F.col("destination"))
        return candidates.withColumn("cost", F.col("cost") + F.col("length"))

    direct_paths = edges.withColumnRenamed("length", "cost")
    return find_min_costs(
        direct_paths, [*graph_keys, "origin"], "destination", extend_paths
    )
