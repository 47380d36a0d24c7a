"""Compute minimum costs over paths of any length using distributed Bellman-Ford relaxation."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.workspace import intermediate_tables, materialize


def find_min_costs(
    initial_paths: DataFrame,
    search_keys: Sequence[str],
    node_col: str,
    extend_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the minimum ``cost`` per search and reachable node, with the fewest ``steps`` for it.

    ``initial_paths`` contains ``search_keys``, ``node_col`` and the cost after one hop.
    ``extend_paths`` extends such rows by one more hop. Each iteration extends only the rows
    improved by the previous one. A search with no improvements has converged and is excluded from
    later iterations. Each window partition holds one row per node of a search.
    """
    keys = [*search_keys, node_col]
    cost = F.col("cost")
    candidate_cost = F.col("offer")
    spark = initial_paths.sparkSession
    # Each state row fans out into many candidates, so use more partitions than the size suggests.
    num_partitions = spark.sparkContext.defaultParallelism
    best_costs = initial_paths.select(*keys, cost, F.lit(0).alias("steps")).limit(0)
    candidates, converged = initial_paths, []
    with intermediate_tables(spark) as store:
        for iteration in count(1):
            is_improved = cost.isNull() | F.coalesce(
                candidate_cost < cost, F.lit(False)
            )
            state = store(
                best_costs.unionByName(
                    candidates.select(*keys, cost.alias("offer")), True
                )
                .groupBy(*keys)
                .agg(*(F.min(name).alias(name) for name in ("cost", "steps", "offer")))
                .repartition(num_partitions, *search_keys)
                .select(
                    *keys,
                    F.least(cost, candidate_cost).alias("cost"),
                    F.when(is_improved, iteration)
                    .otherwise(F.col("steps"))
                    .alias("steps"),
                    F.max(is_improved)
                    .over(Window.partitionBy(*search_keys))
                    .alias("open"),
                )
            )
            converged.append(state.filter(~F.col("open")).drop("open"))
            best_costs = state.filter("open").drop("open")
            if best_costs.isEmpty():
                return materialize(
                    reduce(DataFrame.union, converged).coalesce(num_partitions)
                )
            candidates = extend_paths(
                best_costs.filter(F.col("steps") == iteration).drop("steps")
            )
