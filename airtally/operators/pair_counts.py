"""Count event pairs and order inversions without a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.aggregates import sum_columns


def count_overtakes(
    events: DataFrame, partition_keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Count planned leader-follower ``pairs`` and those in which the leader is ``overtaken``.

    Each row has ``planned`` and ``actual`` times and a ``leads`` flag, and represents ``weight``
    identical events. A leader pairs with every follower that shares its ``partition_keys`` and is
    planned no earlier, and is overtaken if the follower's actual time is earlier. Counts are summed
    by ``group_keys``, a subset of ``partition_keys``. Groups without pairs are omitted.

    Pairs are counted with a running total in planned order, and overtakes as in merge sort
    inversion counting. Events are ranked by planned time within each partition. The highest bit at
    which two ranks differ assigns each pair to one node of a binary tree over the ranks, with the
    leader in its lower half and the follower in its upper. A running total by actual time counts
    each node's overtakes. Only overtake candidates are exploded to their nodes and sorted again.
    """
    is_leader = F.col("leads")
    weight = F.col("weight")
    actual = F.col("actual")
    rank = F.col("rank")
    overtakes = F.col("overtakes")
    leader_count = F.sum(F.when(is_leader, weight).otherwise(0))

    planned_window = Window.partitionBy(*partition_keys).orderBy(
        "planned", is_leader.desc()
    )
    running_window = planned_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = planned_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition first so that the derived window inputs are not shuffled along with the events.
    partitioned = events.repartition(*partition_keys)
    ranked = partitioned.withColumns(
        {
            "opens_cell": F.row_number().over(running_window) == 1,
            "rank": F.dense_rank().over(running_window) - 1,
            "pairs": F.when(~is_leader, weight * leader_count.over(running_window)),
            "overtakes": ~is_leader
            & (actual < F.max(F.when(is_leader, actual)).over(running_window)),
        }
    ).withColumns(
        {
            "pairs": F.when(F.col("opens_cell"), F.sum("pairs").over(full_window)),
            "last_rank": F.max(F.when(overtakes, rank)).over(full_window),
            "earliest": F.min(F.when(overtakes, actual)).over(full_window),
        }
    )

    # Keep each partition's pair count on one copy of its first event, even if it is in no node.
    is_candidate = overtakes | (
        is_leader & (rank < F.col("last_rank")) & (actual > F.col("earliest"))
    )
    bits = F.sequence(F.lit(0), F.length(F.bin("last_rank")) - 1)
    node_bits = F.filter(bits, lambda bit: is_leader == (F.getbit(rank, bit) == 0))
    node_events = (
        ranked.filter(is_candidate | (F.col("pairs") > 0))
        .select(
            "*",
            F.posexplode_outer(F.when(is_candidate, node_bits)).alias("copy", "bit"),
        )
        .withColumn("pairs", F.when(F.coalesce("copy", F.lit(0)) == 0, F.col("pairs")))
        .withColumn("node", F.call_function("shiftright", rank, F.col("bit") + 1))
    )

    node_window = Window.partitionBy(*partition_keys, "bit", "node").orderBy(
        actual.desc(), is_leader
    )
    later_leaders = leader_count.over(
        node_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = node_events.withColumn(
        "overtaken", F.when(overtakes, weight * later_leaders).otherwise(0)
    )
    return (
        counts.groupBy(*group_keys)
        .agg(*sum_columns("pairs", "overtaken"))
        .filter(F.col("pairs") > 0)
    )
